"""How quality filters act together: what each removes in every order they could be applied in.

Each document's passes and failures are counted once, per part of the corpus, as a
table with two places (pass, fail) along one axis per filter. What a filter removes
at its step in any order is then a contraction of that table: axes of earlier filters
are read at "pass", its own at "fail", and those of later filters summed over both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: Column) -> dict[str, Column]:
    """Failures that a text shows by itself; words are runs of anything but ASCII white space.

    A: under 50 words. B: under 65% of the words distinct. C: over 5% capitals A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": capitals * 100 > F.length(text) * 5,
            "D": text.rlike(r"[#$%&*|]")}


def with_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and one boolean column per filter, A to E, for every document.

    A to D are those of ``text_failures``; E fails texts that a smaller id has, too. Null texts and sources are
    empty ones; documents without an id never fail E.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    same = [F.xxhash64("text").alias("content"), F.hash("text").alias("check")]
    first = texts.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    judged = texts.select("doc_id", "part", *same, *(c.alias(k) for k, c in text_failures(F.col("text")).items()))
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return judged.join(first, ["content", "check"], "left").select("doc_id", "part", *"ABCD", later.alias("E"))


def filter_audit(judged: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Effects of all filters in all orders, per part.

    ``judged`` has ``doc_id``, ``part`` and a boolean column per filter, true for failures; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. Returns a row per part, ``filter_order`` and ``step`` from 1: documents
    ``kept`` after the step and ``removed`` by it, ``redundant`` failures that earlier filters had removed,
    ``unique_fails`` that no other filter would remove, good and toxic documents lost at the step, and the filter's
    ``shapley`` sum of removals over all orders. A document labelled more than once counts with its highest labels.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    cell = sum(F.col(name).cast("int") * (1 << place) for place, name in enumerate(reversed(filters)))
    counts = judged.select("doc_id", "part", cell.alias("cell")).join(marks, "doc_id", "left").groupBy("part", "cell").agg(
        F.count("*").alias("all"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("cell", "all", "good", "toxic")).alias("cells"))
    return tables.mapInArrow(lambda batches: _contract(batches, filters), AUDIT)


def _contract(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, cells in zip(batch["part"], batch["cells"]):
            cell, *counts = (cells.values.field(i).to_numpy() for i in range(4))
            table = np.zeros((3, 1 << len(filters)), np.int64)
            table[:, cell] = counts
            rows = effects(table.reshape(3, *[2] * len(filters)), filters)
            columns = [pa.array([part.as_py()] * len(rows)), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays([c.cast(pa.int32()) if i == 2 else c for i, c in enumerate(columns)],
                                             names=[c.split()[0] for c in AUDIT.split(", ")])


def effects(table: np.ndarray, filters: str) -> list[tuple]:
    """Order, step and effects for every step of every order.

    ``table`` counts all, good and toxic documents along its first axis, then passes and failures of each filter.
    """
    axes = list(range(1, len(filters) + 1))

    def count(**read: np.ndarray) -> np.ndarray:
        """All, good and toxic documents, with the filters named read at pass or fail."""
        chosen = [x for axis, name in zip(axes, filters) for x in (read.get(name, ALL), [axis])]
        return np.einsum(table, [0, *axes], *chosen, [0])

    failing = {name: count(**{name: FAIL})[0] for name in filters}
    alone = {name: count(**{other: FAIL if other == name else PASS for other in filters})[0] for name in filters}
    steps = []
    for order in permutations(filters):
        for step, name in enumerate(order):
            before = dict.fromkeys(order[:step], PASS)
            removed, good, toxic = count(**before, **{name: FAIL})
            steps.append(("".join(order), step + 1, count(**before, **{name: PASS})[0], removed,
                          failing[name] - removed, alone[name], good, toxic))
    shapley = {name: sum(s[3] for s in steps if s[0][s[1] - 1] == name) for name in filters}
    return [(*s, shapley[s[0][s[1] - 1]]) for s in steps]


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Effects of five quality filters on all documents, per source, in every order."""
    judged = with_failures(read_table(spark, sf_dir, "documents"))
    return filter_audit(judged, read_table(spark, sf_dir, "labels"))
