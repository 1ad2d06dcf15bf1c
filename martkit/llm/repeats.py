"""Passages that stand in an earlier document too, found by relative Lempel-Ziv parsing.

A passage counts as repeated if it has at least 13 words (runs of anything but
ASCII white space, unchanged) and stands word for word in a document with a smaller id.

The reference that texts are parsed against is the corpus itself, cut into blocks.
A window of 13 words belongs to the block of its anchor, the least hash among its
4-word sequences, so equal windows of all documents meet in one block, and windows
side by side mostly share it. Only blocks that several documents have part in are built. In
each, the pieces of documents come in order of their ids; each is factored greedily
into the longest passages of the pieces before it, then joins the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import WHITE_SPACE, Words, pieces, runs, split_words
from martkit.sources.tables import read_table

WINDOW = 13
ANCHOR = 4
COMMON = 10_000


def window_anchors(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``window`` words, and the row bounds of the windows."""
    grams, gram_bounds = runs(words, ANCHOR)
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    reach, least = 1, grams
    while reach < window - ANCHOR + 1:
        step = min(reach, window - ANCHOR + 1 - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    at = np.arange(bounds[-1]) + np.repeat(gram_bounds[:-1] - bounds[:-1], counts)
    return least[at].view(np.int64), bounds


def anchors_of(texts: pa.Array) -> pa.Array:
    """Distinct anchors of every text's windows."""
    found, sizes = [], []
    for _, piece in pieces(texts):
        anchors, bounds = window_anchors(split_words(piece, codes=WHITE_SPACE))
        row = np.repeat(np.arange(len(piece)), np.diff(bounds))
        order = np.lexsort((anchors, row))
        anchors, row = anchors[order], row[order]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        found.append(anchors[new])
        sizes.append(np.bincount(row[new], minlength=len(piece)))
    bounds = np.concatenate([[0], *sizes]).cumsum()
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate(found or [np.empty(0, np.int64)])))


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts whose anchors are listed: row, words, and the anchors and numbers of the windows that have those."""
    for batch in batches:
        for first, piece in pieces(batch["text"]):
            words = split_words(piece, codes=WHITE_SPACE)
            anchors, bounds = window_anchors(words)
            for i in range(len(piece)):
                own = anchors[bounds[i]:bounds[i + 1]]
                at = np.flatnonzero(np.isin(own, batch["anchors"][first + i].values.to_numpy()))
                yield batch, first + i, piece[i], words.hashes[words.bounds[i]:words.bounds[i + 1]], own[at], at


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into passages, one for each run of windows with the same listed anchor."""
    most = WINDOW - ANCHOR + 1
    rows, size = [], 0
    for batch, row, text, _, anchors, at in _shared_windows(batches):
        if len(at) == 0:
            continue
        words = text.as_py().encode().split()
        new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(anchors) != 0)))
        # A run of windows is longer than this only where words repeat; it is cut, so that passages stay short.
        long = np.diff(np.append(new, len(at)))
        heads = np.repeat(new, -(-long // most))
        heads += most * (np.arange(len(heads)) - np.searchsorted(heads, heads))
        ends = at[np.append(heads[1:], len(at)) - 1] + WINDOW
        doc_id, content = batch["doc_id"][row].as_py(), batch["content"][row].as_py()
        for anchor, a, b in zip(anchors[heads].tolist(), at[heads].tolist(), ends.tolist()):
            passage = b" ".join(words[a:b])
            size += len(passage) + 32
            rows.append((anchor, doc_id, content, a, passage))
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=PASSAGE_COLUMNS)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=PASSAGE_COLUMNS)


PASSAGE_COLUMNS = ["anchor", "doc_id", "content", "start", "passage"]


def factor(words: list[bytes], index: dict[bytes, tuple[list[bytes], int]]) -> list[tuple[int, int]]:
    """Parse words greedily into the longest passages of the reference; the spans of those of a window or more.

    ``index`` has the place of every window of the reference. After a factor, the search goes on with the first
    window that crosses the factor's end, so no repeated window is missed at the boundary.
    """
    spans, i = [], 0
    while i + WINDOW <= len(words):
        found = index.get(b" ".join(words[i:i + WINDOW]))
        if found is None:
            i += 1
            continue
        source, j = found
        n = WINDOW
        while i + n < len(words) and j + n < len(source) and words[i + n] == source[j + n]:
            n += 1
        spans.append((i, i + n))
        i += n - WINDOW + 1
    return spans


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factor the passages of each block against those of smaller ids; rows come sorted by anchor and id."""
    block = doc = None
    index: dict = {}
    seen: dict = {}
    waiting: list = []
    for batch in batches:
        out = []
        for anchor, doc_id, content, start, passage in zip(*(batch[c].to_pylist() for c in PASSAGE_COLUMNS)):
            if anchor != block:
                index, seen, waiting = {}, {}, []
                block, doc = anchor, doc_id
            elif doc_id != doc:  # only now may the last document's passages serve as reference
                for words in waiting:
                    for i in range(len(words) - WINDOW + 1):
                        index.setdefault(b" ".join(words[i:i + WINDOW]), (words, i))
                seen.update((b" ".join(words), len(words)) for words in waiting)
                waiting, doc = [], doc_id
            if passage in seen:
                out.append((doc_id, content, start, start + seen[passage]))
                continue
            words = passage.split(b" ")
            out += [(doc_id, content, start + a, start + b) for a, b in (factor(words, index) if index else ())]
            waiting.append(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)], names=["doc_id", "content", "start", "end"])


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows with listed anchors, each by its anchor and a hash of its words."""
    for batch, row, _, hashes, anchors, at in _shared_windows(batches):
        if len(at):
            whole, _ = runs(Words(hashes, np.array([0, len(hashes)])), WINDOW)
            same = lambda name: pa.array(np.full(len(at), batch[name][row].as_py()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(whole[at].view(np.int64)), same("doc_id"), same("content"),
                                              pa.array(at.astype(np.int64))], names=["anchor", "window", "doc_id", "content", "start"])


def repeated_passages(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Passages of at least 13 words that stand in a document with a smaller id, too.

    Returns ``doc_id``, ``content`` (``xxhash64`` of the text, to tell rows that share an id apart), and the
    passage's first word and the word behind it, ``start`` and ``end``, from 0. Passages may overlap; together
    they cover all that is repeated. Rows without an id or a text take no part.

    Copies of whole texts are found by hash and not parsed. Blocks that more than ``common`` documents have part
    in aren't built in one task: their windows are looked up one by one, through an aggregation that Spark
    spreads over all tasks.
    """
    docs = _numbered(docs)
    copies = _exact_copies(docs)
    anchored = docs.select("doc_id", F.explode(arrow_udf(anchors_of, "array<bigint>")(F.col("text"))).alias("anchor"))
    blocks = anchored.groupBy("anchor").agg(F.count("*").alias("holders")).where("holders > 1")
    listed = anchored.join(blocks, "anchor")
    copied = copies.groupBy("doc_id").agg(F.collect_set("content").alias("copied"))

    def texts_with(condition: str) -> DataFrame:
        anchors = listed.where(condition).groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
        return docs.join(anchors.join(copied, "doc_id", "left"), "doc_id") \
            .where("copied IS NULL OR NOT array_contains(copied, content)").drop("copied")

    passages = texts_with(f"holders <= {common}").mapInArrow(
        cut_passages, "anchor bigint, doc_id bigint, content bigint, start bigint, passage binary")
    parsed = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        parse_blocks, "doc_id bigint, content bigint, start bigint, end bigint")
    windows = texts_with(f"holders > {common}").mapInArrow(
        single_windows, "anchor bigint, window bigint, doc_id bigint, content bigint, start bigint")
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"))
    looked_up = windows.join(earliest, ["anchor", "window"]).where("doc_id > first") \
        .select("doc_id", "content", "start", (F.col("start") + WINDOW).alias("end"))
    whole = copies.select("doc_id", "content", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))
    return parsed.union(looked_up).union(whole)


def _numbered(docs: DataFrame) -> DataFrame:
    """Texts with an id, spread by it once for all steps that need them."""
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text") \
        .repartition("doc_id").withColumn("content", F.xxhash64("text"))


def _exact_copies(docs: DataFrame) -> DataFrame:
    """Rows of at least 13 words whose whole text a smaller id has, too, with their number of words."""
    texts = docs.select("doc_id", "content", F.hash("text").alias("check"),
                        F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("n_words"))
    first = texts.groupBy("content", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # One condition on both sides of the join stays above it, where the spread texts are the same for all steps.
    long = F.when(F.col("doc_id") > F.col("first"), F.col("n_words")) >= WINDOW
    return texts.join(first, ["content", "check"]).where(long).select("doc_id", "content", "n_words")


def keep_words(texts: pa.Array, contents: pa.Array, passages: pa.Array) -> pa.Array:
    """Number of words, number of those inside the passages, and the others joined by a blank."""
    total, removed, kept = [], [], []
    for text, content, found in zip(texts, contents.to_pylist(), passages):
        words = (text.as_py() or "").encode().split()
        edges = np.zeros(len(words) + 1, np.int64)
        if found.is_valid:
            own, start, end = (found.values.field(i).to_numpy() for i in range(3))
            np.add.at(edges, start[own == content], 1)
            np.add.at(edges, end[own == content], -1)
        keep = np.cumsum(edges[:-1]) == 0
        total.append(len(words))
        removed.append(len(words) - int(keep.sum()))
        kept.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """What is left of every text once passages that an earlier document has are removed.

    Returns for each row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by a blank.
    Every word inside a repeated passage of 13 or more words goes (see ``repeated_passages``), judged on the texts
    as given. Null texts have no words; of rows without an id all words stay. Rows that share an id don't count as
    earlier than each other, so both stay whole.
    """
    found = repeated_passages(docs, common).groupBy("doc_id").agg(F.collect_list(F.struct("content", "start", "end")).alias("passages"))
    numbered = _numbered(docs).join(found, "doc_id", "left")
    others = docs.where("doc_id IS NULL OR text IS NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("content"),
        F.lit(None).cast(found.schema["passages"].dataType).alias("passages"))
    keep = arrow_udf(keep_words, "n_words bigint, n_removed bigint, kept string")
    return numbered.union(others).select("doc_id", keep("text", "content", "passages").alias("k")).select("doc_id", "k.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats of earlier documents, and a digest of the others."""
    left = without_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
