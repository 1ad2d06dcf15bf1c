"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids of fixed width, with a separator id after
each document. Every file is cut into blocks. A block is searched for separators
in one vectorised pass, and a prefix scan over the blocks of a file finds where
the document began that a block's first separator ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

BLOCK_BYTES = 4 << 20


def separators(block: bytes, separator: int, width: int = 2) -> np.ndarray:
    """Token numbers of the separators in a block of little-endian ids."""
    ids = np.frombuffer(block, f"<u{width}", len(block) // width)
    return np.flatnonzero(ids == separator)


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of all token files in a folder.

    Returns ``path``; ``doc_no``, its number in the file from 0; ``first_token``, where it begins;
    ``n_tokens`` without the separator; ``closed``, false for tokens behind the last separator of a
    file. Two separators in a row hold an empty document between them. An empty file has no row, and
    bytes at the end of a file that make no whole token are left out.
    """
    if width not in (2, 4):
        raise ValueError("tokens are two or four bytes wide")
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(folder).select("path", "length", "content").where("length > 0")
    numbers = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))
    blocks = files.select("path", "content", F.explode(numbers).alias("block")).select(
        "path", "block", F.substring("content", (F.col("block") * block_bytes + 1).cast("int"), F.lit(block_bytes))
        .alias("bytes"))
    find = arrow_udf(lambda b: pa.array([separators(x.as_py(), separator, width) for x in b], pa.list_(pa.int64())),
                     "array<bigint>")
    start = F.col("block") * (block_bytes // width)
    found = blocks.select("path", "block", find(F.col("bytes")).alias("at"), start.alias("start"),
                          (start + F.floor(F.octet_length("bytes") / width)).alias("stop"))
    # For each block: documents ended before it, and where the document open at its start began.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("at") > 0, F.col("start") + F.element_at("at", -1) + 1)
    scanned = found.withColumn("last", last).withColumns({
        "done": F.coalesce(F.sum(F.size("at")).over(before), F.lit(0)),
        "opened": F.coalesce(F.max("last").over(before), F.lit(0)),
        "final": F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()})
    ends = F.transform("at", lambda x: x + F.col("start"))
    begins = F.concat(F.array("opened"), F.transform(ends, lambda x: x + 1))
    whole = F.arrays_zip(ends.alias("end"), F.slice(begins, 1, F.size("at")).alias("begin"))
    closed = scanned.select("path", "done", F.posexplode(whole).alias("n", "d")).select(
        "path", (F.col("done") + F.col("n")).alias("doc_no"), F.col("d.begin").alias("first_token"),
        (F.col("d.end") - F.col("d.begin")).alias("n_tokens"), F.lit(True).alias("closed"))
    rest = F.coalesce("last", "opened")
    unclosed = F.when(F.col("final") & (F.col("stop") > rest), F.array(F.struct(
        (F.col("done") + F.size("at")).alias("doc_no"), rest.alias("first_token"),
        (F.col("stop") - rest).alias("n_tokens"), F.lit(False).alias("closed"))))
    return closed.union(scanned.select("path", F.explode(unclosed).alias("d")).select("path", "d.*"))
