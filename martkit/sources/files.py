"""Folder-level sources and sinks: listings and month-partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import month_text


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file at any depth under ``folder``: path, size and change time.

    Uses the file listing of the ``binaryFile`` source with the content column
    pruned away, so no file is opened and large trees are listed in parallel.
    Names starting with ``.`` or ``_`` (checksums, commit markers) are skipped,
    as Spark's readers do; so are folders with such names and zero-length
    files, which Spark's file sources never read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length", F.col("modificationTime").alias("modification_time")))


def write_monthly_folders(df: DataFrame, folder: str, time_col: str,
                          part_col: str = "edit_month") -> None:
    """Write ``df`` under one ``<part_col>=yyyy-MM`` subfolder per month of ``time_col``.

    Replacing is the point of this sink: the files of every month present in
    ``df`` are replaced (Spark's dynamic partition overwrite), so a rerun never
    doubles a month, and other months are left alone. No shuffle: each task
    writes the months it holds.
    """
    (df.withColumn(part_col, month_text(F.col(time_col)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(folder))


def read_monthly_folders(spark: SparkSession, folder: str, schema: T.StructType,
                         part_col: str = "edit_month") -> DataFrame:
    """Read a month-partitioned folder; the month stays text."""
    full = T.StructType(schema.fields + [T.StructField(part_col, T.StringType())])
    return spark.read.schema(full).parquet(folder)
