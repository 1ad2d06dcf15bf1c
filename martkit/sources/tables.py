"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    The scan is lazy: later selects and filters reach the Parquet reader as a
    pruned ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
