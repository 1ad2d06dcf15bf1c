"""Tables in Spark's catalog that are stored in buckets of a key.

Tables bucketed alike by the same key join and group by it without moving their
rows, so a key that many reports join on is shuffled once, when rows are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.functions.casting import conform


@dataclass(frozen=True)
class BucketedTable:
    """The catalog table ``name``, stored in ``buckets`` files per write by the hash of ``key``.

    Choose buckets for the largest table joined on the key, about 200 MB each; tables that are to join without a
    shuffle need the same number. One key's rows share a bucket, so keep a key that holds much of a table out of it.
    """

    spark: SparkSession
    name: str
    key: str
    buckets: int

    def create(self, schema: T.StructType, location: str, if_absent: bool = False) -> None:
        """Declare the table, empty, with its files under ``location``."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        folder = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {'IF NOT EXISTS ' if if_absent else ''}{self.name} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{folder}'")

    def insert(self, rows: DataFrame, replace: bool = False, by_position: bool = False) -> None:
        """Add ``rows``, or put them in place of all others; a value that doesn't fit its column fails the write."""
        fitting = conform(rows, self.read().schema, by_position)
        fitting.repartition(self.buckets, self.key).write.insertInto(self.name, overwrite=replace)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
