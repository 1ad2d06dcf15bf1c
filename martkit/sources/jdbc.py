"""Reading database tables over JDBC, whole or in parallel key ranges.

Connection settings (URL, user, password, driver class) always come from the
caller; nothing here names a server or a credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole (optionally schema-qualified) table over one connection."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, num_ranges: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``num_ranges`` parallel queries split on numeric ``column``.

    The bounds only set the stride of the split: the first range is open
    below and also takes NULLs, the last is open above, so every row is read
    exactly once whatever the bounds. Keep ``num_ranges`` to what the
    database can serve at once.
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    if num_ranges == 1 or upper <= lower:
        return read_jdbc(spark, url, table, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_ranges, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "errorifexists") -> None:
    """Write ``df`` to a database table; ``mode`` as for Spark's writers."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and greatest value of ``column``, to choose range bounds."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]
