"""Profiles of table columns, kept up load by load.

A load's profile holds counts, bounds and two small sketches per column, one of its distinct
values (HyperLogLog) and one of their order (KLL). Sketches of several loads combine into
that of all their rows, so a table's profile never needs its earlier loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values kept by the order sketch; ranks are off by about 0.3% of the rows at most.
ORDER_VALUES = 1000
STORED = ("column_name string, row_count bigint, null_count bigint, least double, greatest double, "
          "distinct_values binary, ordered_values binary, table_name string, load_id string")


def profile_load(load: DataFrame) -> DataFrame:
    """Counts, bounds and sketches of every column of ``load``, all in one pass over it."""
    columns = []
    for field in load.schema:
        value = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, T.NumericType)
        number = value.cast("double") if numeric else F.lit(None).cast("double")
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("null_count"),
            F.min(number).alias("least"), F.max(number).alias("greatest"),
            F.hll_sketch_agg(value.cast("string")).alias("distinct_values"),
            (F.kll_sketch_agg_double(number, ORDER_VALUES) if numeric else F.lit(None).cast("binary")).alias("ordered_values")))
    return load.agg(F.array(*columns).alias("_columns")).select(F.inline("_columns"))


def store_profile(load: DataFrame, table_name: str, load_id: str, path: str) -> None:
    """Store the profile of one load under ``path``, in place of an earlier profile of the same load."""
    profile = profile_load(load).withColumns({"table_name": F.lit(table_name), "load_id": F.lit(load_id)})
    (profile.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "load_id").parquet(path))


def table_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Per table and column, the profile over all loads stored under ``path``.

    ``distinct_count`` is an estimate, off by a few percent; the median's rank is off by less than 1% of the rows.
    ``least``, ``greatest`` and ``median`` are NULL for columns that hold no numbers.
    """
    total = spark.read.schema(STORED).parquet(path).groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_count"),
        F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.kll_merge_agg_double("ordered_values").alias("_order"))
    median = F.when(F.col("least").isNotNull(), F.kll_sketch_get_quantile_double("_order", F.lit(0.5)))
    return total.select("table_name", "column_name", "row_count", "null_count", "distinct_count", "least", "greatest", median.alias("median"))
