"""Streaming jobs over order line files: totals, deduplicated landing, upserts.

Each job reads a folder of Parquet files as a stream and writes a snapshot
table through ``foreachBatch``; by default it processes what is available
and returns the table, and with ``every`` it keeps running and returns the
streaming query. Every micro-batch becomes one version tagged
with its batch id, so replaying a batch after a restart is skipped and a
batch that fails commits nothing. Running totals live in the table itself,
not in the streaming state store, so state does not grow with the number of
hours ever seen, and a batch rewrites only the parts of a table it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.text import utc_as_wall_clock, wall_clock_as_utc
from martkit.operators.versions import upsert_newest
from martkit.plans.order_lines import EDIT_TIME, LINE_KEY, LINE_PARTS
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable
from martkit.streaming.common import FILES_PER_BATCH, file_stream, once_per_batch, run_available

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("stock_item_id", T.IntegerType()),
    T.StructField("lines", T.LongType()),
    T.StructField("quantity", T.LongType()),
])


# Hourly totals are stored by month: a month holds at most 744 rows per stock item.
MONTH_PARTS = "year(window_start) * 100 + month(window_start)"


def hourly_partials(lines: DataFrame) -> DataFrame:
    """Rows and quantity per stock item and hour of ``last_edited_when``."""
    return (lines.groupBy(F.window(EDIT_TIME, "1 hour").start.alias("window_start"),
                          "stock_item_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def fold_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Sum partial totals per group; a quantity stays NULL only if every part is NULL."""
    return (partials.groupBy(*keys)
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def hourly_item_totals(spark: SparkSession, source: str, schema: T.StructType,
                       table: SnapshotTable, checkpoint: str,
                       every: str | None = None) -> DataFrame | StreamingQuery:
    """Hourly totals of every order line row streamed so far, late rows included.

    ``table`` holds one row per hour and item. Each micro-batch adds the totals
    of its own rows and rewrites the months they fall in, as one version. Late
    rows simply add to their own hour; nothing is dropped.
    """
    table.create(HOURLY_SCHEMA, if_absent=True)
    shared_root(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, tag = once_per_batch(table, "hourly", batch_id)
        if new:
            added = hourly_partials(batch).checkpoint()
            table.merge_parts(added, lambda stored: fold_totals(stored.unionByName(added),
                                                                ["window_start", "stock_item_id"]),
                              MONTH_PARTS, operation="STREAMING UPDATE", params=tag)

    query = run_available(file_stream(spark, source, schema), on_batch, checkpoint, every)
    return query or table.read()


def watermark_item_totals(spark: SparkSession, source: str, schema: T.StructType,
                          output: str, checkpoint: str, lateness: str = "1 hour", every: str | None = None,
                          files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame | StreamingQuery:
    """Hourly item totals that close each hour once event time passes it by ``lateness``.

    Rows later than that are dropped, so the state store only holds the hours
    still open. Closed hours are appended to a Parquet folder by the
    exactly-once file sink. Lateness is judged against earlier micro-batches:
    ``files_per_batch`` None takes all waiting files in one, whatever their order.
    """
    # Watermarks need instants; edit times are wall-clock, read as UTC.
    totals = (file_stream(spark, source, schema, files_per_batch)
              .withColumn("_event", wall_clock_as_utc(F.col(EDIT_TIME)))
              .withWatermark("_event", lateness)
              .groupBy(F.window("_event", "1 hour"), "stock_item_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("quantity").cast("bigint").alias("quantity"))
              .select(utc_as_wall_clock(F.col("window.start")).alias("window_start"),
                      "stock_item_id", "lines", "quantity"))
    writer = (totals.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(output)


def ingest_distinct(spark: SparkSession, source: str, schema: T.StructType,
                    table: SnapshotTable, checkpoint: str,
                    every: str | None = None) -> DataFrame | StreamingQuery:
    """Append streamed order lines to ``table``, dropping rows already landed.

    Rows equal in line key and edit time are copies, so a row is a repeat
    exactly when its (key, time) pair is already in the table or earlier in
    the same micro-batch. The check joins on those two columns only.
    """
    table.create(schema, if_absent=True)
    keys = [LINE_KEY, EDIT_TIME]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, tag = once_per_batch(table, "ingest", batch_id)
        if new:
            # A repeat carries the same edit time, so only landed rows inside
            # the batch's time range can match; that range is pushed into the
            # Parquet scan and prunes row groups by their statistics.
            text = "yyyy-MM-dd HH:mm:ss.SSSSSS"
            low, high = batch.agg(F.date_format(F.min(EDIT_TIME), text),
                                  F.date_format(F.max(EDIT_TIME), text)).first()
            landed = table.read().select(*keys)
            if low is not None:
                landed = landed.filter(F.col(EDIT_TIME).between(
                    F.lit(low).cast("timestamp_ntz"), F.lit(high).cast("timestamp_ntz")))
            fresh = batch.dropDuplicates(keys).join(landed, keys, "left_anti")
            table.append(fresh, operation="STREAMING UPDATE", params=tag)

    query = run_available(file_stream(spark, source, schema), on_batch, checkpoint, every)
    return query or table.read()


def upsert_stream(spark: SparkSession, source: str, schema: T.StructType,
                  table: SnapshotTable, checkpoint: str,
                  every: str | None = None) -> DataFrame | StreamingQuery:
    """Keep ``table`` at the newest version of every streamed order line."""
    table.create(schema, if_absent=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, tag = once_per_batch(table, "upsert", batch_id)
        if new:
            upsert_newest(table, batch, LINE_KEY, EDIT_TIME, LINE_PARTS, tag)

    query = run_available(file_stream(spark, source, schema), on_batch, checkpoint, every)
    return query or table.read()
