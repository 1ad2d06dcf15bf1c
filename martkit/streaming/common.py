"""Pieces shared by the streaming jobs: file-stream sources and exactly-once batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from martkit.snapshots import SnapshotTable


# Files per micro-batch: bounds the work of one batch (and of one table
# version) however many files are waiting.
FILES_PER_BATCH = 64


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first, as a stream.

    ``files_per_batch`` None takes every waiting file in one micro-batch. Files
    count however old they are next to others: by default Spark would pass over
    those a week older than the newest one it has read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                  checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Feed the stream's micro-batches to ``on_batch``.

    With ``every`` None, process everything available now, then stop (a
    scheduled run). Otherwise start a query that runs a micro-batch every
    ``every`` (for example ``"1 minute"``) and return it.

    Offsets and the files each micro-batch read are kept in ``checkpoint``; a
    restart re-runs an interrupted micro-batch with the same id and the same
    files, and ``on_batch`` makes that replay a no-op once committed.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def once_per_batch(table: SnapshotTable, stream_name: str, batch_id: int) -> tuple[bool, dict]:
    """Whether micro-batch ``batch_id`` of ``stream_name`` is new to ``table``, and its tag."""
    tag = f"{stream_name}:{batch_id}"
    return tag not in table.applied("stream_batch"), {"stream_batch": tag}
