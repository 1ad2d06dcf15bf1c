"""Landing only the files of a folder that were not landed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.snapshots import SnapshotTable
from martkit.streaming.common import file_stream, once_per_batch, run_available


def land_new_files(spark: SparkSession, folder: str, schema: T.StructType,
                   table: SnapshotTable) -> DataFrame:
    """Append the rows of every Parquet file of ``folder`` not landed yet; return the table.

    A batch job run on a schedule: the file stream source records in its
    checkpoint, kept inside the table's folder, which files each run took.
    All new files of a run form one micro-batch and one table version, so a
    run that fails lands none of them and its rerun takes them again, once.
    """
    table.create(schema, if_absent=True)
    checkpoint = f"{table.location}/_checkpoints/files"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, tag = once_per_batch(table, "files", batch_id)
        if new:
            table.append(batch, operation="WRITE", params=tag)

    run_available(file_stream(spark, folder, schema, files_per_batch=None), on_batch, checkpoint)
    return table.read()
