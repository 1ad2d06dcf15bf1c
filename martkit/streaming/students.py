"""Merging a stream of tagged student changes, batch by batch, in order.

Rows of one change batch may be spread over several micro-batches, and the
merge keeps only the latest change per id *within the whole batch*. So rows
are first appended to a staging table, and a batch is merged once a row of a
later batch has arrived (rows arrive in batch order) or the caller says that the
input is complete. Progress is the staging table's log plus the ``batch_id`` each
merge version records, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.students import STUDENT_COLUMNS, apply_change_batches
from martkit.snapshots import SnapshotTable
from martkit.streaming.common import file_stream, once_per_batch, run_available


def _merge_ready(table: SnapshotTable, staging: SnapshotTable, final: bool) -> None:
    staged = staging.read()
    # Each staged micro-batch records the change batches it holds, so the
    # staging table is never scanned just to find them.
    batch_ids = sorted({b for v in staging.versions() for b in v.params.get("batch_ids", [])})
    done = table.applied("batch_id")
    ready = [b for b in (batch_ids if final else batch_ids[:-1]) if b not in done]
    if ready and ready[0] < max(done, default=0):
        raise ValueError(f"change batch {ready[0]} arrived after batch {max(done)}")
    if ready:
        apply_change_batches(table, None, staged, ready)


def merge_change_stream(spark: SparkSession, students: DataFrame, source: str,
                        schema: T.StructType, table: SnapshotTable, staging: SnapshotTable,
                        checkpoint: str, every: str | None = None,
                        complete: bool = False) -> DataFrame | StreamingQuery:
    """Merge every change batch streamed from ``source`` into ``table`` once, in order.

    ``table`` starts as ``students`` when it does not exist yet. Each batch is
    merged once a later batch arrives. The newest one waits for more of its rows,
    also in later runs, until a run is told that the input is ``complete`` (or
    ``flush_ready`` is called). Rows of a batch already merged fail the stream.
    """
    if not table.exists():
        table.create(T.StructType([students.schema[c] for c in STUDENT_COLUMNS]),
                     params={"batch_id": 0}, rows=students)
    staging.create(schema, if_absent=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, tag = once_per_batch(staging, "changes", batch_id)
        if new:
            held = sorted(r.batch_id for r in batch.select("batch_id").distinct().collect())
            if late := table.applied("batch_id").intersection(held):
                raise ValueError(f"rows arrived for change batches {sorted(late)}, which were merged")
            staging.append(batch, operation="STREAMING UPDATE",
                           params={**tag, "batch_ids": held})
        _merge_ready(table, staging, final=False)

    query = run_available(file_stream(spark, source, schema), on_batch, checkpoint, every)
    if query is not None:
        return query
    if complete:
        flush_ready(table, staging)
    return table.read()


def flush_ready(table: SnapshotTable, staging: SnapshotTable) -> None:
    """Merge every staged batch not merged yet, the newest included."""
    _merge_ready(table, staging, final=True)

