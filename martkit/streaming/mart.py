"""Keeping the stored mart current while project rows arrive as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.mart import apply_project_increment, department_matches, refresh_mart
from martkit.schemas import PROJECTS
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable
from martkit.streaming.common import file_stream, run_available


def stream_mart_refresh(spark: SparkSession, employees: DataFrame, departments: DataFrame,
                        source: str, table: SnapshotTable, checkpoint: str,
                        as_of: dt.date | str,
                        every: str | None = None) -> DataFrame | StreamingQuery:
    """Start the mart with no projects, then add each micro-batch of project rows.

    Each micro-batch is one increment recorded under its batch id, so a replay
    after a restart is skipped and no project row is counted twice.
    """
    if not table.applied("as_of"):  # no base mart was stored yet
        no_projects = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in PROJECTS.fields])
        refresh_mart(table, employees, departments, no_projects, as_of)

    # The employee side does not change while projects stream in: compute it
    # once, keep it in the shared checkpoint folder, reuse it every batch.
    shared_root(spark)
    matches = department_matches(employees, departments).checkpoint()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_project_increment(table, employees, departments, batch, f"projects:{batch_id}",
                                matches=matches)

    query = run_available(file_stream(spark, source, PROJECTS), on_batch, checkpoint, every)
    return query or table.read()
