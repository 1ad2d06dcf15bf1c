"""Keeping local copies of the customer accounts: the current rows, and every version of them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.versions import id_parts, upsert_newest
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable

HIGH_WATER = "high_water_mark"


def copy_changed_rows(table: SnapshotTable, read_since: Callable[[datetime | None], DataFrame],
                      key: str = "customer_id", version_col: str = "valid_from") -> DataFrame:
    """Copy source rows whose ``version_col`` is at or after the stored high-water mark.

    ``read_since(mark)`` returns the source rows with ``version_col >= mark``
    (all rows when ``mark`` is None); for a JDBC source the filter is pushed
    into the database query. The rows are upserted by ``key`` (the newer row
    version wins, and the source wins over a stored row of the same time) as one version, which also records the new mark, so a rerun
    re-copies at most the rows of the last instant and a failed run commits
    nothing.
    """
    mark = None
    if table.exists():
        marks = [e.params[HIGH_WATER] for e in table.lineage() if HIGH_WATER in e.params]
        if marks:
            mark = datetime.fromisoformat(marks[-1])
    shared_root(table.spark)
    changed = read_since(mark).checkpoint()  # the source may change while the rows are merged
    if not table.exists():
        table.create(changed.schema)
    newest = changed.agg(F.max(version_col)).first()[0]
    new_mark = max(filter(None, [mark, newest]), default=None)
    params = {HIGH_WATER: new_mark.isoformat()} if new_mark else {}
    upsert_newest(table, changed, key, version_col, id_parts(key), params, replace_ties=True)
    return table.read()


def add_versions(history: SnapshotTable, delivery: DataFrame, delivery_id: int,
                 key: str = "customer_id", version_col: str = "valid_from") -> None:
    """Add one delivery of account rows to the history, unless it holds that delivery already.

    ``history`` keeps one row per account and ``version_col``, with the time the
    next version began (``valid_to``) and whether it is the last (``is_current``).
    A version delivered again takes the new values.
    """
    columns = delivery.columns
    if not history.exists():
        history.create(delivery.withColumns({"valid_to": F.col(version_col), "is_current": F.lit(True)}).schema)
    if delivery_id in history.applied("delivery_id"):
        return
    load = delivery.dropDuplicates([key, version_col])

    def merge(stored: DataFrame) -> DataFrame:
        kept = stored.select(*columns).join(load.select(key, version_col), [key, version_col], "left_anti")
        following = F.lead(version_col).over(Window.partitionBy(key).orderBy(version_col))
        return (kept.select(*columns).unionByName(load).withColumn("valid_to", following)
                .withColumn("is_current", F.col("valid_to").isNull()))

    history.merge_parts(load, merge, id_parts(key), params={"delivery_id": delivery_id})


def apply_delivery(history: SnapshotTable, latest: SnapshotTable, delivery: DataFrame, delivery_id: int,
                   key: str = "customer_id", version_col: str = "valid_from") -> None:
    """Add one delivery of account rows to the history and to the latest rows.

    Each table gets one version per delivery and skips a delivery it already
    holds, so a job stopped between the two goes on where it stopped.
    """
    add_versions(history, delivery, delivery_id, key, version_col)
    if not latest.exists():
        latest.create(delivery.schema)
    if delivery_id not in latest.applied("delivery_id"):
        upsert_newest(latest, delivery, key, version_col, id_parts(key), {"delivery_id": delivery_id}, replace_ties=True)


def account_versions(accounts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All versions of each account with the time the next one began, straight from the deliveries.

    The same rows as the stored history holds, for jobs that keep no tables.
    """
    delivered = accounts.withColumn("delivery_id", F.lit(0)).unionByName(deliveries.select("delivery_id", *accounts.columns))
    last = delivered.groupBy("customer_id", "valid_from").agg(
        F.max(F.struct("delivery_id", *(c for c in accounts.columns if c not in ("customer_id", "valid_from")))).alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return last.select("customer_id", "valid_from", "v.*").drop("delivery_id").withColumn("valid_to", following)


def account_history(history: SnapshotTable, latest: SnapshotTable, accounts: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Apply the first copy as delivery 0, then all numbered deliveries in order; return the history."""
    apply_delivery(history, latest, accounts, 0)
    numbers = sorted(r[0] for r in deliveries.select("delivery_id").distinct().collect())
    for number in numbers:
        rows = deliveries.filter(F.col("delivery_id") == number).select(*accounts.columns)
        apply_delivery(history, latest, rows, number)
    return history.read()


ACCOUNT_HISTORY_SQL = """
WITH delivered AS (
  SELECT 0 AS delivery_id, * FROM customer_accounts
  UNION ALL BY NAME SELECT * FROM account_deliveries),
versions AS (
  SELECT * FROM delivered
  QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY delivery_id DESC) = 1)
SELECT * EXCLUDE (delivery_id),
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""
