"""Sales facts: current order lines with the customer account as it was at the time, kept up night by night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import month_text, parse_price
from martkit.plans.customers import ACCOUNT_HISTORY_SQL, add_versions
from martkit.plans.order_lines import (CURRENT_LINES_SQL, EDIT_TIME, LINE_KEY, PRICE_SQL, latest, upsert_load)
from martkit.session import new_work_dir
from martkit.snapshots import SnapshotTable

LINE_COLUMNS = [LINE_KEY, "order_id", "customer_id", "stock_item_id", EDIT_TIME, "quantity"]
ACCOUNT_COLUMNS = ["account_valid_from", "customer_category", "buying_group"]
FACT_COLUMNS = [*LINE_COLUMNS, "price", "amount", *ACCOUNT_COLUMNS]


def in_force(periods: DataFrame) -> Column:
    """Whether a line was last edited in a period of its customer, from ``_from`` until ``_until`` (null for no end)."""
    return ((F.col("customer_id") == periods["_customer"]) & (F.col(EDIT_TIME) >= periods["_from"])
            & (periods["_until"].isNull() | (F.col(EDIT_TIME) < periods["_until"])))


def account_periods(history: DataFrame) -> DataFrame:
    """What the facts take from each account version, and the period in which it was in force."""
    return history.select(F.col("customer_id").alias("_customer"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_until"),
                          F.col("valid_from").alias("account_valid_from"), "customer_category", "buying_group")


def priced(lines: DataFrame) -> DataFrame:
    """Add the parsed price of each line and its amount."""
    return lines.withColumn("price", parse_price(F.col("unit_price"))) \
        .withColumn("amount", (F.col("quantity") * F.col("price")).cast("decimal(38,2)"))


def sales_facts(order_lines: DataFrame, history: DataFrame, current: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per current line: its amount, and the account version in force at its last edit.

    ``history`` holds account versions that follow one another without overlap, from
    ``valid_from`` until ``valid_to`` (null for the last). Lines without a version keep their
    row with nulls. ``current`` says that ``order_lines`` holds current lines only. ``keep`` names more of its columns to return.
    """
    periods = account_periods(history)
    lines = priced(latest(order_lines, [*LINE_COLUMNS, "unit_price", *keep], current))
    return lines.join(periods, in_force(periods), "left").select(*FACT_COLUMNS, *keep)


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Lines and revenue per month of the last edit and customer category, and how many of the lines have an amount."""
    return facts.groupBy(month_text(F.col(EDIT_TIME)).alias("month"), "customer_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.count("amount").alias("priced_lines"))


def corrected_sales(report: DataFrame, replaced: DataFrame, changed: DataFrame) -> DataFrame:
    """The monthly report after some facts changed: less the shares of the rows replaced, plus those of the new ones.

    ``priced_lines`` tells months whose amounts add up to zero from those without any amount left.
    """
    gone = monthly_sales(replaced).select("month", "customer_category", *(
        (-F.col(c)).alias(c) for c in ("lines", "revenue", "priced_lines")))
    total = report.unionByName(gone).unionByName(monthly_sales(changed)).groupBy("month", "customer_category").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("priced_lines").alias("priced_lines"))
    return total.filter("lines > 0").withColumn("revenue", F.when(F.col("priced_lines") > 0, F.col("revenue")))


def account_moves(history: SnapshotTable, since: int) -> DataFrame:
    """Periods whose account version changed after version ``since`` of the history, with the new one and the old category."""
    changed = history.changes(since, ["customer_id", "valid_from", "valid_to", "customer_category", "buying_group"])
    new = account_periods(changed.filter("change > 0"))
    old = account_periods(history.read(since)).select(
        F.col("_customer").alias("_same"), F.col("_from").alias("_began"), F.col("_until").alias("_ended"), F.struct(*ACCOUNT_COLUMNS).alias("_old"))
    # Versions only come: an old one in force when a new one begins lasts at least as long.
    before = (F.col("_customer") == F.col("_same")) & (F.col("_from") >= F.col("_began")) \
        & (F.col("_ended").isNull() | (F.col("_from") < F.col("_ended")))
    return new.join(old, before, "left").filter(~F.col("_old").eqNullSafe(F.struct(*ACCOUNT_COLUMNS))) \
        .select(*new.columns, F.col("_old.customer_category").alias("_old_category"))


def changed_facts(lines: SnapshotTable, history: SnapshotTable, lines_since: int | None, history_since: int) -> DataFrame:
    """Facts that replace others since these versions of both tables (``new``), and what they add to the monthly report.

    Lines that came or were edited are first taken with the accounts as they were; then the lines of all accounts that
    changed move to their new version. ``change`` is 1 for facts that came and -1 for facts that left; a fact may do both.
    """
    edited = sales_facts(lines.changes(lines_since, [*LINE_COLUMNS, "unit_price"]), history.read(history_since), current=True,
                         keep=("change",))
    if history_since == history.current_version():
        return edited.withColumn("new", F.col("change") > 0)
    # The few periods are stored, so that their size is known and the lines needn't be shuffled to join them.
    path = new_work_dir(lines.spark, "account-moves")
    account_moves(history, history_since).write.parquet(path)
    moves = lines.spark.read.parquet(path)
    still = moves.select("_customer", "_from", "_until", F.lit(True).alias("_moved"))
    edited = edited.join(still, in_force(still), "left").withColumn("new", (F.col("change") > 0) & F.col("_moved").isNull())
    old = F.struct(F.lit(-1).alias("change"), F.col("_old_category").alias("category"))
    new = F.struct(F.lit(1).alias("change"), F.col("customer_category").alias("category"))
    moved = priced(lines.read().select(*LINE_COLUMNS, "unit_price").join(moves, in_force(moves))) \
        .withColumn("_side", F.explode(F.array(old, new))) \
        .withColumns({"customer_category": F.col("_side.category"), "change": F.col("_side.change"), "new": F.col("_side.change") > 0})
    return edited.select(*FACT_COLUMNS, "change", "new").unionByName(moved.select(*FACT_COLUMNS, "change", "new"))


def nightly_sales(lines: SnapshotTable, history: SnapshotTable, facts: SnapshotTable, report: SnapshotTable,
                  new_lines: DataFrame, new_accounts: DataFrame, night: int) -> DataFrame:
    """Take one night's order lines and account versions into all four tables; return the report.

    Only facts of lines that came or were edited, or whose account version changed, are computed anew, whatever month
    they belong to. They replace the stored ones by line, as accounts have lines in every part of the table, and the
    report is corrected by what they change. Every table records the night and skips it when it comes again, so a
    night that stopped midway goes on where it stopped. The facts record which versions of lines and accounts they hold.
    """
    upsert_load(lines, new_lines, f"night-{night}")
    add_versions(history, new_accounts, night)
    if night not in facts.applied("night"):
        now = {"lines": lines.current_version(), "accounts": history.current_version()}
        seen = next((e.params for e in reversed(facts.lineage()) if "lines" in e.params), {"lines": None, "accounts": now["accounts"]})
        changed = changed_facts(lines, history, seen["lines"], seen["accounts"]).persist()
        try:
            facts.create(changed.select(*FACT_COLUMNS).schema, if_absent=True)
            if night not in report.applied("night"):
                report.create(monthly_sales(changed).schema, if_absent=True)
                report.overwrite(corrected_sales(report.read(), changed.filter("change < 0"), changed.filter("change > 0")),
                                 params={"night": night})
            facts.replace_rows(changed.filter("new"), LINE_KEY, lines.version().num_rows, params={"night": night, **now})
        finally:
            changed.unpersist()
    return report.read()


def repair_prices(order_lines: DataFrame) -> DataFrame:
    """Price of every current line: its own, or else the item's last readable one up to the line's edit.

    ``price_source`` is ``own``, ``item`` or ``none``. Of prices at one time the greatest counts. The
    last price is carried from day to day for each item, and from row to row only within a day, so
    an item on very many lines is spread over many tasks.
    """
    newest = Window.partitionBy(LINE_KEY).orderBy(F.col(EDIT_TIME).desc())
    priced = order_lines.select(LINE_KEY, "stock_item_id", EDIT_TIME, parse_price(F.col("unit_price")).alias("own")) \
        .withColumns({"_rank": F.row_number().over(newest), "_day": F.to_date(EDIT_TIME),
                      "_seen": F.when(F.col("own").isNotNull(), F.struct(EDIT_TIME, "own"))})
    by_item = Window.partitionBy("stock_item_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = priced.groupBy("stock_item_id", "_day").agg(F.max("_seen").alias("_last")) \
        .withColumn("_before", F.max("_last").over(by_item)).drop("_last")
    by_day = Window.partitionBy("stock_item_id", "_day").orderBy(EDIT_TIME) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = priced.withColumn("_today", F.max("_seen").over(by_day)).filter("_rank = 1") \
        .join(carried, ["stock_item_id", "_day"], "left")
    item = F.coalesce(F.col("_today.own"), F.col("_before.own"))
    return found.select(LINE_KEY, "stock_item_id", F.coalesce("own", item).alias("price"),
                        F.when(F.col("own").isNotNull(), "own").when(item.isNotNull(), "item").otherwise("none")
                        .alias("price_source"))


SALES_FACTS_SQL = f"""
SELECT c.order_line_id, c.order_id, c.customer_id, c.stock_item_id, c.last_edited_when, c.quantity,
       {PRICE_SQL} AS price, CAST(c.quantity * {PRICE_SQL} AS DECIMAL(38,2)) AS amount,
       h.valid_from AS account_valid_from, h.customer_category, h.buying_group
FROM ({CURRENT_LINES_SQL}) c ASOF LEFT JOIN ({ACCOUNT_HISTORY_SQL}) h
  ON c.customer_id = h.customer_id AND c.last_edited_when >= h.valid_from
"""

PRICE_REPAIR_SQL = f"""
WITH cur AS (SELECT order_line_id, stock_item_id, last_edited_when, {PRICE_SQL} AS own FROM ({CURRENT_LINES_SQL}) c),
seen AS (SELECT stock_item_id, last_edited_when, max({PRICE_SQL}) AS price FROM order_lines
         GROUP BY ALL HAVING max({PRICE_SQL}) IS NOT NULL)
SELECT c.order_line_id, c.stock_item_id, coalesce(c.own, s.price) AS price,
       CASE WHEN c.own IS NOT NULL THEN 'own' WHEN s.price IS NOT NULL THEN 'item' ELSE 'none' END AS price_source
FROM cur c ASOF LEFT JOIN seen s ON c.stock_item_id = s.stock_item_id AND c.last_edited_when >= s.last_edited_when
"""
