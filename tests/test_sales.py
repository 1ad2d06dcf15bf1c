"""Nightly sales tables and price repair; the repaired rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows, same_bag, sql_rows
from martkit import jobs
from martkit.plans import mart, sales
from martkit.plans.customers import account_versions, add_versions
from martkit.schemas import CUSTOMER_ACCOUNTS, ORDER_LINES
from martkit.snapshots import SnapshotTable
from martkit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [("sales_facts", sales.SALES_FACTS_SQL),
                                      ("order_lines_price_repair", sales.PRICE_REPAIR_SQL)])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert same_bag(rows(getattr(jobs, name)(spark, path)), sql_rows(duck(path), sql))


def test_prices_are_carried_over_days_and_ties_take_the_greatest(spark):
    lines = spark.createDataFrame([
        (1, 7, "2024-01-01 10:00:00", "2.00"), (2, 7, "2024-01-01 10:00:00", "3.00"),
        (3, 7, "2024-01-01 10:00:00", "n/a"), (4, 7, "2024-02-01 09:00:00", None),
        (5, 7, "2023-12-31 09:00:00", ""), (6, 8, "2024-02-01 09:00:00", "n/a"),
        (7, 7, "2024-03-01 09:00:00", "5.00"), (7, 7, "2024-03-02 09:00:00", "n/a")],
        "order_line_id bigint, stock_item_id int, t string, unit_price string") \
        .withColumn("last_edited_when", F.col("t").cast("timestamp_ntz")).drop("t")
    found = {r.order_line_id: (r.price and float(r.price), r.price_source) for r in sales.repair_prices(lines).collect()}
    assert found == {1: (2.0, "own"), 2: (3.0, "own"), 3: (3.0, "item"), 4: (3.0, "item"), 5: (None, "none"),
                     6: (None, "none"), 7: (5.0, "item")}
    assert sales.repair_prices(lines.filter("false")).count() == 0


def test_a_night_that_stopped_midway_is_repeated_without_loss(spark, sf01, scratch, monkeypatch):
    lines = read_table(spark, sf01, "order_lines").filter("order_line_id % 20 = 1")
    accounts = read_table(spark, sf01, "customer_accounts")
    deliveries = read_table(spark, sf01, "account_deliveries").filter("delivery_id <= 2")
    names = ("order_lines_current", "customer_history", "sales_facts", "sales_report")
    tables = lambda: [SnapshotTable(spark, f"{scratch}/{n}") for n in names]

    def run(night):
        new_lines = lines.filter(F.pmod("order_id", F.lit(2)) == night - 1)
        delivery = deliveries.filter(F.col("delivery_id") == night).select(*accounts.columns)
        return sales.nightly_sales(*tables(), new_lines, delivery, night)

    add_versions(tables()[1], accounts, 0)
    run(1)
    with monkeypatch.context() as stop:
        stop.setattr(sales, "sales_facts", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(2)
    report = rows(run(2))
    facts = sales.sales_facts(lines, account_versions(accounts, deliveries))
    assert same_bag(rows(tables()[2].read()), rows(facts))
    assert same_bag(report, rows(sales.monthly_sales(facts)))
    versions = [t.current_version() for t in tables()]
    assert same_bag(rows(run(2)), report) and [t.current_version() for t in tables()] == versions


def test_an_account_version_rewrites_only_the_facts_it_changes(spark, scratch):
    """Two customers with a line each in three parts of the table; all rows are made up."""
    def frame(schema, found):
        names = list(found[0])
        made = spark.createDataFrame([tuple(r.values()) for r in found], ", ".join(f"{n} string" for n in names))
        return made.select(*(F.col(f.name).cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema))

    def account(customer, start, category):
        return {"customer_id": customer, "valid_from": start, "customer_category": category}

    lines = frame(ORDER_LINES, [
        {"order_line_id": str(part * 1_000_000 + int(customer)), "customer_id": customer, "quantity": "2", "unit_price": "1.50",
         "last_edited_when": f"2024-0{part + 1}-10"} for part in range(3) for customer in "12"])
    tables = [SnapshotTable(spark, f"{scratch}/{n}") for n in ("lines", "history", "facts", "report")]
    first = frame(CUSTOMER_ACCOUNTS, [account("1", "2023-01-01", "A"), account("2", "2023-01-01", "A")])
    add_versions(tables[1], first, 0)
    sales.nightly_sales(*tables, lines, first.filter("false"), 1)
    late = frame(CUSTOMER_ACCOUNTS, [account("1", "2024-02-01", "B")])
    report = sales.nightly_sales(*tables, lines, late, 2)
    assert tables[2].version().rows_added == 2  # the lines of February and March, in two parts
    want = sales.sales_facts(lines, tables[1].read())
    assert same_bag(rows(tables[2].read()), rows(want)) and tables[2].version().num_rows == 6
    assert same_bag(rows(report), rows(sales.monthly_sales(want)))


def test_report_corrected_by_changed_facts_equals_a_full_count(spark):
    """Facts move to other months and categories, lose their amount, or come late; all are made up."""
    def facts(*found):
        return spark.createDataFrame(found, "order_line_id bigint, t string, customer_category string, a string").select(
            "order_line_id", F.col("t").cast("timestamp_ntz").alias("last_edited_when"), "customer_category",
            F.col("a").cast("decimal(38,2)").alias("amount"))

    old = facts((1, "2024-01-05", "A", "2.00"), (2, "2024-01-06", "A", "3.50"), (3, "2024-02-01", None, "1.00"),
                (4, "2024-02-02", "B", None), (5, "2024-03-01", "B", "7.00"), (6, "2024-04-01", "C", "-1.00"), (7, "2024-04-01", "C", "1.00"))
    new = facts((1, "2024-02-05", "A", "2.00"), (3, "2024-02-01", None, None), (5, "2024-03-01", "D", "7.00"), (8, "2024-01-01", "A", "0.00"))
    kept = old.join(new, "order_line_id", "left_anti")
    report = sales.corrected_sales(sales.monthly_sales(old), old.join(new, "order_line_id", "left_semi"), new)
    assert same_bag(rows(report), rows(sales.monthly_sales(kept.unionByName(new))))
    assert {(r.customer_category, r.revenue is None) for r in report.filter("month = '2024-02'").collect()} == {
        ("A", False), (None, True), ("B", True)}


def test_scheduled_runs_in_separate_calls_share_one_log(spark, sf01, scratch):
    inputs = [read_table(spark, sf01, n) for n in ("employees", "departments", "projects")]
    days = [dt.date(2024, 3, 31), dt.date(2024, 6, 30)]
    for day in days:
        mart.scheduled_refresh(SnapshotTable(spark, f"{scratch}/emp_detail"), SnapshotTable(spark, f"{scratch}/mart_runs"),
                               *inputs, day)
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    log = sorted(SnapshotTable(spark, f"{scratch}/mart_runs").read().collect())
    assert [r.refreshed_on for r in log] == days
    assert [r.employees for r in log] == [table.read(r.version).count() for r in log]
