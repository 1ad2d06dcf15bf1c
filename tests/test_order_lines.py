import math

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows, same_bag, sql_rows
from martkit import jobs
from martkit.operators import chains
from martkit.plans import customers
from martkit.plans import order_lines as ol
from martkit.plans import uploads as up
from martkit.schemas import ORDER_LINES
from martkit.snapshots import SnapshotTable

ORACLES = [
    ("orphan_order_lines", ol.ORPHAN_ORDER_LINES_SQL),
    ("order_lines_picking_backlog", ol.PICKING_BACKLOG_SQL),
    ("revenue_by_customer_category", ol.REVENUE_BY_CUSTOMER_CATEGORY_SQL),
    ("buying_group_revenue", ol.BUYING_GROUP_REVENUE_SQL),
    ("customer_monthly_revenue", ol.CUSTOMER_MONTHLY_REVENUE_SQL),
    ("stock_item_totals", ol.STOCK_ITEM_TOTALS_SQL),
    ("customer_order_counts", ol.CUSTOMER_ORDER_COUNTS_SQL),
    ("bill_to_root_accounts", chains.BILL_TO_ROOTS_SQL),
    ("revenue_by_billing_root", ol.REVENUE_BY_BILLING_ROOT_SQL),
    ("order_lines_dedup", ol.ORDER_LINES_DEDUP_SQL),
    ("rejected_lines_by_reason", ol.REJECTED_BY_REASON_SQL),
    ("customer_credit_exposure", ol.CREDIT_EXPOSURE_SQL),
    ("order_lines_validate", ol.ORDER_LINES_VALIDATE_SQL),
    ("order_lines_upsert", ol.ORDER_LINES_UPSERT_SQL),
    ("order_lines_monthly_folders", ol.ORDER_LINES_MONTHLY_SQL),
    ("editor_project_counts", up.EDITOR_PROJECT_COUNTS_SQL),
    ("employee_duplicate_keys", up.EMPLOYEE_DUPLICATE_KEYS_SQL),
    ("project_code_collisions", up.PROJECT_CODE_COLLISIONS_SQL),
    ("project_date_checks", up.PROJECT_DATE_CHECKS_SQL),
    ("projects_clean", up.PROJECTS_CLEAN_SQL),
    ("department_workload", up.DEPARTMENT_WORKLOAD_SQL),
    ("customer_account_history", customers.ACCOUNT_HISTORY_SQL),
    ("items_ordered_together", ol.ITEMS_ORDERED_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES)
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert same_bag(rows(getattr(jobs, name)(spark, path)), sql_rows(duck(path), sql))


def test_stock_totals_order(spark, sf01):
    q = [r.quantity for r in jobs.stock_item_totals(spark, sf01).collect()]
    present = [x for x in q if x is not None]
    assert present == sorted(present, reverse=True)
    assert all(x is None for x in q[len(present):])


def test_price_parsing(spark):
    df = spark.createDataFrame([(" 12.50 ",), ("209,72",), ("1,234.50",), ("",), ("n/a",),
                                (None,), ("7",), ("3.456",), ("-1.00",)], "unit_price string")
    got = [r.p for r in df.select(ol.parse_price(F.col("unit_price")).alias("p")).collect()]
    from decimal import Decimal
    assert got == [Decimal("12.50"), None, None, None, None, None, Decimal("7.00"), None, None]


def test_approx_distinct_within_bounds(spark, sf01):
    est = {r.stock_item_id: r.customers
           for r in jobs.approx_distinct_customers_per_item(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT stock_item_id, count(DISTINCT customer_id) FROM order_lines GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - v) / v if v else est[k] for k, v in exact.items()]
    assert all(e <= 0.25 for e in errs)
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)
    assert all(est[k] == 0 for k, v in exact.items() if v == 0)


def test_approx_quantiles_rank_error(spark, sf01):
    got = {r.stock_item_id: (r.p50, r.p90) for r in jobs.approx_quantity_quantiles(spark, sf01).collect()}
    con = duck(sf01)
    per_item = {}
    for item, q in con.execute(f"SELECT stock_item_id, quantity FROM ({ol.CURRENT_LINES_SQL}) "
                               "WHERE quantity IS NOT NULL").fetchall():
        per_item.setdefault(item, []).append(q)
    assert got.keys() == per_item.keys()
    for item, values in per_item.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[item]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_items(spark, sf01):
    got = {r.stock_item_id: r.lines for r in jobs.approx_top_stock_items(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT stock_item_id, count(*) FROM order_lines GROUP BY 1 ORDER BY 2 DESC").fetchall())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    assert all(exact[k] == v for k, v in got.items())
    assert all(exact[k] >= tenth for k in got)
    assert 1042 in got


def test_sample_bounds_and_repeatability(spark, sf01):
    df = spark.read.parquet(f"{sf01}/order_lines.parquet")
    n = df.count()
    a = ol.sample_rows(df, 0.01, 5)
    count = a.count()
    assert abs(count - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    split = spark.read.option("maxPartitionBytes", 64 * 1024).parquet(f"{sf01}/order_lines.parquet")
    assert same_bag(rows(a), rows(ol.sample_rows(split, 0.01, 5)))
    assert not same_bag(rows(a), rows(ol.sample_rows(df, 0.01, 6)))


def test_upsert_loads_in_any_grouping(spark, sf01, scratch):
    df = spark.read.parquet(f"{sf01}/order_lines.parquet")
    table = SnapshotTable(spark, f"{scratch}/current")
    late_first = df.filter(F.col("order_line_id") % 3 == 0)
    ol.upsert_load(table, df.exceptAll(late_first), "a")
    ol.upsert_load(table, late_first, "b")
    ol.upsert_load(table, late_first, "b")
    ol.upsert_load(table, late_first, "b-again")
    assert same_bag(rows(table.read()), sql_rows(duck(sf01), ol.CURRENT_LINES_SQL))


def test_checked_split(spark, sf01, scratch):
    tables = [SnapshotTable(spark, f"{scratch}/{name}") for name in ("clean", "rejected")]
    ol.store_checked(spark.read.parquet(f"{sf01}/order_lines.parquet"), *tables)
    clean, rejected = (t.read() for t in tables)
    total = spark.read.parquet(f"{sf01}/order_lines.parquet").count()
    assert clean.count() + rejected.count() == total
    assert clean.filter(F.col("price").isNull()).count() == 0
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert set(rejected.columns) == set(ORDER_LINES.names) | {"reason"}


def test_late_arrivals_match_a_sequential_scan(spark, sf01):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{sf01}/order_lines.parquet",
                          columns=["order_line_id", "last_edited_when"]).to_pylist()
    expected, latest = [], None
    for row in table:
        ts = row["last_edited_when"]
        if latest is not None and (latest - ts).total_seconds() > 3600:
            expected.append((row["order_line_id"], int((latest - ts).total_seconds() // 1)))
        latest = ts if latest is None or ts > latest else latest
    df = spark.read.parquet(f"{sf01}/order_lines.parquet")
    got = [(r.order_line_id, r.late_by_seconds)
           for r in ol.late_arrivals(df, chunk_rows=997).collect()]
    assert sorted(got) == sorted(expected)
    assert expected


@pytest.mark.parametrize("report", ["picking_backlog", "customer_monthly_revenue",
                                    "stock_item_totals", "approx_quantity_quantiles"])
def test_reports_over_a_current_table(spark, odd, report):
    df = spark.read.parquet(f"{odd}/order_lines.parquet")
    fn = getattr(ol, report)
    assert same_bag(rows(fn(ol.current_lines(df), current=True)), rows(fn(df)))


def test_account_reports_over_a_current_table(spark, odd):
    df = spark.read.parquet(f"{odd}/order_lines.parquet")
    accounts = spark.read.parquet(f"{odd}/customer_accounts.parquet")
    cur = ol.current_lines(df)
    for fn in (ol.orphan_lines, ol.revenue_by_customer_category, ol.customer_order_counts,
               ol.credit_exposure):
        assert same_bag(rows(fn(cur, accounts, current=True)), rows(fn(df, accounts)))
