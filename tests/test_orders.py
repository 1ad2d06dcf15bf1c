"""Retention and invoices against SQL, and invoice runs that are repeated; the few orders are made up."""

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows, same_bag, sql_rows
from martkit import jobs
from martkit.plans import orders
from martkit.snapshots import SnapshotTable


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [("customer_retention", orders.CUSTOMER_RETENTION_SQL), ("invoice_run", orders.INVOICE_RUN_SQL)])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert same_bag(rows(getattr(jobs, name)(spark, path)), sql_rows(duck(path), sql))


def test_no_order_is_invoiced_twice(spark, scratch):
    def lines(*found):
        return spark.createDataFrame(found, "order_line_id bigint, order_id bigint, customer_id bigint, quantity int, unit_price string, "
                                            "tax_rate double, picked int").select("*", F.lit("2024-01-01").cast("timestamp_ntz").alias("last_edited_when"),
                                            F.when(F.col("picked") == 1, F.lit("2024-01-02").cast("timestamp_ntz")).alias("picking_completed_when"))

    roots = spark.createDataFrame([(1, 9), (2, None)], "customer_id bigint, root_customer_id bigint")
    run = lambda *found: {r[0]: tuple(map(str, r[1:])) for r in orders.invoice_run(
        *(SnapshotTable(spark, f"{scratch}/{n}") for n in ("invoices", "held")), lines(*found), roots).collect()}
    first = [(1, 10, 1, 3, "0.05", 15.0, 1), (2, 10, 1, 1, "0.10", 15.0, 1), (3, 11, 1, 1, "1.00", 15.0, 0), (4, 12, 2, 1, "1.00", 15.0, 1),
             (5, 13, 1, 0, "1.00", 15.0, 1), (6, 14, 1, 1, "1.00", 15.0, 1), (7, 14, 2, 1, "1.00", 15.0, 1)]
    expected = {10: ("1", "9", "0.25", "0.04", "None"), 12: ("2", "None", "None", "None", "customer"), 13: ("1", "9", "None", "None", "line"),
                14: ("None", "None", "None", "None", "customer")}
    assert run(*first) == expected
    changed = [(1, 10, 1, 99, "9.00", 15.0, 1), (3, 11, 1, 1, "1.00", 15.0, 1), (5, 13, 1, 2, "1.00", 10.0, 1)]
    assert run(*changed) == {10: expected[10], 11: ("1", "9", "1.00", "0.15", "None"), 13: ("1", "9", "2.00", "0.20", "None")}
    assert len(SnapshotTable(spark, f"{scratch}/invoices").read().collect()) == 3
