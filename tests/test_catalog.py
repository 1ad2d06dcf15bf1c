"""Catalog tables in buckets; rows are made up."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows, same_bag, sql_rows
from martkit import jobs
from martkit.plans import order_lines
from martkit.sources.catalog import BucketedTable


def test_create_fill_and_join_without_a_shuffle(spark, scratch):
    run = uuid.uuid4().hex[:8]
    values = [(i % 50, f"n{i}") for i in range(500)] + [(None, "x"), (7, "it's")]
    tables = []
    for name in ("a", "b"):
        table = BucketedTable(spark, f"{name}_{run}", "id", 4)
        table.create(spark.createDataFrame([], "id bigint, name string").schema, f"{scratch}/it's {name}")
        table.insert(spark.createDataFrame(values, "id int, name string"))
        tables.append(table)
    a, b = (t.read() for t in tables)
    assert same_bag(rows(spark.sql(f"SELECT * FROM a_{run}")), values)
    joined = a.hint("merge").join(b, "id").groupBy("id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.agg(F.sum("count")).first()[0] == 49 * 100 + 121
    tables[0].insert(spark.createDataFrame([("z", 1)], "p string, q int").select("q", "p"), replace=True, by_position=True)
    assert rows(tables[0].read()) == [(1, "z")]
    tables[0].create(a.schema, f"{scratch}/it's a", if_absent=True)
    with pytest.raises(Exception):
        tables[0].create(a.schema, f"{scratch}/it's a")
    with pytest.raises(Exception):
        tables[0].insert(spark.createDataFrame([("no number", "x")], "id string, name string"))
    assert rows(tables[0].read()) == [(1, "z")]


def test_revenue_from_stored_tables(spark, sf01):
    assert same_bag(rows(jobs.revenue_from_catalog_tables(spark, sf01)), sql_rows(duck(sf01), order_lines.REVENUE_BY_CUSTOMER_CATEGORY_SQL))
