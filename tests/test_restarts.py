"""Jobs that are stopped, restored or fed late must end like one full run. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import expected_mart as em
from conftest import rows, same_bag
from martkit import jobs
from martkit.functions.text import parse_price
from martkit.operators.chains import resolve_roots
from martkit.plans import mart as mp
from martkit.plans import students as sp
from martkit.plans.customers import copy_changed_rows
from martkit.schemas import EMP_DETAIL, PROJECTS, STUDENT_CHANGES, STUDENTS
from martkit.snapshots import SnapshotTable
from martkit.sources.incremental import land_new_files
from martkit.streaming.mart import stream_mart_refresh
from martkit.streaming.students import merge_change_stream

ACCOUNTS = "customer_id bigint, name string, valid_from timestamp_ntz"


def day(n):
    return dt.datetime(2025, 1, n)


def test_old_files_are_landed_too(spark, scratch):
    one = spark.createDataFrame([(1, "a", 1.0)], STUDENTS)
    one.coalesce(1).write.parquet(f"{scratch}/in")
    table = SnapshotTable(spark, f"{scratch}/table")
    land_new_files(spark, f"{scratch}/in", STUDENTS, table)
    before = set(os.listdir(f"{scratch}/in"))
    one.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    long_ago = dt.datetime.now().timestamp() - 30 * 86400
    for name in set(os.listdir(f"{scratch}/in")) - before:
        os.utime(f"{scratch}/in/{name}", (long_ago, long_ago))
    assert land_new_files(spark, f"{scratch}/in", STUDENTS, table).count() == 2


def test_customer_copy_after_a_restore_and_with_equal_times(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/customers")
    source = [(1, "a", day(1)), (2, "b", day(2))]

    def since(mark):
        df = spark.createDataFrame(source, ACCOUNTS)
        return df if mark is None else df.where(F.col("valid_from") >= F.lit(mark).cast("timestamp_ntz"))

    copy_changed_rows(table, since)
    good = table.current_version()
    source.append((3, "c", day(5)))
    copy_changed_rows(table, since)
    table.restore(good)
    source[1] = (2, "B", day(2))
    assert same_bag(rows(copy_changed_rows(table, since)), source)


def test_restored_versions_forget_what_was_undone(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.create(STUDENTS, params={"load": 0})
    one = spark.createDataFrame([(1, "a", 1.0)], STUDENTS)
    table.append(one, params={"load": 1})
    table.append(one, params={"load": 2})
    table.restore(1)
    table.append(one, params={"load": 3})
    assert table.applied("load") == {0, 1, 3}
    assert table.detail().first()["location"].startswith("file:/")


def test_table_appears_with_its_first_rows(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    bad = spark.range(3).select(F.raise_error(F.lit("broken source")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        table.create(bad.schema, rows=bad)
    table.refresh()
    assert not table.exists()
    students = spark.createDataFrame([(1, "a", 1.0)], STUDENTS)
    changes = spark.createDataFrame([], STUDENT_CHANGES)
    assert rows(sp.apply_change_batches(table, students, changes)) == [(1, "a", 1.0)]
    assert table.current_version() == 0


def test_change_batch_spread_over_two_runs(spark, scratch):
    students = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], STUDENTS)
    columns = ["batch_id", "id", "name", "value", "type", "changed_at"]
    parts = [[(1, 1, "A", 5.0, "update", day(1))], [(1, 2, "", None, "delete", day(2))]]

    def run(part, **options):
        df = spark.createDataFrame(part, "batch_id int, id bigint, name string, value double, type string, "
                                         "changed_at timestamp_ntz").select(*columns)
        df.select(*STUDENT_CHANGES.names).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return merge_change_stream(spark, students, f"{scratch}/in", STUDENT_CHANGES, SnapshotTable(spark, f"{scratch}/t"),
                                   SnapshotTable(spark, f"{scratch}/staged"), f"{scratch}/ckpt", **options)

    assert len(rows(run(parts[0]))) == 2
    assert rows(run(parts[1], complete=True)) == [(1, "A", 5.0)]
    with pytest.raises(Exception, match="which were merged"):
        run([(1, 1, "late", 0.0, "update", day(3))])


def test_mart_stream_resumes_after_a_stop_before_the_base_mart(spark, sf01, scratch):
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    table.create(EMP_DETAIL)  # the job was stopped right after this
    source = spark.read.parquet(f"{sf01}/projects.parquet")
    early = F.col("created_when") < "2023-01-01"
    sides = [spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("employees", "departments")]
    for part in (source.where(early), source.where(~early)):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/in")
        got = stream_mart_refresh(spark, *sides, f"{scratch}/in", table, f"{scratch}/ckpt", "2025-01-31")
    assert same_bag(rows(got), list(em.stored_mart(sf01, "2025-01-31")))


def test_mart_versions_differ_where_rows_do(spark):
    row = ("e1", "n", "j", "2024-01-01", "1", "2", "d", "l", 3, 4, "9999-12-31", "2025-01-31")
    frame = lambda *r: spark.createDataFrame(list(r), EMP_DETAIL)
    a = frame(row, ("e2", *row[1:]), ("e3", *row[1:]))
    b = frame(row, ("e2", *row[1:8], 9, *row[9:]), ("e4", *row[1:]))
    assert sorted(rows(mp.mart_version_diff(a, b))) == [("e2", "changed"), ("e3", "removed"), ("e4", "added")]


def test_jobs_add_versions_to_the_callers_tables(spark, sf01, scratch):
    for day_of_month in (30, 31):
        jobs.refresh_mart(spark, sf01, dt.date(2025, 1, day_of_month), tables=scratch)
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    assert table.applied("as_of") == {"2025-01-30", "2025-01-31"}
    assert jobs.generate_projects(spark, sf01, n=17).count() == 17


def test_price_with_a_line_break_is_no_price(spark):
    df = spark.createDataFrame([("12.50",), ("12.50\n",), (" 3 ",)], "p string")
    assert [str(r[0]) for r in df.select(parse_price(F.col("p"))).collect()] == ["12.50", "None", "3.00"]


def test_chain_distances_do_not_overflow_on_circles(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (4, 4), (5, 4)], "id bigint, up bigint")
    got = {r[0]: (r[1], r[2]) for r in resolve_roots(nodes, "id", "up").collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (4, 0), 5: (4, 1)}
