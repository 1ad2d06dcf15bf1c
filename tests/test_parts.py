"""Tables stored in parts: merges keep untouched folders, and log lines stay short. All rows are made up."""

import datetime as dt
import os

import pytest

from conftest import rows, same_bag
from martkit.operators.versions import hashed_parts, upsert_newest
from martkit.plans.customers import account_history, apply_delivery
from martkit.schemas import STUDENTS
from martkit.snapshots import SnapshotTable, register_tables

VERSIONS = "id bigint, name string, at timestamp_ntz"


def day(n):
    return dt.datetime(2025, 1, n)


def test_merge_keeps_untouched_folders(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    first = [(i, f"n{i}", day(2)) for i in range(40)] + [(None, "no id", day(2))]
    table.create(spark.createDataFrame([], VERSIONS).schema)
    upsert_newest(table, spark.createDataFrame(first, VERSIONS), "id", "at", "id div 10")
    before = table.folders()
    assert len(before) == 5 and sum(before.values()) == 41
    load = [(12, "new", day(3)), (13, "too old", day(1)), (55, "added", day(1))]
    upsert_newest(table, spark.createDataFrame(load, VERSIONS), "id", "at", "id div 10")
    after = table.folders()
    assert len(set(before) & set(after)) == 4 and len(after) == 6
    want = [r for r in first if r[0] != 12] + [load[0], load[2]]
    assert same_bag(rows(SnapshotTable(spark, f"{scratch}/t").read()), want)
    assert table.version().num_rows == len(want) == table.detail().first()["num_rows"]
    assert same_bag(rows(table.read(1)), first)
    table.restore(1)
    assert table.folders() == before


def test_merge_after_append_and_with_another_rule(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    frame = lambda *r: spark.createDataFrame(list(r), VERSIONS)
    table.create(frame().schema, rows=frame((1, "a", day(1)), (30, "b", day(1))))
    upsert_newest(table, frame((1, "A", day(2))), "id", "at", "id div 10")
    table.append(frame((2, "c", day(1)), (31, "d", day(1))))
    upsert_newest(table, frame((31, "D", day(2))), "id", "at", "id div 10")
    want = [(1, "A", day(2)), (2, "c", day(1)), (30, "b", day(1)), (31, "D", day(2))]
    assert same_bag(rows(table.read()), want)
    upsert_newest(table, frame((2, "C", day(1))), "id", "at", hashed_parts("id", 3), replace_ties=True)
    want[1] = (2, "C", day(1))
    assert same_bag(rows(table.read()), want)
    assert table.version().num_rows == 4


def test_log_lines_do_not_grow(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.create(STUDENTS)
    one = spark.createDataFrame([(1, "a", 1.0)], STUDENTS).coalesce(1)
    for _ in range(40):
        table.append(one)
    size = lambda v: os.path.getsize(f"{scratch}/t/_log/v={v}/line.json")
    assert size(40) <= size(2) + 6  # more digits in three numbers
    assert SnapshotTable(spark, f"{scratch}/t").read(17).count() == 17


def test_stored_tables_are_readable_by_name(spark, scratch):
    one = spark.createDataFrame([(1, "a", 1.0)], STUDENTS)
    tables = [SnapshotTable(spark, f"{scratch}/{name}") for name in ("Pupils", "former pupils")]
    for table in tables:
        table.create(STUDENTS, rows=one)
    tables[1].delete_all()
    one.write.parquet(f"{scratch}/no_table")
    assert sorted(rows(register_tables(spark, scratch))) == [("former pupils", 3, 0), ("pupils", 3, 1)]
    tables[0].append(one)
    register_tables(spark, scratch)
    assert spark.sql("SELECT count(*) FROM PUPILS").first()[0] == 2
    assert register_tables(spark, f"{scratch}/nothing").count() == 0


def test_account_history_goes_on_after_a_stop(spark, scratch):
    history, latest = (SnapshotTable(spark, f"{scratch}/{name}") for name in ("history", "latest"))
    frame = lambda *r: spark.createDataFrame([(*x[:1], x[1], day(x[2])) for x in r],
                                             "customer_id bigint, name string, valid_from timestamp_ntz")
    accounts = frame((1, "a", 5), (2, "b", 5))
    deliveries = [frame((1, "older", 2), (3, "new", 6)), frame((1, "mended", 5), (2, "B", 7))]
    apply_delivery(history, latest, accounts, 0)
    latest.restore(0)  # as if the job had stopped before the latest rows were written
    numbered = deliveries[0].selectExpr("1L AS delivery_id", "*").union(deliveries[1].selectExpr("2L AS delivery_id", "*"))
    for _ in range(2):
        got = account_history(history, latest, accounts, numbered)
    want = [(1, "older", day(2), day(5), False), (1, "mended", day(5), None, True), (2, "b", day(5), day(7), False),
            (2, "B", day(7), None, True), (3, "new", day(6), None, True)]
    assert same_bag(rows(got), want)
    assert same_bag(rows(latest.read()), [r[:3] for r in want if r[4]])
    assert history.current_version() == 3
