import os

import pytest
from pyspark.sql import functions as F

from martkit.operators.changes import merge_changes
from martkit.plans import students as sp
from martkit.schemas import STUDENTS
from martkit.snapshots import (SnapshotTable, TableExistsError, TableNotFoundError,
                               VersionNotFoundError)

CHANGES = "id bigint, name string, value double, type string"


def demo(spark, scratch):
    """The six-row change demo, one version per statement; six students show each change."""
    t = SnapshotTable(spark, f"{scratch}/students")
    t.create(STUDENTS)
    t.append(spark.createDataFrame([(1, "Yve", 1.0)], STUDENTS))
    t.append(spark.createDataFrame([(2, "Omar", 2.5)], STUDENTS))
    t.append(spark.createDataFrame([(3, "Elia", 3.3)], STUDENTS))
    t.append(spark.createDataFrame([(4, "Ted", 4.7), (5, "Tiffany", 5.5), (6, "Vini", 6.3)],
                                   STUDENTS))
    t.overwrite(sp.raise_t_names(t.read()), operation="UPDATE")
    t.overwrite(sp.drop_high_values(t.read()), operation="DELETE")
    changes = spark.createDataFrame([(2, "Omar", 15.2, "update"), (3, "", None, "delete"),
                                     (7, "Blue", 7.7, "insert"), (11, "Diya", 8.8, "update")],
                                    CHANGES)
    t.overwrite(merge_changes(t.read(), changes, "id", "type"), operation="MERGE")
    t.delete_all()
    t.restore(7)
    return t


def bag(df):
    return sorted((r.id, r.name, round(r.value, 6) if r.value is not None else None)
                  for r in df.collect())


def test_golden_versions(spark, scratch):
    t = demo(spark, scratch)
    assert [v.version for v in t.versions()] == list(range(10))
    assert bag(t.read(0)) == []
    assert bag(t.read(3)) == [(1, "Yve", 1.0), (2, "Omar", 2.5), (3, "Elia", 3.3)]
    assert bag(t.read(5)) == [(1, "Yve", 1.0), (2, "Omar", 2.5), (3, "Elia", 3.3),
                              (4, "Ted", 5.7), (5, "Tiffany", 6.5), (6, "Vini", 6.3)]
    assert bag(t.read(6)) == [(1, "Yve", 1.0), (2, "Omar", 2.5), (3, "Elia", 3.3),
                              (4, "Ted", 5.7)]
    v7 = [(1, "Yve", 1.0), (2, "Omar", 15.2), (4, "Ted", 5.7), (7, "Blue", 7.7)]
    assert bag(t.read(7)) == v7
    assert bag(t.read(8)) == []
    assert bag(t.read()) == v7
    ops = [r.operation for r in t.history().collect()]
    assert ops[0] == "RESTORE" and ops[-1] == "CREATE TABLE"
    assert [r.num_rows for r in t.history().collect()] == [4, 0, 4, 4, 6, 6, 3, 2, 1, 0]


def test_history_times_do_not_go_back(spark, scratch):
    times = [r.written_at for r in demo(spark, scratch).history().collect()]
    assert times == sorted(times, reverse=True)


def test_detail(spark, scratch):
    t = demo(spark, scratch)
    d = t.detail().first()
    assert d.current_version == 9 and d.num_rows == 4 and d.num_files >= 1
    assert d.size_in_bytes > 0
    t.delete_all()
    d = t.detail().first()
    assert (d.num_rows, d.num_files, d.size_in_bytes) == (0, 0, 0)


def test_unknown_version_fails_and_changes_nothing(spark, scratch):
    t = demo(spark, scratch)
    with pytest.raises(VersionNotFoundError):
        t.read(42)
    with pytest.raises(VersionNotFoundError):
        t.restore(42)
    assert t.current_version() == 9


def test_create_twice_fails(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t")
    t.create(STUDENTS)
    with pytest.raises(TableExistsError):
        SnapshotTable(spark, f"{scratch}/t").create(STUDENTS)
    assert t.create(STUDENTS, if_absent=True) == 0


def test_missing_table(spark, scratch):
    with pytest.raises(TableNotFoundError):
        SnapshotTable(spark, f"{scratch}/none").read()


def test_failed_write_is_invisible_and_retry_is_clean(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t")
    t.create(STUDENTS)
    good = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], STUDENTS)
    bad = good.withColumn("value", F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                          .otherwise(F.col("value")))
    with pytest.raises(Exception):
        t.append(bad)
    fresh = SnapshotTable(spark, f"{scratch}/t")
    assert fresh.current_version() == 0
    assert fresh.read().count() == 0
    fresh.append(good)
    assert bag(fresh.read()) == [(1, "a", 1.0), (2, "b", 2.0)]
    assert [v.version for v in fresh.versions()] == [0, 1]
    assert len(os.listdir(f"{scratch}/t/data")) == 1  # nothing is left of the failed attempt


def test_restore_copies_no_files(spark, scratch):
    t = demo(spark, scratch)
    assert t.folders(9) == t.folders(7)


def test_demo_history_and_detail_jobs(spark, sf01):
    from conftest import duck
    from martkit import jobs
    history = jobs.table_history(spark, sf01).collect()
    assert [r.version for r in history] == [6, 5, 4, 3, 2, 1, 0]
    assert [r.operation for r in history] == ["RESTORE", "DELETE", "MERGE", "DELETE", "UPDATE",
                                              "WRITE", "CREATE TABLE"]
    con = duck(sf01)
    n = lambda sql: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    merged = n(sp.change_and_recover_sql())
    assert [r.num_rows for r in history] == [
        merged, 0, merged, n(sp.delete_where_sql(sp.UPDATE_WHERE_SQL)),
        n(sp.UPDATE_WHERE_SQL), n("SELECT * FROM students"), 0]
    detail = jobs.table_detail(spark, sf01).first()
    assert (detail.name, detail.current_version, detail.num_rows) == ("students", 6, merged)
    assert detail.num_files > 0 and detail.location.endswith("/students")


def test_replaced_rows_are_read_once_and_cleared_away_when_they_outnumber_the_rest(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/keyed")
    frame = lambda *found: spark.createDataFrame(found, "id bigint, v string")
    table.create(frame((1, "a")).schema)
    table.replace_rows(frame((1, "a"), (2, "a")), "id", 2)
    for value in "bcdef":
        table.replace_rows(frame((2, value), (3, value)), "id", 3)
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, value), (3, value)]
        assert table.detail().first()["num_rows"] == 3
        assert sum(table.folders().values()) <= 2 * 3 + 2
    assert "COMPACT" in [v.operation for v in table.versions()]
    assert sorted(map(tuple, table.read(2).collect())) == [(1, "a"), (2, "b"), (3, "b")]
    with pytest.raises(ValueError):
        table.append(frame((4, "g")))
