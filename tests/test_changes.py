import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import duck, norm, rows, same_bag, sql_rows
from martkit import jobs
from martkit.operators.changes import delete_where, latest_per_key, merge_changes, unbroken_runs, update_where
from martkit.plans import students as sp
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable
from pyspark.sql import functions as F

import duckdb

TARGET = "id bigint, name string, value double"
SOURCE = "id bigint, name string, value double, type string"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("update_where", sp.UPDATE_WHERE_SQL),
    ("delete_where", sp.delete_where_sql()),
    ("merge_changes", sp.merge_batch_sql()),
    ("snapshot_write", "SELECT * FROM students"),
    ("read_as_of_version", sp.UPDATE_WHERE_SQL),
    ("restore_version", sp.UPDATE_WHERE_SQL),
    ("delete_all", "SELECT * FROM students WHERE false"),
    ("students_change_and_recover", sp.change_and_recover_sql()),
    ("apply_change_batches", sp.APPLY_CHANGE_BATCHES_SQL),
])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert same_bag(rows(getattr(jobs, name)(spark, path)), sql_rows(duck(path), sql))


def test_update_reads_old_row(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], TARGET)
    out = update_where(df, F.lit(True), {"name": F.col("value").cast("string"),
                                         "value": F.lit(9.0)}).first()
    assert (out.name, out.value) == ("2.0", 9.0)


def test_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 7.0)], TARGET)
    assert [r.id for r in delete_where(df, F.col("value") > 6).collect()] == [1]
    upd = update_where(df, F.col("value") > 6, {"value": F.lit(0.0)})
    assert sorted((r.id, r.value) for r in upd.collect()) == [(1, None), (2, 0.0)]


def test_tied_changes_fail(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame([(1, 1, "a", 1.0, "update", ts), (1, 1, "b", 2.0, "update", ts)],
                                    "batch_id int, id bigint, name string, value double, "
                                    "type string, changed_at timestamp_ntz")
    with pytest.raises(Exception):
        latest_per_key(changes, "id", "changed_at").collect()


ids = st.one_of(st.none(), st.integers(0, 6))
tags = st.sampled_from(["update", "delete", "insert", "upsert", None])
targets = st.lists(st.tuples(ids, st.sampled_from(["x", "y", None]), st.floats(0, 9)), max_size=8)
sources = st.lists(st.tuples(ids, st.sampled_from(["p", ""]), st.floats(0, 9), tags), max_size=6,
                   unique_by=lambda r: r[0] if r[0] is not None else object())


def duckdb_merge(target, source):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id BIGINT, name VARCHAR, value DOUBLE)")
    con.execute("CREATE TABLE s (id BIGINT, name VARCHAR, value DOUBLE, type VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", source)
    con.execute("""MERGE INTO t USING s ON t.id = s.id
        WHEN MATCHED AND s.type = 'update' THEN UPDATE SET id = s.id, name = s.name, value = s.value
        WHEN MATCHED AND s.type = 'delete' THEN DELETE
        WHEN NOT MATCHED AND s.type = 'insert' THEN INSERT VALUES (s.id, s.name, s.value)""")
    return con.execute("SELECT * FROM t").fetchall()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=targets, source=sources)
def test_merge_matches_duckdb(spark, target, source):
    t = spark.createDataFrame(target, TARGET)
    s = spark.createDataFrame(source, SOURCE)
    got = [tuple(r) for r in merge_changes(t, s, "id", "type").collect()]
    assert same_bag(got, duckdb_merge(target, source))


def brute_batches(students, changes):
    """Apply change batches one by one in plain Python."""
    table = [tuple(r) for r in students]
    for b in sorted({c[0] for c in changes}):
        rows = [c for c in changes if c[0] == b]
        latest = {}
        for c in rows:
            if c[1] is not None:
                latest.setdefault(c[1], []).append(c)
        src = []
        for cid, cs in latest.items():
            top = max(c[5] for c in cs)
            src.append([c for c in cs if c[5] == top][0])
        src += [c for c in rows if c[1] is None]
        by_id = {c[1]: c for c in src if c[1] is not None}
        out = []
        for t in table:
            c = by_id.get(t[0]) if t[0] is not None else None
            if c is None:
                out.append(t)
            elif c[4] == "update":
                out.append((c[1], c[2], c[3]))
            elif c[4] != "delete":
                out.append(t)
        ids = {t[0] for t in table if t[0] is not None}
        out += [(c[1], c[2], c[3]) for c in src if c[4] == "insert" and c[1] not in ids]
        table = out
    return table


def test_apply_change_batches_matches_python(spark, sf01):
    students = spark.read.parquet(f"{sf01}/students.parquet")
    changes = spark.read.parquet(f"{sf01}/student_changes.parquet").dropDuplicates()
    expected = brute_batches([tuple(r) for r in students.collect()],
                             [tuple(r) for r in changes.collect()])
    got = rows(jobs.apply_change_batches(spark, sf01))
    assert same_bag(got, [tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                          for r in expected])


def test_apply_change_batches_resumes(spark, sf01, scratch):
    students = spark.read.parquet(f"{sf01}/students.parquet")
    changes = spark.read.parquet(f"{sf01}/student_changes.parquet")
    table = SnapshotTable(spark, f"{scratch}/s")
    sp.apply_change_batches(table, students, changes, [1, 2, 3])
    assert table.current_version() == 3
    resumed = SnapshotTable(spark, f"{scratch}/s")
    out = sp.apply_change_batches(resumed, students, changes, [1, 2, 3, 4, 5])
    assert [e.params.get("batch_id") for e in resumed.versions()] == [0, 1, 2, 3, 4, 5]
    fresh = sp.apply_change_batches(SnapshotTable(spark, f"{scratch}/t"), students, changes,
                                    [1, 2, 3, 4, 5])
    assert same_bag(rows(out), rows(fresh))


def test_every_batch_version_reads_back_and_history_has_all(spark, sf01, odd, scratch):
    """Each version equals the batches up to it applied one by one, and so does the stored history."""
    shared_root(spark)
    for name, folder in (("plain", sf01), ("odd", odd)):
        students = spark.read.parquet(f"{folder}/students.parquet")
        changes = spark.read.parquet(f"{folder}/student_changes.parquet").dropDuplicates()
        table = SnapshotTable(spark, f"{scratch}/{name}")
        sp.apply_change_batches(table, students, changes)
        history = sp.student_history(students, changes).checkpoint()
        assert history.filter("to_version < from_version OR copies < 1").isEmpty()
        plain = [tuple(r) for r in students.collect()], [tuple(r) for r in changes.collect()]
        for version in (0, 1, 7, 20):
            expected = [tuple(norm(x) for x in r) for r in brute_batches(plain[0], [c for c in plain[1] if c[0] <= version])]
            assert same_bag(rows(table.read(version)), expected)
            assert same_bag(rows(sp.as_of(history, version)), expected)
            assert table.version(version).num_rows == len(expected)


def test_runs_of_equal_rows(spark):
    lives = spark.createDataFrame([("a", 0, 2), ("a", 3, None), ("b", 0, 1), ("b", 1, 4), ("c", 2, 3), ("c", 6, None), (None, 0, None)],
                                  "name string, since int, until int")
    assert same_bag(rows(unbroken_runs(lives)), [("a", 1, 0, None), ("b", 1, 0, 0), ("b", 2, 1, 1), ("b", 1, 2, 4),
                                                 ("c", 1, 2, 3), ("c", 1, 6, None), (None, 1, 0, None)])
