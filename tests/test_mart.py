import datetime as dt

import pytest
from pyspark.sql import functions as F

import expected_mart as em
from conftest import duck, rows, same_bag, sql_rows
from martkit import jobs
from martkit.plans import mart as mp
from martkit.schemas import DEPARTMENTS, EMPLOYEES, PROJECTS
from martkit.snapshots import SnapshotTable

AS_OF = "2025-01-31"


@pytest.fixture()
def small(spark):
    """Four employees, three departments, six projects; results worked out by hand.

    Names, dates and codes are made up for the test.
    """
    d = dt.date.fromisoformat
    emp = spark.createDataFrame([
        ("admin0", "Ari", "Analyst", d("2024-01-01"), 100, 10),
        ("admin1", "Bo", "Analyst", d("2023-01-31"), None, 2),
        ("admin2", "Cy", "Clerk", d("2024-02-01"), None, 2),
        ("admin3", "Di", "Manager", d("2020-01-01"), 500, 99),
    ], EMPLOYEES)
    dept = spark.createDataFrame([(2, "Sales", "Busan"), (10, "Research", "Seoul"),
                                  (30, "Legal", "Daegu")], DEPARTMENTS)
    proj = spark.createDataFrame([
        ("P1", "a", "2024-01-01", "2024-01-02", "admin0"),
        ("P1", "a", "2024-01-01", "2024-01-02", "admin0"),
        ("P2", "b", "2024-01-01", "2024-01-02", "admin1"),
        (None, "c", "2024-01-01", "2024-01-02", "admin1"),
        ("P3", "d", "2024-01-01", "2024-01-02", "admin3"),
        ("P4", "e", "2024-01-01", "2024-01-02", "admin9"),
    ], PROJECTS)
    return emp, dept, proj


def test_small_mart_by_hand(small):
    emp, dept, proj = small
    got = mp.employee_mart(emp, dept, proj, "2024-01-31").collect()
    assert [r.emp_id for r in got] == ["admin0", "admin1", "admin2"]
    assert [r.days_employed for r in got] == [30, 365, -1]
    assert [r.project_count for r in got] == [2, 1, 0]
    assert [r.bonus for r in got] == [100, None, None]
    assert {r.last_bonus_date for r in got} == {"9999-12-31"}


def test_small_reports_by_hand(spark, small, scratch):
    emp, dept, proj = small
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    mp.refresh_mart(table, emp, dept, proj, "2024-01-31")
    report = [tuple(r) for r in mp.projects_by_department(table.read()).collect()]
    assert report == [("10", "Research", 2), ("2", "Sales", 1)]
    jobs_report = [tuple(r) for r in mp.bonus_by_job(emp).collect()]
    assert jobs_report == [("Manager", 500), ("Analyst", 100), ("Clerk", None)]


def test_duplicate_department_doubles_count(spark, small):
    emp, dept, proj = small
    doubled = dept.unionByName(dept.filter(F.col("dept_id") == 10))
    got = {r.emp_id: r.project_count for r in mp.employee_mart(emp, doubled, proj, AS_OF).collect()}
    assert got == {"admin0": 4, "admin1": 1, "admin2": 0}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,expected,as_of", [
    ("employee_mart", em.employee_mart, AS_OF),
    ("refresh_mart", em.stored_mart, AS_OF),
    ("projects_by_department", em.projects_by_department, AS_OF),
    ("nightly_mart_job", em.projects_by_department, AS_OF),
    ("mart_restore_previous", em.stored_mart, "2025-01-30"),
    ("mart_backfill", em.mart_history, jobs.MONTH_ENDS_2024),
])
def test_matches_row_by_row_check(spark, request, folder, name, expected, as_of):
    path = request.getfixturevalue(folder)
    assert same_bag(rows(getattr(jobs, name)(spark, path)), list(expected(path, as_of)))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("mart_dropped_employees", mp.MART_DROPPED_EMPLOYEES_SQL),
    ("department_headcount", mp.DEPARTMENT_HEADCOUNT_SQL),
])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    got = rows(getattr(jobs, name)(spark, path))
    assert same_bag(got, sql_rows(duck(path), sql))


def test_bonus_by_job(spark, sf01, odd):
    for folder in (sf01, odd):
        got = rows(jobs.bonus_by_job(spark, folder))
        assert same_bag(got, em.bonus_by_job(folder))
        totals = [t for _, t in got if t is not None]
        assert totals == sorted(totals, reverse=True) and all(t is None for _, t in got[len(totals):])


def test_order(spark, sf01):
    ids = [r.emp_id for r in jobs.employee_mart(spark, sf01).collect()]
    assert ids == sorted(ids)
    assert rows(jobs.projects_by_department(spark, sf01)) == em.projects_by_department(sf01, AS_OF)


def test_bonus_order_nulls_last(spark, odd):
    totals = [r.tot_comm for r in jobs.bonus_by_job(spark, odd).collect()]
    present = [t for t in totals if t is not None]
    assert present == sorted(present, reverse=True)
    assert totals[len(present):] == [None] * (len(totals) - len(present))


def test_dropped_and_mart_cover_all_employees(spark, sf01):
    mart = {r.emp_id for r in jobs.employee_mart(spark, sf01).collect()}
    dropped = {r.emp_id for r in jobs.mart_dropped_employees(spark, sf01).collect()}
    everyone = {r.emp_id for r in spark.read.parquet(f"{sf01}/employees.parquet").collect()}
    assert not mart & dropped
    assert mart | dropped == everyone


def test_refresh_twice_no_duplicates(spark, sf01, scratch):
    from martkit.sources.tables import read_table
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    inputs = [read_table(spark, sf01, t) for t in ("employees", "departments", "projects")]
    mp.refresh_mart(table, *inputs, AS_OF)
    first = rows(table.read())
    mp.refresh_mart(table, *inputs, AS_OF)
    assert same_bag(rows(table.read()), first)
    assert table.current_version() == 2


def test_overflowing_count_fails_and_keeps_previous(spark, small, scratch):
    emp, dept, proj = small
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    mp.refresh_mart(table, emp, dept, proj, AS_OF)
    huge = mp.employee_mart(emp, dept, proj, AS_OF).withColumn(
        "project_count", F.lit(2**40).cast("bigint"))
    with pytest.raises(Exception):
        table.overwrite(mp.stored_mart(huge), by_position=True)
    assert table.current_version() == 1
    assert len(table.read().collect()) == 3


def test_backfill_replaces_only_given_dates(spark, sf01, scratch):
    from martkit.sources.tables import read_table
    inputs = [read_table(spark, sf01, t) for t in ("employees", "departments", "projects")]
    path = f"{scratch}/history"
    mp.store_mart_history(mp.employee_mart_history(*inputs, ["2024-01-31", "2024-02-29"]), path, ["2024-01-31", "2024-02-29"])
    mp.store_mart_history(mp.employee_mart_history(*inputs, ["2024-02-29"]), path, ["2024-02-29"])
    stored = mp.read_mart_history(spark, path)
    per_date = {r.refreshed_on: r["count"] for r in stored.groupBy("refreshed_on").count().collect()}
    n = mp.employee_mart(*inputs, AS_OF).count()
    assert per_date == {dt.date(2024, 1, 31): n, dt.date(2024, 2, 29): n}
    nobody = mp.employee_mart_history(inputs[0].filter("false"), *inputs[1:], ["2024-01-31"])
    mp.store_mart_history(nobody, path, ["2024-01-31"])
    left = mp.read_mart_history(spark, path).groupBy("refreshed_on").count().collect()
    assert [tuple(r) for r in left] == [(dt.date(2024, 2, 29), n)]


def test_increment_equals_full_refresh(spark, sf01, scratch):
    from martkit.sources.tables import read_table
    emp, dept, proj = [read_table(spark, sf01, t) for t in ("employees", "departments", "projects")]
    early = F.col("created_when") < "2024-07-01"
    table = SnapshotTable(spark, f"{scratch}/emp_detail")
    mp.refresh_mart(table, emp, dept, proj.filter(early), AS_OF)
    mp.apply_project_increment(table, emp, dept, proj.filter(~early), "h2")
    mp.apply_project_increment(table, emp, dept, proj.filter(~early), "h2")
    assert same_bag(rows(table.read()), list(em.stored_mart(sf01, AS_OF)))


def test_labels_survive_storage(spark, small, scratch):
    emp, dept, proj = small
    shown = mp.labelled(mp.employee_mart(emp, dept, proj, "2024-01-31"))
    assert shown.columns[0] == "사원번호" and len(shown.columns) == 12
    table = SnapshotTable(spark, f"{scratch}/labelled")
    table.create(shown.schema)
    table.append(shown)
    assert table.read().columns == shown.columns
    assert rows(table.read().orderBy("사원번호")) == rows(shown)


def test_default_run_date_is_today(spark, small):
    emp, dept, proj = small
    got = mp.employee_mart(emp, dept, proj).first()
    assert got.refreshed_on == dt.date.today()


def test_nightly_command_and_sql_view(spark, sf01, scratch):
    from martkit.cli import main
    assert main(["nightly", "--data", sf01, "--tables", scratch, "--as-of", AS_OF]) == 0
    assert main(["nightly", "--data", sf01, "--tables", scratch, "--as-of", AS_OF]) == 0
    table = SnapshotTable(spark, f"{scratch}/dept_project_report")
    assert [v.version for v in table.versions()] == [0, 1, 2]
    table.register_view("dept_report")
    got = rows(spark.sql("SELECT * FROM dept_report"))
    assert same_bag(got, em.projects_by_department(sf01, AS_OF))


def test_nightly_rerun_after_failure(spark, sf01, scratch, monkeypatch):
    from martkit.sources.tables import read_table
    inputs = [read_table(spark, sf01, t) for t in ("employees", "departments", "projects")]
    tables = {n: SnapshotTable(spark, f"{scratch}/{n}", n)
              for n in ("emp_detail", "dept_project_report", "job_bonus_report")}

    def broken(*_, **__):
        raise RuntimeError("job report failed")
    monkeypatch.setattr(mp, "bonus_by_job", broken)
    with pytest.raises(RuntimeError):
        mp.nightly_mart_job(tables, *inputs, AS_OF)
    monkeypatch.undo()
    report = mp.nightly_mart_job(tables, *inputs, AS_OF)
    assert same_bag(rows(report), em.projects_by_department(sf01, AS_OF))
    assert same_bag(rows(tables["emp_detail"].read()), list(em.stored_mart(sf01, AS_OF)))
    assert same_bag(rows(tables["job_bonus_report"].read()), em.bonus_by_job(sf01))
