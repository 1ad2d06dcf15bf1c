"""The employee mart, its stored form and the reports built on it.

The mart has one row per employee with a matching department: the greatest
value of each attribute over every (employee row, department row, project
row) combination, and the number of combinations that carry a project code.

Catalyst does not aggregate below a join, so the plan does it by hand. The
combination count factors as

    project_count(e) = sum over e's rows of (department rows matching the row)
                       * (project rows edited by e with a code)

so departments are reduced to one row per code, employees to one row per key,
and projects to one count per editor *before* anything is joined. The two
one-row-per-key sides are then joined without fan-out, and the hot editors
(a few staff edit a fifth of all projects) are folded by the map-side partial
aggregation instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.casting import conform, strict_cast
from martkit.operators.versions import hashed_parts
from martkit.schemas import EMP_DETAIL
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable

# The sentinel the mart stores for "no bonus payment date yet".
OPEN_END_DATE = "9999-12-31"

# The stored mart is kept in parts by employee, so an increment rewrites only those it touches.
MART_PARTS = hashed_parts("emp_id")

MART_COLUMNS = ["emp_id", "emp_name", "job", "hire_date", "days_employed", "dept_id",
                "dept_name", "dept_location", "project_count", "bonus", "last_bonus_date",
                "refreshed_on"]


# Korean column labels of the mart as the reporting tool shows it, in column
# order (the project count's label is written with spaces in the preview).
MART_LABELS = ["사원번호", "사원명", "직무", "입사일", "입사일수", "부서코드", "부서명",
               "부서위치", "진행프로젝트수", "누적상여금", "최종상여금지급일", "스케쥴최종수행일"]


def as_date(value: dt.date | str | None) -> Column:
    """A date literal from a ``date`` or ISO text; None means the day of the run."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def labelled(mart: DataFrame) -> DataFrame:
    """The mart (or stored mart) with the reporting tool's Korean column labels."""
    return mart.select(*[F.col(c).alias(label) for c, label in zip(MART_COLUMNS, MART_LABELS)])


def department_side(departments: DataFrame) -> DataFrame:
    """One row per department code: its row count and greatest name and city."""
    return (departments.filter(F.col("dept_id").isNotNull())
            .groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("dept_rows"),
                 F.max("dept_name").alias("dept_name"),
                 F.max("location").alias("dept_location")))


def employee_side(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per employee key with a matching department.

    ``dept_matches`` counts (employee row, department row) pairs, the factor the
    project count is multiplied by. ``first_hired`` keeps the earliest hire date,
    from which the greatest day count for any run date follows.
    """
    dept = department_side(departments)
    pairs = employees.join(dept, "dept_id", "inner")
    return (pairs.groupBy("emp_id")
            .agg(F.max("emp_name").alias("emp_name"),
                 F.max("job").alias("job"),
                 F.max("hire_date").alias("hire_date"),
                 F.min("hire_date").alias("first_hired"),
                 F.max("dept_id").alias("dept_id"),
                 F.max("dept_name").alias("dept_name"),
                 F.max("dept_location").alias("dept_location"),
                 F.max("comm").alias("bonus"),
                 F.sum("dept_rows").alias("dept_matches")))


def editor_counts(projects: DataFrame) -> DataFrame:
    """Projects with a code per exact ``last_edited_by`` value."""
    return (projects.filter(F.col("last_edited_by").isNotNull())
            .groupBy("last_edited_by")
            .agg(F.count("proj_code").alias("coded_projects")))


def mart_base(emp: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the per-employee side to the per-editor counts; no run date yet."""
    joined = emp.join(counts, emp["emp_id"] == counts["last_edited_by"], "left")
    return joined.select(
        "emp_id", "emp_name", "job", "hire_date", "first_hired",
        "dept_id", "dept_name", "dept_location",
        (F.col("dept_matches") * F.coalesce(F.col("coded_projects"), F.lit(0)))
        .cast("bigint").alias("project_count"),
        "bonus")


def mart_from_sides(emp: DataFrame, counts: DataFrame, as_of: Column) -> DataFrame:
    """Finish the mart from the per-employee side and the per-editor counts."""
    return mart_base(emp, counts).select(
        "emp_id", "emp_name", "job", "hire_date",
        F.datediff(as_of, F.col("first_hired")).alias("days_employed"),
        "dept_id", "dept_name", "dept_location", "project_count", "bonus",
        F.lit(OPEN_END_DATE).alias("last_bonus_date"),
        as_of.alias("refreshed_on"))


def employee_mart(employees: DataFrame, departments: DataFrame, projects: DataFrame,
                  as_of: dt.date | str | None = None, sort: bool = True) -> DataFrame:
    """The mart for run date ``as_of`` (default today), sorted by ``emp_id`` unless ``sort`` is off."""
    mart = mart_from_sides(employee_side(employees, departments), editor_counts(projects),
                           as_date(as_of))
    return mart.orderBy("emp_id") if sort else mart


def stored_mart(mart: DataFrame) -> DataFrame:
    """The mart in the stored table's declared types, matched by position.

    Dates become ``yyyy-MM-dd`` text and numbers decimal text; a project count
    beyond the int range fails the cast rather than wrapping.
    """
    return conform(mart.select(*MART_COLUMNS), EMP_DETAIL, by_position=True)


def refresh_mart(table: SnapshotTable, employees: DataFrame, departments: DataFrame,
                 projects: DataFrame, as_of: dt.date | str) -> int:
    """Replace the stored mart with the mart for ``as_of`` as one new version.

    The table is created if absent. Readers see the old contents until the new
    version commits, and a failed run leaves them current. No global sort is
    written: a table has no row order.
    """
    table.create(EMP_DETAIL, if_absent=True)
    mart = employee_mart(employees, departments, projects, as_of, sort=False)
    return table.overwrite(stored_mart(mart), operation="WRITE",
                           params={"as_of": str(as_of)}, by_position=True, part_by=MART_PARTS)


def scheduled_refresh(table: SnapshotTable, runs: SnapshotTable, employees: DataFrame, departments: DataFrame,
                      projects: DataFrame, as_of: dt.date) -> None:
    """Refresh the stored mart for ``as_of`` and add a row to ``runs`` on what was stored."""
    version = refresh_mart(table, employees, departments, projects, as_of)
    run = table.read(version).agg(
        F.lit(as_of).alias("refreshed_on"), F.lit(version).cast("bigint").alias("version"),
        F.count(F.lit(1)).alias("employees"),
        F.coalesce(F.sum("project_count"), F.lit(0)).cast("bigint").alias("projects"))
    runs.create(run.schema, if_absent=True)
    runs.append(run)


def department_matches(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per employee key, the number of (employee row, department row) pairs."""
    return employee_side(employees, departments).select("emp_id", "dept_matches")


def apply_project_increment(table: SnapshotTable, employees: DataFrame, departments: DataFrame,
                            increment: DataFrame, increment_id: str,
                            matches: DataFrame | None = None) -> int:
    """Add the projects of one increment to the stored mart as one new version.

    Only employees edited in the increment change: their count grows by
    (their department matches) x (new coded projects). Every other row keeps
    its stored values, and parts without a changed employee keep their files. An increment already recorded under ``increment_id``
    is skipped, so applying it twice changes nothing. ``matches`` may carry
    ``department_matches`` computed once for many increments.
    """
    if increment_id in table.applied("increment"):
        return table.current_version()
    emp = matches if matches is not None else department_matches(employees, departments)
    new = editor_counts(increment)
    delta = (emp.join(new, emp["emp_id"] == new["last_edited_by"], "inner")
             .select("emp_id", (F.col("dept_matches") * F.col("coded_projects")).alias("_delta")))
    shared_root(table.spark)
    delta = delta.checkpoint()

    def add(stored: DataFrame) -> DataFrame:
        count = F.col("project_count") + F.coalesce(F.col("_delta"), F.lit(0))
        return (stored.join(delta, "emp_id", "left")
                .withColumn("project_count", strict_cast(count, T.IntegerType(), "project_count"))
                .select(*EMP_DETAIL.names))

    return table.merge_parts(delta, add, MART_PARTS, params={"increment": increment_id})


def projects_by_department(stored: DataFrame, sort: bool = True) -> DataFrame:
    """Project counts of the stored mart per department code and name.

    Codes are text, so ``'10'`` sorts before ``'2'``; NULL sorts first. Leave
    ``sort`` off when the result is stored: a table keeps no row order.
    """
    totals = (stored.groupBy("dept_id", "dept_name")
              .agg(F.sum("project_count").cast("bigint").alias("project_count")))
    if not sort:
        return totals
    return totals.orderBy(F.col("dept_id").asc_nulls_first(), F.col("dept_name").asc_nulls_first())


def bonus_by_job(employees: DataFrame, sort: bool = True) -> DataFrame:
    """Bonus totals per job over every employee row, largest first, NULL last."""
    totals = employees.groupBy("job").agg(F.sum("comm").cast("bigint").alias("tot_comm"))
    return totals.orderBy(F.col("tot_comm").desc_nulls_last()) if sort else totals


def nightly_mart_job(tables: dict[str, SnapshotTable], employees: DataFrame,
                     departments: DataFrame, projects: DataFrame,
                     as_of: dt.date | str) -> DataFrame:
    """Refresh ``emp_detail``, then store both reports; return the department report.

    ``tables`` maps ``emp_detail``, ``dept_project_report`` and ``job_bonus_report``
    to their snapshot tables. Each step is one version, so a rerun after a
    failure simply writes the same contents again.
    """
    mart_table = tables["emp_detail"]
    refresh_mart(mart_table, employees, departments, projects, as_of)
    dept_report = tables["dept_project_report"]
    job_report = tables["job_bonus_report"]
    dept_rows = projects_by_department(mart_table.read(), sort=False)
    job_rows = bonus_by_job(employees, sort=False)
    dept_report.create(dept_rows.schema, if_absent=True)
    job_report.create(job_rows.schema, if_absent=True)
    dept_report.overwrite(dept_rows, params={"as_of": str(as_of)})
    job_report.overwrite(job_rows, params={"as_of": str(as_of)})
    return dept_report.read()


def mart_dropped_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee keys none of whose rows matches a department, with their row counts."""
    codes = departments.filter(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    flagged = employees.join(codes.withColumn("_known", F.lit(1)), "dept_id", "left")
    return (flagged.groupBy("emp_id")
            .agg(F.count(F.lit(1)).alias("employee_rows"),
                 F.max("_known").alias("_known"))
            .filter(F.col("_known").isNull())
            .select("emp_id", "employee_rows"))


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct employee keys per department code, 0 for departments with nobody."""
    codes = departments.filter(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    staff = (employees.filter(F.col("dept_id").isNotNull())
             .select("dept_id", "emp_id").distinct()
             .groupBy("dept_id").agg(F.count(F.lit(1)).alias("employees")))
    return (codes.join(staff, "dept_id", "left")
            .select("dept_id", F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees")))


def mart_version_diff(before: DataFrame, after: DataFrame, key: str = "emp_id") -> DataFrame:
    """Keys added, removed or changed between two versions of a keyed table.

    Columns are compared NULL-safe; unchanged keys are left out. One shuffle of
    each side by key, no fan-out since the key is unique in both.
    """
    columns = [c for c in before.columns if c != key]
    a = before.select(key, F.struct(*columns).alias("_a"), F.lit(True).alias("_in_a"))
    b = after.select(key, F.struct(*columns).alias("_b"), F.lit(True).alias("_in_b"))
    both = a.join(b, key, "full")
    change = (F.when(F.col("_in_a").isNull(), F.lit("added"))
              .when(F.col("_in_b").isNull(), F.lit("removed"))
              .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("changed")))
    return both.select(key, change.alias("change")).filter(F.col("change").isNotNull())


def employee_mart_history(employees: DataFrame, departments: DataFrame,
                          projects: DataFrame, run_dates: list[dt.date | str]) -> DataFrame:
    """The mart for every date in ``run_dates`` in one pass.

    Only the day count and the run date depend on the date, and the greatest
    day count is the one from the earliest hire date, so the date-free part is
    computed once and each row is repeated once per requested date.
    """
    dates = F.array(*[as_date(d) for d in run_dates])
    base = mart_base(employee_side(employees, departments), editor_counts(projects))
    expanded = base.withColumn("refreshed_on", F.explode(dates))
    return expanded.select(
        "refreshed_on", "emp_id", "emp_name", "job", "hire_date",
        F.datediff("refreshed_on", "first_hired").alias("days_employed"),
        "dept_id", "dept_name", "dept_location", "project_count", "bonus",
        F.lit(OPEN_END_DATE).alias("last_bonus_date"))


def store_mart_history(history: DataFrame, path: str, run_dates: list[dt.date | str]) -> None:
    """Write mart rows under one folder per run date, replacing what these dates had.

    Dynamic partition overwrite swaps the folders of the dates present in ``history`` and leaves every
    other date's rows alone. Dates that got no row have theirs replaced by an empty result.
    """
    observed = Observation()
    (history.observe(observed, F.collect_set("refreshed_on").alias("dates"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("refreshed_on").parquet(path))
    for date in {dt.date.fromisoformat(str(d)) for d in run_dates} - set(observed.get["dates"]):
        history.drop("refreshed_on").limit(0).write.mode("overwrite").parquet(f"{path}/refreshed_on={date}")


def read_mart_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart history, run date first."""
    schema = T.StructType([
        T.StructField("emp_id", T.StringType()), T.StructField("emp_name", T.StringType()),
        T.StructField("job", T.StringType()), T.StructField("hire_date", T.DateType()),
        T.StructField("days_employed", T.IntegerType()),
        T.StructField("dept_id", T.IntegerType()), T.StructField("dept_name", T.StringType()),
        T.StructField("dept_location", T.StringType()),
        T.StructField("project_count", T.LongType()), T.StructField("bonus", T.IntegerType()),
        T.StructField("last_bonus_date", T.StringType()),
        T.StructField("refreshed_on", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    return df.select("refreshed_on", *[c for c in df.columns if c != "refreshed_on"])


MART_DROPPED_EMPLOYEES_SQL = """
SELECT emp_id, count(*) AS employee_rows
FROM employees e
GROUP BY emp_id
HAVING NOT bool_or(EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id))
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_id, count(DISTINCT e.emp_id) AS employees
FROM (SELECT DISTINCT dept_id FROM departments WHERE dept_id IS NOT NULL) d
LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id
"""
