"""Checks of the hand-maintained inputs of the mart: employees and projects."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import iso_day
from martkit.operators.generate import CODE_ALPHABET, NAME_ALPHABET, distinct_draw, uniform_digit
from martkit.plans.landing import land
from martkit.session import shared_root
from martkit.snapshots import SnapshotTable


def _repeated_keys(df: DataFrame, key: str, min_distinct_rows: int, min_rows: int) -> DataFrame:
    """Per key: all rows and distinct whole rows (NULL equal to NULL).

    Whole rows are folded first, so a key repeated a million times moves as one
    row per distinct version, and map-side partial aggregation absorbs hot keys.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (versions.groupBy(key)
               .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                    F.count(F.lit(1)).alias("distinct_rows")))
    return per_key.filter((F.col("distinct_rows") >= min_distinct_rows)
                          & (F.col("row_count") >= min_rows))


def employee_duplicate_keys(employees: DataFrame) -> DataFrame:
    """Employee keys on two or more rows, with whether those rows disagree."""
    return (_repeated_keys(employees, "emp_id", 1, 2)
            .select("emp_id", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


def project_code_collisions(projects: DataFrame) -> DataFrame:
    """Project codes carried by two or more different project rows."""
    coded = projects.filter(F.col("proj_code").isNotNull())
    return (_repeated_keys(coded, "proj_code", 2, 2)
            .select("proj_code", "distinct_rows", F.col("row_count").alias("total_rows")))


def editor_project_counts(projects: DataFrame) -> DataFrame:
    """Projects per exact last editor (NULL is one group), and how many carry a code."""
    return (projects.groupBy("last_edited_by")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.count("proj_code").alias("with_code")))


def _staff_key(text: Column) -> Column:
    """Employee key text without surrounding blanks and with A-Z in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def clean_projects(projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct project rows with real dates, the editor's employee key, and the first fault or NULL.

    Dates may be written with dashes or slashes. Employee spellings fold to one
    row per key before the join, so a project never repeats.
    """
    def day(text: Column) -> Column:
        slashed = text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z")
        return F.coalesce(iso_day(text), F.when(slashed, F.try_to_date(text, "yyyy/MM/dd")))

    staff = (employees.filter(F.col("emp_id").isNotNull())
             .groupBy(_staff_key(F.col("emp_id")).alias("_editor")).agg(F.min("emp_id").alias("emp_id")))
    reason = (F.when(F.col("created_on").isNull(), F.lit("created"))
              .when(F.col("edited_on").isNull(), F.lit("edited"))
              .when(F.col("edited_on") < F.col("created_on"), F.lit("order"))
              .when(F.col("emp_id").isNull(), F.lit("editor")))
    return (projects.distinct()
            .withColumns({"created_on": day(F.col("created_when")), "edited_on": day(F.col("last_edited_when")),
                          "_editor": _staff_key(F.col("last_edited_by"))})
            .join(staff, "_editor", "left").drop("_editor").withColumn("reason", reason))


def store_clean_projects(projects: DataFrame, employees: DataFrame, clean: SnapshotTable,
                         rejected: SnapshotTable) -> DataFrame:
    """Store clean projects in ``clean`` and faulty rows, unchanged but for the reason, in ``rejected``.

    Returns the verdict on every distinct row. Earlier contents are replaced.
    """
    shared_root(clean.spark)
    checked = clean_projects(projects, employees).checkpoint()
    result = ["proj_code", "proj_name", "created_on", "edited_on", "emp_id"]
    land(clean, checked.filter(F.col("reason").isNull()).select(*result))
    land(rejected, checked.filter(F.col("reason").isNotNull()).select(*projects.columns, "reason"))
    return checked.select(*result, "reason")


def department_workload(projects: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Projects in progress and the employees on them, per month and department.

    A clean project is in progress from the month it was created in to that of its last edit, in every department
    its editor has a row for. Months without projects have 0.
    """
    month = lambda day: F.year(day) * 12 + F.month(day) - 1
    # Projects of one editor with the same months are counted before they are spread over these months.
    spans = clean_projects(projects, employees).filter(F.col("reason").isNull()) \
        .groupBy("emp_id", month("created_on").alias("_from"), month("edited_on").alias("_to")).agg(F.count("*").alias("projects"))
    first, last = spans.agg(F.min("_from"), F.max("_to")).first()
    codes = departments.filter(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    months = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    busy = spans.withColumn("_month", F.explode(F.sequence("_from", "_to"))).groupBy("emp_id", "_month").agg(F.sum("projects").alias("projects"))
    work = busy.join(employees.select("emp_id", "dept_id").distinct(), "emp_id").groupBy("dept_id", "_month").agg(
        F.sum("projects").alias("projects"), F.count("*").alias("editors"))
    zero = F.lit(0).cast("bigint")
    return codes.withColumn("_month", F.explode(months)).join(work, ["dept_id", "_month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1).alias("month"), "dept_id",
        F.coalesce("projects", zero).alias("projects"), F.coalesce("editors", zero).alias("editors"))


def project_date_checks(projects: DataFrame) -> DataFrame:
    """Project rows whose date text is malformed or whose last edit precedes creation."""
    created = iso_day(F.col("created_when"))
    edited = iso_day(F.col("last_edited_when"))
    problem = (F.when(created.isNull(), F.lit("bad_created"))
               .when(edited.isNull(), F.lit("bad_edited"))
               .when(edited < created, F.lit("edited_before_created")))
    return (projects.select("proj_code", "proj_name", "created_when", "last_edited_when",
                            "last_edited_by", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


EMPLOYEE_DUPLICATE_KEYS_SQL = """
SELECT emp_id, sum(n) AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT emp_id, emp_name, job, hire_date, comm, dept_id, count(*) AS n
      FROM employees GROUP BY ALL) v
GROUP BY emp_id
HAVING sum(n) >= 2
"""

PROJECT_CODE_COLLISIONS_SQL = """
SELECT proj_code, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows
FROM (SELECT proj_code, proj_name, created_when, last_edited_when, last_edited_by, count(*) AS n
      FROM projects WHERE proj_code IS NOT NULL GROUP BY ALL) v
GROUP BY proj_code
HAVING count(*) >= 2
"""

EDITOR_PROJECT_COUNTS_SQL = """
SELECT last_edited_by, count(*) AS projects, count(proj_code) AS with_code
FROM projects
GROUP BY last_edited_by
"""

PROJECT_DATE_CHECKS_SQL = """
WITH d AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_when, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(created_when, '%Y-%m-%d') AS DATE) END AS c,
    CASE WHEN regexp_full_match(last_edited_when, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(last_edited_when, '%Y-%m-%d') AS DATE) END AS e
  FROM projects)
SELECT proj_code, proj_name, created_when, last_edited_when, last_edited_by,
  CASE WHEN c IS NULL THEN 'bad_created' WHEN e IS NULL THEN 'bad_edited'
       WHEN e < c THEN 'edited_before_created' END AS problem
FROM d
WHERE c IS NULL OR e IS NULL OR e < c
"""


def generate_projects(spark: SparkSession, n: int, seed: int, as_of: dt.date | str) -> DataFrame:
    """``n`` random project rows for run date ``as_of``.

    Codes are 7 distinct characters of A-Z0-9, names 5 distinct letters, the
    editor ``admin`` plus a digit; both dates are ``as_of`` as text. Rows depend
    only on (seed, row number), never on the number of tasks.
    """
    day = F.date_format(F.lit(dt.date.fromisoformat(str(as_of))), "yyyy-MM-dd")
    row = F.col("id")
    return spark.range(n).select(
        distinct_draw(row, seed, "code", CODE_ALPHABET, 7).alias("proj_code"),
        distinct_draw(row, seed, "name", NAME_ALPHABET, 5).alias("proj_name"),
        day.alias("created_when"),
        day.alias("last_edited_when"),
        F.concat(F.lit("admin"), uniform_digit(row, seed, "editor")).alias("last_edited_by"))

PROJECTS_CLEAN_SQL = """
WITH staff AS (
  SELECT lower(trim(emp_id)) AS editor, min(emp_id) AS emp_id FROM employees WHERE emp_id IS NOT NULL GROUP BY 1),
dated AS (
  SELECT DISTINCT *,
    CASE WHEN regexp_full_match(created_when, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}')
      THEN TRY_CAST(replace(created_when, '/', '-') AS DATE) END AS created_on,
    CASE WHEN regexp_full_match(last_edited_when, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}')
      THEN TRY_CAST(replace(last_edited_when, '/', '-') AS DATE) END AS edited_on
  FROM projects)
SELECT proj_code, proj_name, created_on, edited_on, emp_id,
  CASE WHEN created_on IS NULL THEN 'created' WHEN edited_on IS NULL THEN 'edited'
    WHEN edited_on < created_on THEN 'order' WHEN emp_id IS NULL THEN 'editor' END AS reason
FROM dated LEFT JOIN staff ON editor = lower(trim(last_edited_by))
"""

DEPARTMENT_WORKLOAD_SQL = f"""
WITH clean AS (SELECT row_number() OVER () AS n, * FROM ({PROJECTS_CLEAN_SQL}) p WHERE reason IS NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(created_on) FROM clean)), (SELECT max(edited_on) FROM clean),
                                         INTERVAL 1 MONTH)) AS m),
work AS (
  SELECT m, dept_id, count(*) AS projects, count(DISTINCT emp_id) AS editors
  FROM clean JOIN (SELECT DISTINCT emp_id, dept_id FROM employees) e USING (emp_id)
  JOIN months ON m BETWEEN date_trunc('month', created_on) AND edited_on GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS month, dept_id, coalesce(projects, 0) AS projects, coalesce(editors, 0) AS editors
FROM months CROSS JOIN (SELECT DISTINCT dept_id FROM departments WHERE dept_id IS NOT NULL) d LEFT JOIN work USING (m, dept_id)
"""
