"""The change demo on the student table, run as snapshot versions.

Every statement of the demo (load, update, delete, merge, wipe, restore)
becomes one version of a snapshot table, so each earlier state stays readable
and a failed statement leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.casting import conform
from martkit.operators.changes import (delete_where, latest_per_key, lifetimes, merge_changes, unbroken_runs,
                                       update_where)
from martkit.schemas import STUDENTS
from martkit.snapshots import SnapshotTable

STUDENT_COLUMNS = ["id", "name", "value"]


def raise_t_names(students: DataFrame) -> DataFrame:
    """Add 1 to the value of rows whose name starts with a capital ``T`` (case-sensitive)."""
    return update_where(students, F.col("name").startswith("T"), {"value": F.col("value") + 1})


def drop_high_values(students: DataFrame) -> DataFrame:
    """Remove rows whose value is over 6; rows with a NULL value stay."""
    return delete_where(students, F.col("value") > 6)


def change_batch(changes: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one change batch, reduced to the latest change per id."""
    rows = changes.filter(F.col("batch_id") == batch_id)
    return latest_per_key(rows, "id", "changed_at")


def merge_batch(students: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
    """The student table after merging change batch ``batch_id``."""
    return merge_changes(students.select(*STUDENT_COLUMNS),
                         change_batch(changes, batch_id).select(*STUDENT_COLUMNS, "type"),
                         key="id", tag="type")


def load_students(table: SnapshotTable, students: DataFrame) -> None:
    """Version 0 creates the table empty, version 1 appends every student row."""
    table.create(STUDENTS)
    table.append(students.select(*STUDENT_COLUMNS))


def change_and_recover(table: SnapshotTable, students: DataFrame, changes: DataFrame) -> DataFrame:
    """Run the whole demo; versions 0 to 6, the last restoring version 4."""
    load_students(table, students)
    table.overwrite(raise_t_names(table.read()), operation="UPDATE")
    table.overwrite(drop_high_values(table.read()), operation="DELETE")
    merged = table.overwrite(merge_batch(table.read(), changes, 1), operation="MERGE",
                             params={"batch_id": 1})
    table.delete_all()
    table.restore(merged)
    return table.read()


def numbered_changes(changes: DataFrame, batch_ids: list[int], start: int) -> DataFrame:
    """The latest change per id of each listed batch, with the version it leads to: ``start`` + 1 for the first."""
    rows = changes.select(*STUDENT_COLUMNS, "type", "changed_at", "batch_id").filter(F.col("batch_id").isin(batch_ids))
    place = F.array_position(F.array(*map(F.lit, batch_ids)).cast("array<bigint>"), F.col("batch_id").cast("bigint"))
    return latest_per_key(rows, "id", "changed_at", groups=["batch_id"]).withColumn("_at", place + start)


def batch_numbers(changes: DataFrame) -> list[int]:
    """All batch ids, in order."""
    return sorted(r[0] for r in changes.select("batch_id").distinct().collect() if r[0] is not None)


def apply_change_batches(table: SnapshotTable, students: DataFrame | None, changes: DataFrame,
                         batch_ids: list[int] | None = None) -> DataFrame:
    """Merge every change batch in ``batch_id`` order, one version per batch.

    All batches are merged in one pass: each row is written once with the versions that hold it, and each
    version lists the files of its rows. Progress lives in the table's log: each
    version records its ``batch_id``, so a rerun after a stop starts at the first batch without a version and no
    batch is applied twice. A batch that can't be merged fails the run before any new version appears.
    """
    new = not table.exists()
    done = set() if new else table.applied("batch_id")
    todo = [b for b in (batch_numbers(changes) if batch_ids is None else sorted(batch_ids)) if b not in done]
    if new or todo:
        start = 0 if new else table.current_version()
        before = conform(students, STUDENTS) if new else table.read()
        table.write_versions(lifetimes(before, numbered_changes(changes, todo, start), "id", "type", start), STUDENTS,
                             [("CREATE TABLE", {"batch_id": 0})] * new + [("MERGE", {"batch_id": b}) for b in todo])
    return table.read()


def student_history(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of the student table in one table: version 0 is ``students``, version N follows change batch N.

    A row's ``copies`` hold from ``from_version`` to ``to_version``, NULL up to the last version; ``as_of`` reads a
    version back.
    """
    batches = changes.select(*STUDENT_COLUMNS, "type", "changed_at", "batch_id").filter("batch_id IS NOT NULL")
    latest = latest_per_key(batches, "id", "changed_at", groups=["batch_id"]).withColumn("_at", F.col("batch_id"))
    return unbroken_runs(lifetimes(conform(students, STUDENTS), latest, "id", "type"))


def as_of(history: DataFrame, version: int) -> DataFrame:
    """The students as they were at ``version``, from the stored history."""
    held = history.filter((F.col("from_version") <= version) & (F.col("to_version").isNull() | (F.col("to_version") >= version)))
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*STUDENT_COLUMNS)


UPDATE_WHERE_SQL = """
SELECT id, name, CASE WHEN starts_with(name, 'T') THEN value + 1 ELSE value END AS value
FROM students
"""

DELETE_WHERE_SQL = "SELECT * FROM ({table}) t WHERE NOT coalesce(value > 6, false)"

MERGE_BATCH_SQL = """
WITH tgt AS ({table}),
src AS (
  SELECT id, name, value, type
  FROM (SELECT DISTINCT * FROM student_changes WHERE batch_id = {batch} AND id IS NOT NULL)
  QUALIFY changed_at = max(changed_at) OVER (PARTITION BY id)
  UNION ALL
  SELECT id, name, value, type FROM student_changes WHERE batch_id = {batch} AND id IS NULL),
m AS (
  SELECT t.id AS tid, t.name AS tname, t.value AS tvalue,
         s.id AS sid, s.name AS sname, s.value AS svalue, s.type
  FROM tgt t LEFT JOIN src s ON t.id = s.id)
SELECT CASE WHEN sid IS NOT NULL AND type = 'update' THEN sid ELSE tid END AS id,
       CASE WHEN sid IS NOT NULL AND type = 'update' THEN sname ELSE tname END AS name,
       CASE WHEN sid IS NOT NULL AND type = 'update' THEN svalue ELSE tvalue END AS value
FROM m WHERE NOT (sid IS NOT NULL AND coalesce(type = 'delete', false))
UNION ALL
SELECT id, name, value FROM src
WHERE type = 'insert' AND (id IS NULL OR id NOT IN (SELECT id FROM tgt WHERE id IS NOT NULL))
"""


def delete_where_sql(table: str = "SELECT * FROM students") -> str:
    """The delete of values over 6 applied to ``table``, in SQL."""
    return DELETE_WHERE_SQL.format(table=table)


def merge_batch_sql(table: str = "SELECT * FROM students", batch: int = 1) -> str:
    """Change batch ``batch`` merged into ``table``, in SQL."""
    return MERGE_BATCH_SQL.format(table=table, batch=batch)


def change_and_recover_sql() -> str:
    """The table the change demo ends with, in SQL."""
    return merge_batch_sql(delete_where_sql(UPDATE_WHERE_SQL), 1)

# Every batch in order, per id: the table's rows for an id are either its
# original rows, or k copies of the values of the last update or insert.
APPLY_CHANGE_BATCHES_SQL = """
WITH RECURSIVE
src AS (
  SELECT batch_id, id, name, value, type
  FROM (SELECT DISTINCT * FROM student_changes WHERE id IS NOT NULL)
  QUALIFY changed_at = max(changed_at) OVER (PARTITION BY batch_id, id)),
last_batch AS (SELECT max(batch_id) AS b FROM student_changes),
start AS (
  SELECT id, count(*) AS k FROM students WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT DISTINCT id, 0 FROM src
  WHERE id NOT IN (SELECT id FROM students WHERE id IS NOT NULL)),
walk(b, id, k, replaced, name, value) AS (
  SELECT 0, id, k, false, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM start
  UNION ALL
  SELECT w.b + 1, w.id,
    CASE WHEN w.k > 0 AND c.type = 'delete' THEN 0
         WHEN w.k = 0 AND c.type = 'insert' THEN 1 ELSE w.k END,
    CASE WHEN (w.k > 0 AND c.type = 'update') OR (w.k = 0 AND c.type = 'insert') THEN true
         ELSE w.replaced END,
    CASE WHEN (w.k > 0 AND c.type = 'update') OR (w.k = 0 AND c.type = 'insert') THEN c.name
         ELSE w.name END,
    CASE WHEN (w.k > 0 AND c.type = 'update') OR (w.k = 0 AND c.type = 'insert') THEN c.value
         ELSE w.value END
  FROM walk w LEFT JOIN src c ON c.id = w.id AND c.batch_id = w.b + 1
  WHERE w.b < (SELECT b FROM last_batch)),
final AS (SELECT * FROM walk WHERE b = (SELECT b FROM last_batch))
SELECT s.id, s.name, s.value FROM students s JOIN final f ON s.id = f.id
WHERE f.k > 0 AND NOT f.replaced
UNION ALL
SELECT f.id, f.name, f.value FROM final f, unnest(range(f.k)) AS copies(n)
WHERE f.k > 0 AND f.replaced
UNION ALL
SELECT id, name, value FROM students WHERE id IS NULL
UNION ALL
SELECT id, name, value FROM student_changes WHERE id IS NULL AND type = 'insert'
"""
