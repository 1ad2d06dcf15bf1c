"""Numbered table versions on plain Parquet.

A snapshot table is a folder::

    <location>/data/vN-<id>/      Parquet files written by one attempt at version N
    <location>/_log/v=N/          one JSON line describing version N

A log line names the version it builds on and the data folders it adds and
removes, so its length does not grow with the table's history. An append adds
one folder, a full rewrite or a wipe builds on nothing, and a restore builds on
the restored version without copying any file. Tables may be stored in parts, by
an expression over their columns; each part is a subfolder, and a merge rewrites
only the parts it touches. Where changes are spread over the whole table, a
version may instead add new rows that replace earlier ones with the same key
(``replace_rows``); readers then keep the newest row of each key.

Writers put the data first and the log line last. A version exists only once
its log line does, so a write that fails midway stays invisible. Every
attempt writes a folder of its own and takes it away again if it fails; nothing
else is ever deleted. One writer per table at a time is assumed; the log is
a handful of rows per version and is the only thing brought to the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.casting import conform

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("base", T.LongType()),
    T.StructField("added", T.MapType(T.StringType(), T.LongType())),
    T.StructField("removed", T.ArrayType(T.StringType())),
    T.StructField("part_by", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("row_key", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


class TableExistsError(RuntimeError):
    """Raised when creating a table that already has versions."""


class TableNotFoundError(RuntimeError):
    """Raised when writing to or reading a table that was never created."""


class VersionNotFoundError(ValueError):
    """Raised when reading or restoring a version that was never written."""


@dataclass(frozen=True)
class Version:
    """One line of a table's log.

    The data folders are those of version ``base`` (none without one), less
    ``removed``, plus ``added``, which maps folders to their row counts. With
    ``row_key``, only the row written last counts among those that share its value.
    """

    version: int
    operation: str
    written_at: datetime
    base: int | None
    added: dict[str, int]
    removed: list[str]
    part_by: str | None
    rows_added: int
    num_rows: int
    schema: T.StructType
    params: dict = field(default_factory=dict)
    row_key: str | None = None


# Subfolder column of tables stored in parts.
PART = "_part"


def part_column(part_by: str) -> Column:
    """The part a row belongs to, as text; rows without one share a part."""
    return F.coalesce(F.expr(part_by).cast("string"), F.lit("none"))


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as Parquet reads it back."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


class SnapshotTable:
    """A versioned table stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name or self.location.rsplit("/", 1)[-1]
        self._log: list[Version] | None = None

    # -- log ---------------------------------------------------------------

    @property
    def _log_dir(self) -> str:
        return f"{self.location}/_log"

    def _data_dir(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    @staticmethod
    def _new_folder(version: int) -> str:
        return f"v{version:06d}-{uuid.uuid4().hex[:12]}"

    def versions(self) -> list[Version]:
        """All committed versions, oldest first.

        The log is read once per table object and then kept up to date by its
        own writes (one writer per table); ``refresh`` re-reads it.
        """
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def refresh(self) -> None:
        """Forget the cached log, so the next call reads it again."""
        self._log = None

    def _file_system(self):
        """The Hadoop file system of the table and its ``Path`` class, or None.

        Used for the log only: existence checks and writing one small line,
        which would otherwise each cost a Spark job. None under clients that
        cannot reach the JVM, which then fall back to Spark readers and writers.
        """
        try:
            sc = self.spark.sparkContext
            path_class = sc._jvm.org.apache.hadoop.fs.Path
            fs = path_class(self.location).getFileSystem(sc._jsc.hadoopConfiguration())
            return fs, path_class
        except Exception:
            return None

    def _log_exists(self) -> bool | None:
        """Whether the log folder exists, or None when the file system cannot be asked."""
        handle = self._file_system()
        if handle is None:
            return None
        fs, path_class = handle
        return bool(fs.exists(path_class(self._log_dir)))

    def _write_log_line(self, number: int, record: dict) -> None:
        """Publish the log line of version ``number``.

        The line is written to a hidden file and renamed into ``v=<number>/``;
        the rename fails if another writer already committed that version.
        """
        handle = self._file_system()
        if handle is None:
            line = [record[f.name] for f in LOG_SCHEMA.fields]
            line[2] = datetime.fromisoformat(record["written_at"].rstrip("Z"))
            (self.spark.createDataFrame([tuple(line)], LOG_SCHEMA).coalesce(1)
             .write.mode("errorifexists").json(f"{self._log_dir}/v={number}"))
            return
        fs, path_class = handle
        pending = path_class(f"{self._log_dir}/_pending-{uuid.uuid4().hex}.json")
        out = fs.create(pending, False)
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            out.close()
        folder = path_class(f"{self._log_dir}/v={number}")
        fs.mkdirs(folder)
        if not fs.rename(pending, path_class(f"{self._log_dir}/v={number}/line.json")):
            fs.delete(pending, False)
            raise RuntimeError(f"version {number} of table {self.name} was committed by "
                               "another writer")

    def _read_log(self) -> list[Version]:
        if self._log_exists() is False:
            return []
        try:
            rows = (self.spark.read.schema(LOG_SCHEMA).json(self._log_dir)
                    .select(*LOG_SCHEMA.names).collect())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return []
            raise
        out = [Version(r.version, r.operation, r.written_at, r.base, dict(r.added or {}),
                       list(r.removed or []), r.part_by, r.rows_added, r.num_rows,
                       T.StructType.fromJson(json.loads(r.schema_json)),
                       json.loads(r.params) if r.params else {}, r.row_key)
               for r in rows if r.version is not None]
        return sorted(out, key=lambda v: v.version)

    def exists(self) -> bool:
        return bool(self.versions())

    def version(self, number: int | None = None) -> Version:
        """The log line of ``number``, or of the current version."""
        entries = self.versions()
        if not entries:
            raise TableNotFoundError(f"table {self.name} at {self.location} does not exist")
        if number is None:
            return entries[-1]
        for entry in entries:
            if entry.version == number:
                return entry
        raise VersionNotFoundError(f"table {self.name} has no version {number}")

    def current_version(self) -> int:
        return self.version().version

    @property
    def schema(self) -> T.StructType:
        return self.version().schema

    def folders(self, number: int | None = None) -> dict[str, int]:
        """The data folders of a version (default: the current one) and their row counts."""
        by_number = {e.version: e for e in self.versions()}
        entry, chain = self.version(number), []
        while entry is not None:
            chain.append(entry)
            entry = None if entry.base is None else by_number[entry.base]
        out: dict[str, int] = {}
        for entry in reversed(chain):
            for folder in entry.removed:
                del out[folder]
            out.update(entry.added)
        return out

    def _commit(self, entries: list[Version], operation: str, schema: T.StructType,
                params: dict | None, num_rows: int, base: int | None = None,
                added: dict[str, int] | None = None, removed: list[str] | None = None,
                part_by: str | None = None, row_key: str | None = None) -> int:
        number = entries[-1].version + 1 if entries else 0
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        if entries and entries[-1].written_at and now < entries[-1].written_at:
            now = entries[-1].written_at
        added = {folder: rows for folder, rows in (added or {}).items() if rows}
        new = Version(number, operation, now, base, added, list(removed or []), part_by,
                      sum(added.values()), num_rows, schema, dict(params or {}), row_key)
        self._write_log_line(number, {
            "version": number, "operation": operation,
            "written_at": now.isoformat(timespec="microseconds") + "Z",
            "base": base, "added": added, "removed": new.removed, "part_by": part_by,
            "rows_added": new.rows_added, "num_rows": num_rows,
            "schema_json": schema.json(), "params": json.dumps(new.params, sort_keys=True),
            "row_key": row_key})
        self._log = entries + [new]
        return number

    # -- writes ------------------------------------------------------------

    def create(self, schema: T.StructType, if_absent: bool = False,
               params: dict | None = None, rows: DataFrame | None = None) -> int:
        """Write version 0: a table with ``schema``, empty or holding ``rows``.

        With ``rows`` the table appears together with its first contents, so a
        job stopped in between leaves no table and starts afresh.

        Fails when the table exists, unless ``if_absent``, which then leaves the
        table and its rows alone.
        """
        self.refresh()
        entries = self.versions()
        if entries:
            if if_absent:
                return entries[-1].version
            raise TableExistsError(f"table {self.name} already exists at {self.location}")
        if rows is None:
            return self._commit([], "CREATE TABLE", nullable(schema), params, num_rows=0)
        added = self._write_data(0, self._conform(rows, nullable(schema), by_position=False))
        return self._commit([], "CREATE TABLE", nullable(schema), params,
                            num_rows=sum(added.values()), added=added)

    def _write_data(self, number: int, df: DataFrame, part_by: str | None = None, gathered: bool = False) -> dict[str, int]:
        """Write ``df`` for version ``number``; return the new folders and their row counts.

        ``gathered`` says that few tasks hold the rows of each part already.
        """
        folder = self._new_folder(number)
        try:
            return self._write_folder(folder, df, part_by, gathered)
        except Exception:
            # This attempt made the folder, and no version lists it.
            if handle := self._file_system():
                fs, path_class = handle
                fs.delete(path_class(self._data_dir(folder)), True)
            raise

    def _write_folder(self, folder: str, df: DataFrame, part_by: str | None, gathered: bool) -> dict[str, int]:
        if part_by is None:
            # The row count is observed while the files are written: no second pass.
            observed = Observation()
            (df.observe(observed, F.count(F.lit(1)).alias("rows"))
             .write.mode("errorifexists").parquet(self._data_dir(folder)))
            return {folder: int(observed.get["rows"])}
        # Rebalancing gathers the rows of a part in one task and splits large parts.
        rows = df.withColumn(PART, part_column(part_by))
        ((rows if gathered else rows.hint("rebalance", PART))
         .write.mode("errorifexists").partitionBy(PART).parquet(self._data_dir(folder)))
        stored = self.spark.read.schema(T.StructType([*df.schema.fields, T.StructField(PART, T.StringType())]))
        counts = stored.parquet(self._data_dir(folder)).groupBy(PART).count().collect()
        return {f"{folder}/{PART}={r[PART]}": r["count"] for r in counts}

    def _conform(self, df: DataFrame, schema: T.StructType, by_position: bool) -> DataFrame:
        return conform(df, schema, by_position=by_position)

    def append(self, df: DataFrame, operation: str = "WRITE", params: dict | None = None,
               by_position: bool = False) -> int:
        """Add the rows of ``df`` as a new version; earlier rows stay."""
        entries = self.versions()
        if not entries:
            raise TableNotFoundError(f"table {self.name} does not exist")
        last = entries[-1]
        self._check_unkeyed(last)
        added = self._write_data(last.version + 1, self._conform(df, last.schema, by_position))
        return self._commit(entries, operation, last.schema, params, base=last.version, added=added,
                            num_rows=last.num_rows + sum(added.values()), part_by=last.part_by)

    def overwrite(self, df: DataFrame, operation: str = "WRITE", params: dict | None = None,
                  by_position: bool = False, keep_schema: bool = True,
                  part_by: str | None = None) -> int:
        """Replace the contents with ``df`` as one new version, in parts if ``part_by`` is given.

        ``df`` may read earlier versions of this same table: the new rows go to a
        new folder, so nothing the plan reads is touched.
        """
        entries = self.versions()
        if not entries:
            raise TableNotFoundError(f"table {self.name} does not exist")
        number = entries[-1].version + 1
        schema = entries[-1].schema if keep_schema else nullable(df.schema)
        added = self._write_data(number, self._conform(df, schema, by_position), part_by)
        return self._commit(entries, operation, schema, params, num_rows=sum(added.values()),
                            added=added, part_by=part_by)

    def _check_unkeyed(self, entry: Version) -> None:
        if entry.row_key:
            raise ValueError(f"rows of table {self.name} are replaced by {entry.row_key}: use replace_rows or overwrite")

    def replace_rows(self, df: DataFrame, key: str, num_rows: int, params: dict | None = None) -> int:
        """Add ``df`` as a new version in which its rows replace those with the same ``key``.

        Only ``df`` is written, wherever the replaced rows are stored. ``key`` is unique within ``df`` and the
        table, except for copies of a row; ``num_rows`` is how many rows the table has afterwards. Once replaced rows
        outnumber the others, the table is first written afresh without them.
        """
        last = self.version()
        if last.row_key not in (None, key):
            self._check_unkeyed(last)
        if sum(self.folders().values()) > 2 * last.num_rows:
            self.overwrite(self.read(), operation="COMPACT")
            last = self.version()
        added = self._write_data(last.version + 1, self._conform(df, last.schema, False))
        return self._commit(self.versions(), "REPLACE", last.schema, params, base=last.version, added=added,
                            num_rows=num_rows, part_by=last.part_by, row_key=key)

    def write_versions(self, rows: DataFrame, schema: T.StructType, versions: list[tuple[str, dict]]) -> None:
        """Write several versions at once, given as their operations and parameters; the table may be new.

        ``rows`` holds every row of these versions once, with the first and the last version that have it, ``since``
        and ``until`` (NULL for all later ones). Rows with equal bounds share a folder, which those versions list.
        """
        first = len(self.versions())
        rows = rows.filter(F.coalesce(F.col("until") >= first, F.lit(True))).withColumn("since", F.greatest("since", F.lit(first)))
        bounds = {}
        for folder, count in self._write_data(first, rows, "concat_ws('-', since, until)").items():
            since, _, until = folder.split(f"{PART}=")[1].partition("-")
            bounds[folder] = int(since), int(until or first + len(versions)), count
        for number, (operation, params) in enumerate(versions, first):
            self._commit(self.versions(), operation, nullable(schema), params, base=number - 1 if number > first else None,
                         added={f: count for f, (since, _, count) in bounds.items() if since == number},
                         removed=[f for f, (_, until, _) in bounds.items() if until == number - 1],
                         num_rows=sum(count for since, until, count in bounds.values() if since <= number <= until))

    def merge_parts(self, load: DataFrame, merge: Callable[[DataFrame], DataFrame], part_by: str,
                    operation: str = "MERGE", params: dict | None = None, gathered: bool = False) -> int:
        """Rewrite only the parts that ``load`` has rows for, as one new version.

        ``part_by`` is a SQL expression over columns that the table and ``load``
        share, with digits, letters or dashes as its values. ``merge`` gets the
        stored rows of the touched parts and returns what replaces them; it may
        change or add rows of those parts only. Folders of other parts stay by
        name. Folders written without parts, or by another expression, are
        rewritten in parts at the first merge. ``gathered`` says that ``merge``
        returns the rows of each part in few tasks, so they need not be moved again.
        """
        entries = self.versions()
        last = self.version()
        self._check_unkeyed(last)
        stored = self.folders()
        old = self._touched(load, part_by)
        merged = merge(self._read_folders(old, last.schema))
        added = self._write_data(last.version + 1, self._conform(merged, last.schema, False), part_by, gathered)
        rows = last.num_rows - sum(stored[folder] for folder in old) + sum(added.values())
        return self._commit(entries, operation, last.schema, params, base=last.version, added=added,
                            removed=old, num_rows=rows, part_by=part_by)

    def _touched(self, load: DataFrame, part_by: str) -> list[str]:
        """Folders of the parts that ``load`` has rows for, and those not stored in such parts."""
        touched = {r[0] for r in load.select(part_column(part_by)).distinct().collect()}
        return [folder for folder in self.folders()
                if self.version().part_by != part_by or f"/{PART}=" not in folder
                or folder.split(f"/{PART}=")[1] in touched]

    def delete_all(self, params: dict | None = None) -> int:
        """Empty the table as a new version, keeping its columns and history."""
        entries = self.versions()
        if not entries:
            raise TableNotFoundError(f"table {self.name} does not exist")
        return self._commit(entries, "DELETE", entries[-1].schema, params, num_rows=0)

    def restore(self, number: int, params: dict | None = None) -> int:
        """Make version ``number`` current again as a new version; no file is copied."""
        entries = self.versions()
        if not entries:
            raise TableNotFoundError(f"table {self.name} does not exist")
        target = next((e for e in entries if e.version == number), None)
        if target is None:
            raise VersionNotFoundError(f"table {self.name} has no version {number}")
        return self._commit(entries, "RESTORE", target.schema,
                            {**(params or {}), "restored_version": number},
                            base=number, num_rows=target.num_rows, part_by=target.part_by,
                            row_key=target.row_key)

    # -- reads -------------------------------------------------------------

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name)
                                           for f in schema.fields])

    def _read_folders(self, folders: Iterable[str], schema: T.StructType) -> DataFrame:
        paths = [self._data_dir(f) for f in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self._empty(schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the current version)."""
        entry, folders = self.version(version), self.folders(version)
        rows = self._read_folders(folders, entry.schema)
        if entry.row_key is None or len(folders) < 2:
            return rows
        written = F.regexp_extract("_metadata.file_path", ".*/data/v([0-9]+)-", 1).cast("int")
        newest = Window.partitionBy(entry.row_key).orderBy(F.desc("_written"))
        return (rows.withColumn("_written", written).withColumn("_rank", F.row_number().over(newest))
                .filter("_rank = 1").select(*entry.schema.names))

    def changes(self, since: int | None, columns: list[str]) -> DataFrame:
        """Rows that came (``change`` 1) or left (-1) after version ``since``, or all rows if that is None.

        Compares ``columns`` only, and reads only the folders that the two versions don't share. ``change`` counts
        the rows that are equal in these columns.
        """
        self._check_unkeyed(self.version())
        now, before = self.folders(), {} if since is None else self.folders(since)
        came, left = ([f for f in a if f not in b] for a, b in ((now, before), (before, now)))
        came, left = (self._read_folders(folders, self.schema).select(*columns, F.lit(change).alias("change"))
                      for folders, change in ((came, 1), (left, -1)))
        return came.unionAll(left).groupBy(*columns).agg(F.sum("change").alias("change")).filter("change <> 0")

    def read_written(self, version: int) -> DataFrame:
        """Only the rows that ``version`` itself wrote (empty for wipes and restores)."""
        entry = self.version(version)
        return self._read_folders(entry.added, entry.schema)

    def register_view(self, view: str | None = None, version: int | None = None) -> str:
        """Expose the table (or one version) to ``spark.sql`` as a temporary view."""
        view = view or self.name
        self.read(version).createOrReplaceTempView(view)
        return view

    def _uri(self) -> str:
        """The location with its file system's scheme."""
        handle = self._file_system()
        if handle is None:
            return self.location
        fs, path_class = handle
        return str(fs.makeQualified(path_class(self.location)).toString())

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        rows = [(e.version, e.operation, e.num_rows, e.written_at)
                for e in reversed(self.versions())]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA)

    def detail(self) -> DataFrame:
        """Location, current version, and the files, bytes and rows it reads."""
        entry = self.version()
        if entry.num_rows:
            files = (self._read_folders(self.folders(), entry.schema)
                     .select(F.col("_metadata.file_path").alias("file_path"),
                             F.col("_metadata.file_size").alias("file_size"))
                     .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows")))
            totals = files.agg(
                F.count(F.lit(1)).alias("num_files"),
                F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
                F.lit(entry.num_rows).cast("bigint").alias("num_rows"))
        else:
            totals = self.spark.range(1).select(F.lit(0).cast("bigint").alias("num_files"),
                                                F.lit(0).cast("bigint").alias("size_in_bytes"),
                                                F.lit(0).cast("bigint").alias("num_rows"))
        return totals.select(
            F.lit(self.name).alias("name"),
            F.lit(self._uri()).alias("location"),
            F.lit(entry.version).cast("bigint").alias("current_version"),
            "num_files", "size_in_bytes", "num_rows")

    def lineage(self) -> list[Version]:
        """The versions whose changes the current contents include, oldest first.

        A restore continues from the version it restored, so whatever was written
        between the two is not part of the table any more.
        """
        by_number = {e.version: e for e in self.versions()}
        number, out = max(by_number, default=-1), []
        while number in by_number:
            entry = by_number[number]
            out.append(entry)
            number = entry.params["restored_version"] if entry.operation == "RESTORE" else number - 1
        return out[::-1]

    def applied(self, key: str) -> set:
        """Values of parameter ``key`` recorded by the versions the current one builds on."""
        return {e.params[key] for e in self.lineage() if key in e.params}


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Make every stored table under ``folder`` readable by its name in SQL, and list them.

    Returns name, number of columns and number of rows per table. Names are in
    lower case; folders that hold no stored table are passed over. Call it again
    to see later versions.
    """
    listing = "table_name string, column_count int, row_count bigint"
    try:
        log = (spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
               .json(f"{folder.rstrip('/')}/*/_log"))
        path = F.regexp_extract("_metadata.file_path", "([^/]+)/_log/", 1)
        names = sorted(r[0] for r in log.select(F.url_decode(path)).distinct().collect())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        names = []
    out = spark.createDataFrame([], listing)
    for name in names:
        view = f"`{name.lower()}`"
        SnapshotTable(spark, f"{folder.rstrip('/')}/{name}").register_view(view)
        stored = spark.table(view)
        out = out.unionByName(stored.agg(F.lit(name.lower()).alias("table_name"),
                                         F.lit(len(stored.columns)).alias("column_count"),
                                         F.count(F.lit(1)).alias("row_count")))
    return out
