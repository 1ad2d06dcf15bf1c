import time

from pyspark.sql import functions as F

from conftest import duck, rows, same_bag, sql_rows
from martkit.plans import order_lines as ol
from martkit.plans import students as sp
from martkit.schemas import ORDER_LINES, STUDENT_CHANGES
from martkit.snapshots import SnapshotTable
from martkit.sources.incremental import land_new_files
from martkit.streaming import order_lines as streams
from martkit.streaming.students import merge_change_stream


def chunks(df, n):
    pos = F.col("_metadata.row_index")
    total = df.count()
    cut = df.withColumn("_c", F.floor(pos * n / F.lit(total)).cast("int"))
    return [cut.filter(F.col("_c") == k).drop("_c") for k in range(n)]


def add_file(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def test_stream_jobs_survive_restart(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    parts = chunks(lines, 6)
    src = f"{scratch}/incoming"
    hourly = SnapshotTable(spark, f"{scratch}/hourly")
    ingest = SnapshotTable(spark, f"{scratch}/ingest")
    upsert = SnapshotTable(spark, f"{scratch}/upsert")
    for stop in (3, 6):
        for part in parts[stop - 3:stop]:
            add_file(part, src)
        streams.hourly_item_totals(spark, src, ORDER_LINES, hourly, f"{scratch}/c1")
        streams.ingest_distinct(spark, src, ORDER_LINES, ingest, f"{scratch}/c2")
        streams.upsert_stream(spark, src, ORDER_LINES, upsert, f"{scratch}/c3")
    con = duck(sf01)
    assert same_bag(rows(hourly.read()), sql_rows(con, ol.HOURLY_ITEM_TOTALS_SQL))
    assert same_bag(rows(ingest.read()), sql_rows(con, ol.ORDER_LINES_DEDUP_SQL))
    assert same_bag(rows(upsert.read()), sql_rows(con, ol.CURRENT_LINES_SQL))


def test_incremental_files_land_once(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    parts = chunks(lines, 5)
    table = SnapshotTable(spark, f"{scratch}/files")
    for part in parts[:2]:
        add_file(part, f"{scratch}/in")
    land_new_files(spark, f"{scratch}/in", ORDER_LINES, table)
    for part in parts[2:]:
        add_file(part, f"{scratch}/in")
    land_new_files(spark, f"{scratch}/in", ORDER_LINES, table)
    out = land_new_files(spark, f"{scratch}/in", ORDER_LINES, table)
    assert same_bag(rows(out), rows(lines))


def test_change_stream_equals_batch_merge(spark, sf01, scratch):
    changes = spark.read.parquet(f"{sf01}/student_changes.parquet")
    students = spark.read.parquet(f"{sf01}/students.parquet")
    batch_ids = [1, 2, 3]
    first = changes.filter(F.col("batch_id").isin(batch_ids))
    for part in chunks(first, 5):
        add_file(part, f"{scratch}/changes")
    table = SnapshotTable(spark, f"{scratch}/students")
    staging = SnapshotTable(spark, f"{scratch}/staging")
    streamed = merge_change_stream(spark, students, f"{scratch}/changes", STUDENT_CHANGES,
                                   table, staging, f"{scratch}/ckpt", complete=True)
    batch = sp.apply_change_batches(SnapshotTable(spark, f"{scratch}/batch"), students, first,
                                    batch_ids)
    assert same_bag(rows(streamed), rows(batch))
    assert sorted(table.applied("batch_id")) == [0, 1, 2, 3]
    again = merge_change_stream(spark, students, f"{scratch}/changes", STUDENT_CHANGES,
                                table, staging, f"{scratch}/ckpt")
    assert same_bag(rows(again), rows(batch))
    assert table.current_version() == 3


def test_watermarked_totals_never_exceed_exact(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    for part in chunks(lines, 4):
        add_file(part, f"{scratch}/in")
    out = streams.watermark_item_totals(spark, f"{scratch}/in", ORDER_LINES, f"{scratch}/out",
                                        f"{scratch}/ckpt", lateness="1 hour")
    exact = {(r[0], r[1]): r[2] for r in duck(sf01).execute(ol.HOURLY_ITEM_TOTALS_SQL).fetchall()}
    got = {(r.window_start, r.stock_item_id): r.lines for r in out.collect()}
    assert got and all(k in exact and v <= exact[k] for k, v in got.items())
    assert len(got) == out.count()


def test_wall_clock_round_trip_in_any_zone(spark):
    import datetime as dt
    from martkit.functions.text import utc_as_wall_clock, wall_clock_as_utc
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 0, 123456),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_as_wall_clock(F.window(wall_clock_as_utc("t"), "1 hour").start)
                            .alias("h"), utc_as_wall_clock(wall_clock_as_utc("t")).alias("t")).first()
            assert row.h == dt.datetime(2024, 3, 31, 2, 0)
            assert row.t == dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_running_query_keeps_table_current(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    parts = chunks(lines, 3)
    add_file(parts[0], f"{scratch}/in")
    table = SnapshotTable(spark, f"{scratch}/current")
    query = streams.upsert_stream(spark, f"{scratch}/in", ORDER_LINES, table, f"{scratch}/ckpt",
                                  every="1 second")
    try:
        query.processAllAvailable()
        for part in parts[1:]:
            add_file(part, f"{scratch}/in")
        query.processAllAvailable()
    finally:
        query.stop()
    table.refresh()
    assert same_bag(rows(table.read()), sql_rows(duck(sf01), ol.CURRENT_LINES_SQL))
