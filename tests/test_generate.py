import datetime as dt

from pyspark.sql import functions as F

from martkit.plans.uploads import generate_projects


def test_rows_are_valid_and_repeatable(spark):
    day = dt.date(2025, 1, 31)
    a = generate_projects(spark, 2000, 7, day)
    rows = a.collect()
    assert len(rows) == 2000
    for r in rows:
        assert len(r.proj_code) == 7 and len(set(r.proj_code)) == 7
        assert set(r.proj_code) <= set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
        assert len(r.proj_name) == 5 and len(set(r.proj_name)) == 5 and r.proj_name.isalpha()
        assert r.created_when == r.last_edited_when == "2025-01-31"
        assert r.last_edited_by[:5] == "admin" and r.last_edited_by[5:].isdigit()
        assert len(r.last_edited_by) == 6
    again = generate_projects(spark, 2000, 7, day).repartition(3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    other = generate_projects(spark, 2000, 8, day).collect()
    assert sorted(map(tuple, rows)) != sorted(map(tuple, other))


def test_draws_look_uniform(spark):
    df = generate_projects(spark, 20000, 1, "2025-01-31")
    digits = {r.d: r["count"] for r in df.groupBy(F.substring("last_edited_by", 6, 1).alias("d"))
              .count().collect()}
    assert len(digits) == 10 and all(1700 < c < 2300 for c in digits.values())
    first = {r.c: r["count"] for r in df.groupBy(F.substring("proj_code", 1, 1).alias("c"))
             .count().collect()}
    assert len(first) == 36 and all(400 < c < 720 for c in first.values())
