"""Column profiles against exact counts."""

import pytest
from pyspark.sql import functions as F

from martkit.plans.profiles import store_profile, table_profiles


@pytest.mark.parametrize("name", ["order_lines", "employees"])
def test_profile_of_loads_is_that_of_all_rows(spark, sf01, odd, scratch, name):
    for label, folder in (("plain", sf01), ("odd", odd)):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        path = f"{scratch}/{label}"
        for part in (0, 1, 2, 1):  # one load comes again
            store_profile(table.filter(F.pmod(F.xxhash64(*table.columns), F.lit(3)) == part), name, f"load-{part}", path)
        got = {r.column_name: r for r in table_profiles(spark, path).collect()}
        assert list(got) and set(got) == set(table.columns)
        for column in table.columns:
            values = [r[0] for r in table.select(column).collect()]
            known = [v for v in values if v is not None]
            r = got[column]
            assert (r.row_count, r.null_count) == (len(values), len(values) - len(known))
            assert abs(r.distinct_count - len(set(known))) <= max(1, 0.1 * len(set(known)))
            if not known or isinstance(known[0], str) or not hasattr(known[0], "__add__") or hasattr(known[0], "year"):
                assert r.least is r.greatest is r.median is None
                continue
            known = sorted(map(float, known))
            assert (r.least, r.greatest) == (known[0], known[-1])
            first, last = known.index(r.median) + 1, len(known) - known[::-1].index(r.median)
            assert first - len(known) / 2 <= 0.01 * len(known) + 1 and len(known) / 2 - last <= 0.01 * len(known) + 1


def test_columns_without_values(spark, scratch):
    store_profile(spark.createDataFrame([(None, None)], "a int, b string"), "t", "1", scratch)
    store_profile(spark.createDataFrame([], "a int, b string"), "t", "2", scratch)
    assert sorted(tuple(r)[1:] for r in table_profiles(spark, scratch).collect()) == [
        ("a", 1, 1, 0, None, None, None), ("b", 1, 1, 0, None, None, None)]
