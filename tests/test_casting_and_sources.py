import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.casting import conform
from martkit.sources.jdbc import read_jdbc_ranges

TARGET = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType())])


def test_conform_by_position_casts(spark):
    df = spark.createDataFrame([(10, 5)], "a int, `count of things` bigint")
    out = conform(df, TARGET, by_position=True)
    assert out.columns == ["code", "n"]
    assert [tuple(r) for r in out.collect()] == [("10", 5)]
    assert dict(out.dtypes) == {"code": "string", "n": "int"}


def test_conform_by_name_needs_every_column(spark):
    df = spark.createDataFrame([("x",)], "code string")
    with pytest.raises(ValueError):
        conform(df, TARGET)
    with pytest.raises(ValueError):
        conform(df, TARGET, by_position=True)


def test_conform_overflow_fails(spark):
    df = spark.createDataFrame([("x", 2**40)], "code string, n bigint")
    with pytest.raises(Exception):
        conform(df, TARGET).collect()


def test_conform_text_to_int_is_rejected(spark):
    df = spark.createDataFrame([("x", "seven")], "code string, n string")
    with pytest.raises(Exception):
        conform(df, TARGET).collect()


def test_jdbc_ranges_need_one_range(spark):
    with pytest.raises(ValueError):
        read_jdbc_ranges(spark, "jdbc:none", "t", "id", 0, 10, 0)


def test_decimal_to_double_on_insert(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string").withColumn(
        "value", F.lit(10.5).cast("decimal(3,1)"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    assert [tuple(r) for r in conform(df, schema).collect()] == [(1, "a", 10.5)]


def test_conform_is_strict_without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        big = spark.createDataFrame([("x", 2**40)], "code string, n bigint")
        with pytest.raises(Exception):
            conform(big, TARGET).collect()
        text = spark.createDataFrame([("x", "seven")], "code string, n string")
        with pytest.raises(Exception):
            conform(text, TARGET).collect()
        ok = spark.createDataFrame([("x", 7.9), ("y", None)], "code string, n double")
        assert [tuple(r) for r in conform(ok, TARGET).collect()] == [("x", 7), ("y", None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
