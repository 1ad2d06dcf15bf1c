import pytest
from pyspark.sql import functions as F
from martkit.schemas import ORDER_LINES
from martkit.sources.files import file_inventory, read_monthly_folders, write_monthly_folders


def test_monthly_folders_and_inventory(spark, sf01, scratch):
    df = spark.read.parquet(f"{sf01}/order_lines.parquet")
    path = f"{scratch}/months"
    write_monthly_folders(df, path, "last_edited_when")
    write_monthly_folders(df, path, "last_edited_when")
    back = read_monthly_folders(spark, path, ORDER_LINES)
    assert back.count() == df.count()
    one = spark.read.parquet(f"{path}/edit_month=2020-03")
    assert one.count() == df.filter(F.date_format("last_edited_when", "yyyy-MM") == "2020-03").count()
    files = file_inventory(spark, path).collect()
    assert files and all(r.length > 0 for r in files)
    assert not any(r.path.rsplit("/", 1)[-1][0] in "._" for r in files)
