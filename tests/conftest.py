import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from martkit.session import build_session

TABLES = ["employees", "departments", "projects", "order_lines", "customer_accounts", "account_deliveries",
          "students", "student_changes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))
