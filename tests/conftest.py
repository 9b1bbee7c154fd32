import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from haulcheck.sources.schemas import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="haulcheck-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("haulcheck-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with a daylight change inside the report periods: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duck_for(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted([tuple(_norm_value(v) for v in r) for r in df.collect()], key=_sort_key)


def duck_rows(con, sql):
    return sorted([tuple(_norm_value(v) for v in r) for r in con.execute(sql).fetchall()], key=_sort_key)


def assert_same_rows(df, con, sql):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
