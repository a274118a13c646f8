import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pedalwise.session import build_session

TABLES = ["hourly_counts", "feed_files", "stations", "systems"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pedalwise-test-")
    session = build_session("local[*]", app_name="pedalwise-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)) or str(v) in ("NaT", "<NA>"):
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return str(v.date())
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert sorted(got.columns) == sorted(want.columns)
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b)
    if a != b:
        sb, sa = set(b), set(a)
        raise AssertionError(f"only in Spark: {[r for r in a if r not in sb][:3]}; "
                             f"only in SQL: {[r for r in b if r not in sa][:3]}")
