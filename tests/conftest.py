"""Shared fixtures: a local session, the test-data folder, and a DuckDB oracle runner."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from moodstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint_root = tempfile.mkdtemp(prefix="moodstream-tests-")
    session = build_session("local[4]", app_name="moodstream-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoint_root,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif col.dtype == object:
            if col.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
                df[c] = pd.to_datetime(col).astype("datetime64[us]")
            else:
                df[c] = col.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(9)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark result and the expected rows are equal as multisets."""
    got = spark_df.toPandas()
    expected = expected[list(got.columns)]
    a, b = _normalise(got), _normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=1e-7)
