"""Shared fixtures: one local Spark session, a scratch shared folder and
the test tables folder from TEST_DATA_DIR."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from posttone.session import build_session

TABLES = ("post_messages", "lexicon", "labelled_posts", "tweets", "track_rules")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="posttone-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: type(v).__name__ == "date").any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(
                lambda v: tuple(v)
                if isinstance(v, (list, np.ndarray))
                else (None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
            )
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = _normalize(actual), _normalize(expected)
    cols = list(a.columns)
    a = a.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    b = b.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = np.array(
                [
                    p == q
                    or (not isinstance(p, tuple) and not isinstance(q, tuple) and pd.isna(p) and pd.isna(q))
                    for p, q in zip(x, y)
                ],
                dtype=bool,
            )
        bad = np.flatnonzero(~ok)
        assert not len(bad), f"column {c}: {len(bad)} rows differ, e.g. {x[bad[0]]!r} vs {y[bad[0]]!r}"
