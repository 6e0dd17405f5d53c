"""Shared fixtures: a local Spark session, the test table folders and DuckDB."""

from __future__ import annotations

import os
import sys

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["links", "web_nodes", "feature_points", "seed_centroids", "movie_ratings",
          "watch_rows", "show_titles", "raw_lines"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    return duck_for(sf)


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(np.asarray(v).tolist()) if isinstance(v, (list, np.ndarray)) else v)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Row sets equal, floats within tolerance, whatever the row order."""
    assert list(got.columns) == list(expected.columns[: len(got.columns)]) or set(got.columns) <= set(expected.columns)
    expected = expected[list(got.columns)]
    a, b = _normalize(got), _normalize(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            np.testing.assert_allclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, err_msg=c)
        else:
            assert (x.astype(str).values == y.astype(str).values).all(), c


def write_table(folder: str, name: str, pdf: pd.DataFrame, schema=None) -> None:
    """Write a made-up table as ``<folder>/<name>.parquet``."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.Table.from_pandas(pdf, schema=schema, preserve_index=False)
    pq.write_table(table, f"{folder}/{name}.parquet")
