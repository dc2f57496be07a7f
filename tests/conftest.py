"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB runner for the reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("order_detail", "reviews", "slot_fact_store", "option_fact_store", "product_fact_store")


def data_dir(name: str) -> str:
    path = DATA_ROOT / name
    if not path.exists():
        pytest.skip(f"no test data folder {path}")
    return str(path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("slotscore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return "<null>"
    if isinstance(v, (bool, np.bool_)):
        return repr(float(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return "<null>" if np.isnan(float(v)) else repr(round(float(v), 9))
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return str(pd.Timestamp(v))
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable text, sorted: a multiset comparison."""
    df = df.astype(object).where(df.notna(), None).map(_cell)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(a, b)
