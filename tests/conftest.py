"""Shared fixtures: one local Spark session, table folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ladderflow.session import build_session

TABLES = ("listing_payloads", "chart_payloads", "etf_master", "daily_etf_raw", "trading_calendar")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[8]", conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def connect(name: str):
        if name not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder(name)}/{t}.parquet')")
            cache[name] = con
        return cache[name]
    return connect


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, label=""):
    """Equal multisets of rows, floats compared with a small tolerance."""
    actual = sorted((tuple(r) for r in actual), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), f"{label}: {a} != {e}"
