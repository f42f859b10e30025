"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR."""

from __future__ import annotations

import decimal
import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from quadframe.session import local_session

    return local_session(cores=8, shuffle_partitions=8, app="quadframe-tests")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def odd_dir() -> str | None:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    d = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    alt = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for c in (alt, d):
        if os.path.isdir(c):
            return c
    return None


def norm(v):
    """A comparable, hashable form of a Spark or DuckDB value."""
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows_of(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str) -> list:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)
