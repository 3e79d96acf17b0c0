"""Shared fixtures: one local Spark session, the test table folders, and a DuckDB connection over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from lakeworks.session import build_session

    scratch = tempfile.mkdtemp(prefix="lakeworks-tests-")
    session = build_session("lakeworks-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="lakeworks-case-")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def same_rows(got, want, tol: float = 1e-6) -> tuple[bool, str]:
    """Order-insensitive row comparison with a relative tolerance on floats."""
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted((tuple(norm(x) for x in r) for r in got), key=key)
    b = sorted((tuple(norm(x) for x in r) for r in want), key=key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                if abs(x - y) <= tol * max(1.0, abs(x), abs(y)):
                    continue
            if x != y:
                return False, f"first difference: {ra} vs {rb}"
    return True, ""
