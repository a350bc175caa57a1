"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from tablesync.session import build_session

    session = build_session(
        "local[4]",
        app="tablesync-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return f"{data_root()}/sf0.01"


TABLES = ["txn_changes", "txn_snapshot", "txn_archive", "txn_replica", "txn_replica_hd", "change_files", "sync_runs", "sync_attempts", "file_landings"]


def duck(sf_dir: str, tables=tuple(TABLES)):
    """A DuckDB connection with the input tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:5]
        extra = [r for r in a if r not in se][:5]
        raise AssertionError(
            f"{context}: {len(a)} rows vs {len(e)} expected\n missing: {missing}\n extra: {extra}"
        )
