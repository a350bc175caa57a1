"""Storage behaviour of the replica store under a sync.

Rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tablesync.plans.sync import apply_window
from tablesync.schema import TXN
from tablesync.sources.replica import ReplicaStore


def ts(text):
    return None if text is None else dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M")


def row(i, created, updated):
    return (i, "A", "PROCESSING", "Store1", "Store2", ts(created), ts(updated), None)


def test_sync_rewrites_only_touched_days_and_drops_emptied_ones(spark):
    store = ReplicaStore(spark, tempfile.mkdtemp(prefix="store-") + "/replica", TXN)
    store.create()
    store.bootstrap(spark.createDataFrame(
        [row(11, "10-20 09:00", "10-20 09:00"), row(5, "10-22 09:00", "10-22 09:00"),
         row(6, "10-01 09:00", "10-01 09:00"), row(8, None, "10-22 09:00")], TXN))
    before = store.manifest().days
    assert set(before) == {"2024-10-20", "2024-10-22", "2024-10-01", None}
    # id 11 moves from 10-20 to 10-21 (its created_at is overwritten), emptying 10-20.
    batch = spark.createDataFrame([row(11, "10-21 09:00", "10-23 10:10")], TXN)
    assert apply_window(store, batch, ts("10-23 10:00"), ts("10-23 11:00"))
    after = store.manifest().days
    assert "2024-10-20" not in after
    assert after["2024-10-21"] and after["2024-10-22"] == before["2024-10-22"]
    assert after["2024-10-01"] == before["2024-10-01"] and after[None] == before[None]
    assert sorted(r["id"] for r in store.read().collect()) == [5, 6, 8, 11]


def test_scan_needs_both_bounds_and_reads_only_touched_days(spark):
    store = ReplicaStore(spark, tempfile.mkdtemp(prefix="store-") + "/replica", TXN)
    store.create()
    store.bootstrap(spark.createDataFrame(
        [row(1, "10-20 09:00", "10-20 09:00"), row(2, "10-22 23:59", "10-22 23:59"), row(3, None, "10-22 09:00")], TXN))
    with pytest.raises(ValueError):
        store.scan(ts("10-20 00:00"), None)
    assert store.days_between(ts("10-22 00:00"), ts("10-22 23:59")) == ["2024-10-22"]
    assert [r["id"] for r in store.scan(ts("10-22 00:00"), ts("10-22 23:59")).collect()] == [2]


def test_bootstrap_refuses_a_replica_with_rows(spark):
    store = ReplicaStore(spark, tempfile.mkdtemp(prefix="store-") + "/replica", TXN)
    store.bootstrap(spark.createDataFrame([row(1, "10-20 09:00", "10-20 09:00")], TXN))
    with pytest.raises(RuntimeError):
        store.bootstrap(spark.createDataFrame([row(2, "10-20 09:00", "10-20 09:00")], TXN))
