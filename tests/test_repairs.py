"""Repairs of stored replicas change nothing when they are repeated. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tablesync.plans import repairs
from tablesync.schema import TXN
from tablesync.session import apply_conf
from tablesync.sources.replica import ReplicaStore

from conftest import assert_same_rows


@pytest.mark.parametrize("job", [repairs.restore_overdeleted_rows, repairs.mark_physical_deletes, repairs.merge_version_history])
def test_a_repeated_repair_writes_nothing(spark, sf_small, job):
    path = tempfile.mkdtemp(prefix="repair-") + "/replica"
    first = [tuple(r) for r in job(spark, sf_small, path).collect()]
    version = ReplicaStore(spark, path, TXN).manifest().version
    assert version > 1
    assert_same_rows([tuple(r) for r in job(spark, sf_small, path).collect()], first)
    assert ReplicaStore(spark, path, TXN).manifest().version == version


def test_a_new_version_closes_the_one_before(spark):
    apply_conf(spark)
    day = lambda n: None if n is None else dt.datetime(2024, 10, n)
    row = lambda i, updated, status="DONE", created=1: (i, "A", status, None, None, day(created), day(updated), None)
    store = ReplicaStore(spark, tempfile.mkdtemp(prefix="history-") + "/history", repairs.HISTORY)
    store.create()
    merge = lambda *rows: repairs.merge_into_history(store, spark.createDataFrame(list(rows), TXN))
    versions = lambda: {(r.id, r.updated_at, r.last_status, r.valid_to) for r in store.read().collect()}
    assert merge(row(1, 3), row(1, None), row(2, 5, created=2), row(None, 4))
    assert merge(row(1, 9), row(1, 6, created=4), row(2, 5, created=2)) and not merge(row(1, 6, created=4))
    assert versions() == {(1, None, "DONE", day(3)), (1, day(3), "DONE", day(6)), (1, day(6), "DONE", day(9)), (1, day(9), "DONE", None), (2, day(5), "DONE", None)}
    assert merge(row(1, 6, "CANCELLED", created=7))
    assert (1, day(6), "CANCELLED", day(9)) in versions() and len(versions()) == store.read().count() == 5
