"""Restarted backfills, adopted replicas, line validation and purges.

The rows and lines below are made up for the tests; some lines are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tablesync.operators.merge import merge_outcome
from tablesync.plans import catchup, replica, runs, sync
from tablesync.schema import TABLES, TXN, TXN_HD
from tablesync.session import apply_conf
from tablesync.sources.ndjson import validate_lines
from tablesync.sources.replica import ReplicaStore


def at(text):
    return None if text is None else dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M")


def row(i, customer, created, updated, deleted=None, status="DONE", origin="Store1", destination="Store2"):
    return (i, customer, status, origin, destination, at(created), at(updated), at(deleted))


@pytest.fixture
def folder(spark):
    """Writes tables into a new folder and returns it."""
    apply_conf(spark)
    root = tempfile.mkdtemp(prefix="tables-")

    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
        return root

    return write


def ids(df):
    return sorted((r["id"] for r in df.collect()), key=lambda i: (i is not None, i))


def test_restarts_move_forward_and_do_not_load_again(spark, folder):
    root = folder(
        txn_replica=[row(1, "A", "10-01 00:10", "10-01 00:10")],
        txn_snapshot=[row(i, "A", f"10-{i:02} 05:10", f"10-{i:02} 05:20") for i in range(2, 6)],
    )
    path = tempfile.mkdtemp(prefix="resume-") + "/replica"
    store, seen = ReplicaStore(spark, path, TXN), []
    for _ in range(5):  # one start more than there are windows with changes
        catchup.resume_catch_up_soft_delete(spark, root, store_path=path, windows_per_commit=1, stop_after=1)
        seen.append(store.manifest().progress["applied_through"])
    assert seen[:4] == [f"2024-10-{d:02}T05:00:00" for d in range(2, 6)]
    assert seen[4] == "2024-11-30T23:00:00"
    assert ids(store.read()) == [1, 2, 3, 4, 5]


def test_a_sync_leaves_untouched_days_where_they_are(spark, folder):
    root = folder(txn_replica=[row(1, "A", "10-20 09:00", "10-20 09:00"), row(2, "B", "10-22 09:00", "10-22 09:00"), row(3, "B", None, "10-22 09:00")])
    store = sync.replica_store(spark, root, "txn_replica", TXN)
    assert not os.path.exists(f"{store.root.removeprefix('file:')}/data")
    assert ids(store.read()) == [1, 2, 3] and ids(store.read([None])) == [3]
    batch = spark.createDataFrame([row(2, "B", "10-22 09:00", "10-23 10:10"), row(4, "B", "10-20 10:00", "10-23 10:10")], TXN)
    sync.apply_window(store, batch, at("10-23 10:00"), at("10-23 11:00"))
    days = store.manifest().days
    assert [p.startswith("adopted:") for p in days["2024-10-22"]] == [False]
    assert [p.startswith("adopted:") for p in days["2024-10-20"]] == [True, False]
    assert ids(store.read()) == [1, 2, 3, 4]


def test_hard_delete_takes_rows_without_an_id(spark, folder):
    root = folder(txn_replica_hd=[row(None, "gone", "10-20 09:00", "10-20 09:00")[:7], row(2, "stays", "10-22 09:00", "10-22 09:00")[:7]])
    store = sync.replica_store(spark, root, "txn_replica_hd", TXN_HD)
    tombstones = spark.createDataFrame([("gone", at("10-23 10:30"))], TABLES["txn_archive"])
    sync.apply_window(store, spark.createDataFrame([], TXN_HD), at("10-23 10:00"), at("10-23 11:00"), tombstones=tombstones)
    assert ids(store.read()) == [2]


@pytest.mark.parametrize("batch, expected", [([], (0, 0, 0, 0, 0)), ([row(9, "A", "10-23 10:05", "10-23 10:05")], (1, 0, 0, 1, 0))])
def test_merge_counts_are_never_null(spark, batch, expected):
    target = spark.createDataFrame([row(1, "A", "10-20 09:00", "10-20 09:00")], TXN)
    counts = merge_outcome(target, spark.createDataFrame(batch, TXN), window=(at("10-23 10:00"), at("10-23 11:00")))
    assert tuple(counts.first()) == expected


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"id": 1}', None), ('\t{"id": 1} ', None), ('{"id": 1, "x": 1, "x": 2}', None), ('{"id": null}', None), ("{}", None),
        ('{"id": 1} xyz', "not_json"), ('{"id": 1}{"id": 2}', "not_json"), ('{"id": 1}}', "not_json"), ('{"id": 1}, {"id": 2}', "not_json"),
        ('{"id": 1}, "x"', "not_json"), ('{"id": 1}, "a", 5', "not_json"), ('{"id": 1}, 5] x', "not_json"), (None, "not_json"),
        ('{"id": 1', "not_json"), ('{"customer_id": "C', "not_json"), ("[1]", "not_json"), ("", "not_json"),
        ('{"id": "x1"}', "bad_type"), ('{"id": 1.5}', "bad_type"), ('{"created_at": "soon"}', "bad_type"),
    ],
)
def test_a_line_is_one_whole_object_of_the_declared_types(spark, body, reason):
    apply_conf(spark)
    checked = validate_lines(spark.createDataFrame([(body,)], "body string"), TXN).first()
    assert (checked["_reason"], checked["_valid"]) == (reason, reason is None)


def test_purge_removes_all_versions_once(spark, folder):
    rows = [
        row(1, "A", "10-01 09:00", "10-02 09:00", "10-02 09:00"), row(1, "A", "10-03 09:00", "10-01 09:00"),
        row(2, "A", "10-01 09:00", "11-02 09:00", "11-02 09:00"), row(3, "A", "10-04 09:00", "10-04 09:00"),
        row(None, "A", None, "10-04 09:00", "10-04 09:00"), row(None, "A", None, "10-04 09:00"),
    ]
    root, path = folder(txn_replica=rows), tempfile.mkdtemp(prefix="purge-") + "/replica"
    for _ in range(2):
        assert ids(replica.purge_soft_deleted(spark, root, store_path=path)) == [None, 2, 3]
    archives = ReplicaStore(spark, path, TXN).manifest().progress["archives"]
    assert len(archives) == 1 and ids(spark.read.parquet(archives[0])) == [None, 1, 1]


def test_change_lag_counts_changes_after_the_replica_copy(spark, folder):
    change = lambda seq, op, when, i: (seq, op, at(when), i, "A", "DONE", None, None, at(when))
    names = TABLES["txn_changes"].fieldNames()
    changes = [change(1, "I", "10-01 09:00", 1), change(2, "U", "10-02 09:00", 1), change(2, "U", "10-02 09:00", 1), change(3, "D", "10-03 09:00", 1), change(4, "I", "10-01 09:00", 2)]
    root = folder(txn_changes=[c[: len(names)] for c in changes], txn_replica=[row(1, "A", "10-01 09:00", "10-01 09:00")])
    found = {r["id"]: tuple(r)[1:] for r in replica.replica_change_lag(spark, root).collect()}
    assert found == {1: (1, at("10-01 09:00"), 1, at("10-02 09:00"), True), 2: (0, None, 1, at("10-01 09:00"), False)}


def test_flows_count_the_newest_row_at_both_ends(spark, folder):
    root = folder(txn_replica=[
        row(1, "A", "10-01 09:00", "10-01 09:00", origin="X", destination="Y"), row(1, "A", "10-01 09:00", "10-02 09:00", origin="X", destination="X"),
        row(2, "A", None, "10-01 09:00", status="PROCESSING", origin="X", destination=None),
    ])
    assert {tuple(r) for r in replica.store_flows_by_day(spark, root).collect()} == {(dt.date(2024, 10, 1), "X", 1, 1, 1, 1), (None, "X", 1, 0, 0, 0)}


def test_run_lag_takes_the_first_success(spark, folder):
    run = lambda i, when, kind="scheduled": (i, "soft_delete", at(when), kind, None, None, "success")
    root = folder(
        sync_runs=[run(1, "10-01 01:00"), run(2, "10-01 02:00"), run(3, "10-01 01:00", "manual")],
        sync_attempts=[(1, 1, at("10-01 09:01"), at("10-01 09:05"), "success"), (2, 1, at("10-01 09:00"), at("10-01 09:02"), "failed"), (3, 3, at("10-01 09:00"), at("10-01 09:01"), "success")],
    )
    assert [tuple(r) for r in runs.sync_run_lag(spark, root).collect()] == [("soft_delete", dt.date(2024, 10, 1), 2, 1, 300.0, 300.0)]
