"""Streams into stored replicas: any batches and restarts give the result of a single pass. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from tablesync import streaming
from tablesync.plans.reference_sql import all_queries
from tablesync.schema import TABLES, TXN
from tablesync.session import apply_conf
from tablesync.sources.replica import ReplicaStore

from conftest import assert_same_rows, duck

HOURS = [dt.datetime(2024, 10, 1) + dt.timedelta(hours=i) for i in range(200)]


def made_up_changes(rng):
    changes = []
    for seq in range(1, 600):
        at = rng.choice(HOURS)
        change = (seq, rng.choice("IUUUD"), at, rng.randint(1, 60), rng.choice("ABCDEFG"), rng.choice(["DONE", "PROCESSING"]), rng.choice([None, "X"]), None, at)
        changes += [change] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)  # copies and late changes reach other batches
    return changes


def made_up_replica(rng):
    rows = []
    for i in range(40, 90):
        for _ in range(rng.choice([1, 1, 2])):
            rows.append((i, rng.choice("ABCDEFG"), "DONE", None, None, rng.choice([None, *HOURS]), rng.choice([None, *HOURS]), None))
    return rows


def add(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def expected(spark, changes, replica, name):
    """The result that the reference SQL states for the same rows."""
    folder = tempfile.mkdtemp(prefix="whole-")
    spark.createDataFrame(changes, TABLES["txn_changes"]).toPandas().to_parquet(f"{folder}/txn_changes.parquet")
    spark.createDataFrame(replica, TXN).toPandas().to_parquet(f"{folder}/txn_replica.parquet")
    return duck(folder, ["txn_changes", "txn_replica"]).execute(all_queries()[name]).fetchall()


def test_change_stream_goes_on_where_it_stopped(spark):
    apply_conf(spark)
    rng = random.Random(11)
    changes, replica = made_up_changes(rng), made_up_replica(rng)
    root, work = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="work-")
    add(spark, root, "txn_replica", replica)
    seen = []
    for part in (changes[:200], changes[200:250], changes[250:]):
        for i in range(0, len(part), 120):
            add(spark, root, "txn_changes", part[i : i + 120])
        seen += part
        found = streaming.stream_change_log_upsert(spark, root, work, files_per_batch=1)
        assert_same_rows([tuple(r) for r in found.collect()], expected(spark, seen, replica, "stream_change_log_upsert"))

    store = ReplicaStore(spark, f"{work}/replica", TXN)
    version = store.manifest().version
    add(spark, root, "txn_changes", changes[:50])  # delivered again
    streaming.stream_change_log_upsert(spark, root, work)
    assert store.manifest().version == version


def test_deleted_customers_leave_the_replica(spark):
    apply_conf(spark)
    rng = random.Random(12)
    changes, replica = [c for c in made_up_changes(rng) if c[1] != "D" or c[4] in "AB"], made_up_replica(rng)
    root, work = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="work-")
    add(spark, root, "txn_replica_hd", [r[:7] for r in replica])
    for i in range(0, len(changes), 200):
        add(spark, root, "txn_changes", changes[i : i + 200])
    found = [tuple(r) for r in streaming.stream_change_log_hard_delete(spark, root, work, files_per_batch=1).collect()]
    want = [r[:7] for r in expected(spark, changes, replica, "stream_change_log_upsert") if r[1] not in ("A", "B")]
    assert_same_rows(found, want)
    assert_same_rows([tuple(r) for r in streaming.stream_change_log_hard_delete(spark, root, work).collect()], want)
