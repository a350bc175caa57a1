"""Missed windows and landed files, applied in order to a stored replica. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from tablesync import streaming
from tablesync.plans import catchup
from tablesync.schema import TABLES, TXN_HD
from tablesync.session import apply_conf
from tablesync.sources.replica import ReplicaStore


def at(text):
    return dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M")


def row(i, customer, created, updated):
    return (i, customer, "DONE", None, None, at(created), at(updated), None)


def written(spark, **tables):
    apply_conf(spark)
    root = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df):
    return sorted((r["id"] or 0, r["customer_id"], r["updated_at"]) for r in df.collect())


def test_only_windows_that_no_run_completed_are_run(spark):
    run = lambda i, when, state: (i, "soft_delete", at(when), "scheduled", None, None, state)
    root = written(
        spark,
        sync_runs=[run(1, "10-10 01:00", "success"), run(2, "10-10 02:00", "failed"), run(3, "10-10 04:00", "success")],  # 02:00 and 03:00 are missing
        txn_replica=[row(1, "old", "10-10 07:00", "10-10 07:00"), row(2, "old", "10-01 07:00", "10-01 07:00")],
        txn_snapshot=[
            row(1, "new", "10-10 07:00", "10-10 09:30"), row(2, "new", "10-01 07:00", "10-10 10:10"),
            row(3, "before", "10-10 08:30", "10-10 08:30"), row(4, "edge", "10-10 11:00", "10-10 11:00"), row(5, "after", "10-10 11:30", "10-10 11:30"),
        ],
    )
    path = tempfile.mkdtemp(prefix="missed-") + "/replica"
    expected = [(1, "new", at("10-10 09:30")), (2, "new", at("10-10 10:10")), (2, "old", at("10-01 07:00")), (4, "edge", at("10-10 11:00"))]
    for _ in range(2):
        assert found(catchup.run_missed_windows(spark, root, store_path=path, windows_per_commit=1)) == expected
        assert ReplicaStore(spark, path, TABLES["txn_replica"]).manifest().version == 3  # adopted, then two windows


def test_files_apply_in_the_order_they_landed(spark):
    line = lambda i, customer, created, updated: json.dumps({"id": i, "customer_id": customer, "created_at": f"2024-{created}:00", "updated_at": f"2024-{updated}:00"})
    gone = lambda customer: json.dumps({"customer_id": customer, "deleted_at": "2024-11-05 09:10:00"})
    early, late = "20241105/transactions-hd-2024110502.json", "20241105/transactions-hd-2024110503.json"
    deletes, manual = "20241105/transactions-hd-arcv-2024110502.json", "20241101_20241106/transactions-hd-20241101_20241106.json"
    root = written(
        spark,
        txn_replica_hd=[row(1, "A", "11-04 09:00", "11-04 09:00")[:7], row(2, "B", "11-04 09:00", "11-04 09:00")[:7], row(3, "A", "10-01 09:00", "10-01 09:00")[:7]],
        change_files=[
            (early, 1, line(1, "A", "11-04 09:00", "11-05 09:20")), (early, 2, line(4, "A", "11-05 09:00", "11-05 09:00")), (early, 3, '{"id": 9'),
            (late, 1, line(2, "B", "11-04 09:00", "11-05 10:20")), (late, 2, line(None, "C", "11-05 10:00", "11-05 10:00")), (late, 3, line(None, "C", "11-05 10:00", "11-05 10:00")),
            (deletes, 1, gone("A")), (deletes, 2, gone("B")),
            (manual, 1, line(2, "late", "11-04 09:00", "11-05 10:10")), ("20241105/transactions-hd-2024110509.json", 1, line(7, "never landed", "11-05 16:00", "11-05 16:00")),
        ],
        file_landings=[(late, at("11-05 11:01")), (deletes, at("11-05 11:02")), (early, at("11-05 12:00")), (manual, at("11-05 12:00"))],
    )
    work = tempfile.mkdtemp(prefix="replay-")
    # The late window of B was deleted; A's rows came back with the file that landed last.
    expected = [
        (0, "C", at("11-05 10:00")), (0, "C", at("11-05 10:00")), (1, "A", at("11-05 09:20")), (2, "late", at("11-05 10:10")),
        (3, "A", at("10-01 09:00")), (4, "A", at("11-05 09:00")),
    ]
    for _ in range(2):
        assert found(streaming.replay_landed_files(spark, root, work=work)) == expected
    store = ReplicaStore(spark, f"{work}/replica", TXN_HD)
    assert [tuple(r) for r in streaming.files.lines_not_replayed(spark, store).collect()] == [(early, 3, "not_json")]
    assert store.manifest().progress["landings_batch"] == 0
