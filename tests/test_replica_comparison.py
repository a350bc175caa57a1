"""The two replicas compared id by id. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tablesync.plans.replica import replica_divergence
from tablesync.schema import TABLES

OLD, NEW = dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 2)


def store(spark, folder, soft, hard):
    """Tables of ``(id, status, updated_at)``; the soft-delete replica also has a marker, which plays no part."""
    for name, rows, marker in (("txn_replica", soft, [NEW]), ("txn_replica_hd", hard, [])):
        full = [(i, "C1", status, None, "S2", OLD, updated, *marker) for i, status, updated in rows]
        spark.createDataFrame(full, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_states_follow_the_newest_rows_of_each_replica(spark, tmp_path):
    soft = [(1, "A", OLD), (1, "B", NEW), (2, "A", OLD), (2, "B", NEW), (3, "A", NEW), (3, "B", NEW), (4, None, None), (4, None, None)]
    hard = [(1, "B", NEW), (2, "A", OLD), (3, "C", NEW), (3, "B", NEW), (3, "B", NEW), (4, None, None)]
    soft += [(5, "A", None), (6, "A", None), (6, "B", OLD), (7, "A", OLD), (None, "A", OLD)]
    hard += [(5, "B", None), (6, "A", None), (8, "A", None), (None, "A", OLD)]
    store(spark, tmp_path, soft, hard)
    assert sorted(map(tuple, replica_divergence(spark, str(tmp_path)).collect())) == [
        (1, 2, 1, "same"),
        (2, 2, 1, "differs"),
        (3, 2, 3, "same"),
        (4, 2, 1, "same"),
        (5, 1, 1, "differs"),
        (6, 2, 1, "differs"),
        (7, 1, 0, "soft_only"),
        (8, 0, 1, "hard_only"),
    ]


def test_each_row_is_read_and_moved_once(spark, tmp_path, capsys):
    store(spark, tmp_path, [], [])
    replica_divergence(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2
