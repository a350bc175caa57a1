"""Backfills equal a brute-force replay that applies one window at a time.

The replay below is a plain-Python statement of the hourly merge: for each
window in order, upsert the window's latest row per id into rows in the
7-day scope (strictly newer versions win, unmatched ids are inserted), then
for hard deletes remove in-scope rows of customers with tombstones in it.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest

from tablesync import schema as tables
from tablesync.operators.dedup import histories
from tablesync.plans import catchup

from conftest import assert_same_rows, duck

HOUR = dt.timedelta(hours=1)
WEEK = dt.timedelta(days=7)
TXN = ["id", "customer_id", "last_status", "pos_origin", "pos_destination", "created_at", "updated_at", "deleted_at"]


def windows_of(t):
    if t is None:
        return []
    h = t.replace(minute=0, second=0, microsecond=0)
    return [h - HOUR, h] if t == h else [h]


def replay(rows, versions, tombstones, first, last, columns):
    """Apply every window from first to last in order (rows and versions are dicts)."""
    batches: dict = {}
    for v in versions:
        for s in windows_of(v["updated_at"]):
            if first <= s <= last:
                cur = batches.setdefault(s, {}).get(v["id"])
                key = (v["updated_at"], v.get("seq", 0))
                if cur is None or key > (cur["updated_at"], cur.get("seq", 0)):
                    batches[s][v["id"]] = v
    tombs: dict = {}
    for customer, t in tombstones:
        for s in windows_of(t):
            if first <= s <= last:
                tombs.setdefault(s, set()).add(customer)
    state = [dict(r) for r in rows]
    for s in sorted(set(batches) | set(tombs)):
        lo, hi = s - WEEK, s + HOUR

        def scoped(r):
            return r["id"] is not None and r["created_at"] is not None and lo <= r["created_at"] <= hi

        batch = batches.get(s, {})
        matched = {r["id"] for r in state if scoped(r) and r["id"] in batch}
        for r in state:
            b = batch.get(r["id"])
            if b is not None and scoped(r) and b["updated_at"] is not None and r["updated_at"] is not None:
                if b["updated_at"] > r["updated_at"]:
                    r.update({c: b[c] for c in columns})
        for i, b in batch.items():
            if i not in matched:
                state.append({c: b[c] for c in columns})
        if s in tombs:
            gone = tombs[s]
            state = [
                r for r in state
                if not (r["customer_id"] in gone and r["created_at"] is not None and lo <= r["created_at"] <= hi)
            ]
    return [tuple(r[c] for c in columns) for r in state]


def fetch(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM txn_changes)
SELECT * FROM (
  SELECT seq, id, op, customer_id, last_status, pos_origin, pos_destination,
         min(CASE WHEN op = 'I' THEN op_ts END) OVER w AS created_at, op_ts AS updated_at,
         max(CASE WHEN op = 'U' AND last_status = 'DONE' THEN op_ts END) OVER w AS deleted_at
  FROM c WINDOW w AS (PARTITION BY id ORDER BY op_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE op <> 'D'
"""


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_catch_up_soft_delete(spark, sf):
    from conftest import data_root

    root = f"{data_root()}/{sf}"
    con = duck(root)
    expected = replay(fetch(con, "SELECT * FROM txn_replica"), fetch(con, "SELECT * FROM txn_snapshot"), [],
                      *catchup.SPAN, TXN)
    got = catchup.catch_up_soft_delete(spark, root).collect()
    assert_same_rows([tuple(r) for r in got], expected, "catch_up_soft_delete")


def test_catch_up_hard_delete(spark, sf_medium):
    con = duck(sf_medium)
    cols = TXN[:-1]
    expected = replay(
        fetch(con, "SELECT * FROM txn_replica_hd"),
        fetch(con, "SELECT * FROM txn_snapshot"),
        [(r["customer_id"], r["deleted_at"]) for r in fetch(con, "SELECT * FROM txn_archive")],
        catchup.HARD_DELETE_START, catchup.SPAN[1], cols,
    )
    got = catchup.catch_up_hard_delete(spark, sf_medium).collect()
    assert_same_rows([tuple(r) for r in got], expected, "catch_up_hard_delete")


def test_catch_up_change_log_soft(spark, sf_medium):
    con = duck(sf_medium)
    expected = replay(fetch(con, "SELECT * FROM txn_replica"), fetch(con, VERSIONS_SQL), [], *catchup.SPAN, TXN)
    got = catchup.catch_up_change_log_soft(spark, sf_medium).collect()
    assert_same_rows([tuple(r) for r in got], expected, "catch_up_change_log_soft")


def test_catch_up_change_log_hard(spark, sf_medium):
    con = duck(sf_medium)
    cols = TXN[:-1]
    tombs = fetch(con, "SELECT DISTINCT seq, customer_id, op_ts FROM txn_changes WHERE op = 'D'")
    expected = replay(
        fetch(con, "SELECT * FROM txn_replica_hd"),
        fetch(con, VERSIONS_SQL),
        [(r["customer_id"], r["op_ts"]) for r in tombs],
        *catchup.SPAN, cols,
    )
    got = catchup.catch_up_change_log_hard(spark, sf_medium).collect()
    assert_same_rows([tuple(r) for r in got], expected, "catch_up_change_log_hard")


def sorts_of_entries(spark, capsys, schema):
    """How often the batch rows of all windows are sorted on their way from the change log."""
    changes = spark.createDataFrame([], tables.TABLES["txn_changes"])
    catchup.change_log_entries(changes, *catchup.SPAN, schema.fieldNames()).explain()
    return capsys.readouterr().out.count("Sort")


def test_hard_delete_entries_sort_the_change_log_once(spark, capsys):
    assert sorts_of_entries(spark, capsys, tables.TXN_HD) == 1


def test_soft_delete_entries_sort_the_change_log_once(spark, capsys):
    assert sorts_of_entries(spark, capsys, tables.TXN) == 1


def test_a_longer_change_log_is_sorted_by_more_tasks(spark, capsys):
    changes = spark.range(2_500_000).selectExpr("id AS seq", "id", "timestamp_ntz'2024-10-01 00:00:00' AS op_ts")
    histories(changes).explain()
    assert re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\)", capsys.readouterr().out) == ["10"]


def test_entries_hold_the_latest_version_of_each_window(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 10, 1, hour, minute)
    log = [(1, "I", at(1, 10)), (2, "U", at(1, 50)), (2, "U", at(1, 50)), (3, "U", at(2)), (4, "U", at(2)), (5, "D", at(2, 30)), (6, "U", at(4))]
    changes = spark.createDataFrame([(seq, op, t, 7, "A", str(seq), None, None, t) for seq, op, t in log], tables.TABLES["txn_changes"])
    entries = catchup.change_log_entries(changes, at(0), at(3), tables.TXN.fieldNames())
    found = sorted((r.window_start, r.last_status, r.created_at) for r in entries.collect())
    assert found == [(at(1), "4", at(1, 10)), (at(2), "4", at(1, 10)), (at(3), "6", at(1, 10))]


def test_resume_after_interruptions_equals_one_run(spark, sf_small):
    con = duck(sf_small)
    expected = replay(fetch(con, "SELECT * FROM txn_replica"), fetch(con, "SELECT * FROM txn_snapshot"), [],
                      *catchup.SPAN, TXN)
    path = tempfile.mkdtemp(prefix="resume-") + "/replica"
    # Stop after one commit, twice, then let it finish; then start once more.
    catchup.resume_catch_up_soft_delete(spark, sf_small, store_path=path, stop_after=1)
    catchup.resume_catch_up_soft_delete(spark, sf_small, store_path=path, stop_after=1)
    catchup.resume_catch_up_soft_delete(spark, sf_small, store_path=path)
    got = catchup.resume_catch_up_soft_delete(spark, sf_small, store_path=path).collect()
    assert_same_rows([tuple(r) for r in got], expected, "resume_catch_up_soft_delete")
