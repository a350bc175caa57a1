"""Edge cases of the merges, audit stamps, windows and line validation.

All rows below are made up for the tests; the window is [2024-10-23 10:00,
11:00], so the 7-day merge scope is [10-16 10:00, 10-23 11:00].
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesync.operators.audit import archive_deletes, assign_ids, rebuild_state, stamp_all
from tablesync.operators.dedup import latest_per_key
from tablesync.operators.merge import merge_delete, merge_upsert
from tablesync.schema import CHANGE, TOMBSTONE, TXN
from tablesync.sources import ndjson

from conftest import assert_same_rows


def ts(text):
    return None if text is None else dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M")


START, END = ts("10-23 10:00"), ts("10-23 11:00")


def txn(i, created, updated, customer="A", status="PROCESSING"):
    return (i, customer, status, "Store1", "Store2", ts(created), ts(updated), None)


# (case, id, target created, target updated, source created, source updated, 7-day result, key-only result)
UPSERT_CASES = [
    ("up-1", 1, None, None, "10-23 10:05", "10-23 10:05", "S", "S"),
    ("up-2", 2, "10-22 09:00", "10-22 09:00", "10-22 09:00", "10-23 10:10", "S", "S"),
    ("up-3", 3, "10-22 09:00", "10-23 10:00", "10-22 09:00", "10-23 10:00", "T", "T"),
    ("up-4", 4, "10-22 09:00", "10-23 11:30", "10-22 09:00", "10-23 10:10", "T", "T"),
    ("up-5", 5, "10-22 09:00", "10-22 09:00", None, None, "T", "T"),
    ("up-6", 6, "10-16 10:00", "10-16 10:00", "10-16 10:00", "10-23 10:10", "S", "S"),
    ("up-7", 7, "10-16 09:59", "10-16 09:59", "10-16 09:59", "10-23 10:10", "T+S", "S"),
    ("up-8", 8, None, "10-22 09:00", None, "10-23 10:10", "T+S", "S"),
    ("up-9", 9, "10-22 09:00", None, "10-22 09:00", "10-23 10:10", "T", "T"),
    ("up-10", 10, "10-23 11:01", "10-23 09:00", "10-23 11:01", "10-23 10:10", "T+S", "S"),
    ("up-11", 11, "10-20 09:00", "10-20 09:00", "10-21 09:00", "10-23 10:10", "S", "S"),
    ("up-12", None, "10-22 09:00", "10-22 09:00", "10-22 09:00", "10-23 10:10", "T+S", "T+S"),
]


def _upsert_frames(spark):
    target, batch = [], []
    for _, i, tc, tu, sc, su, _, _ in UPSERT_CASES:
        if tc is not None or tu is not None:
            target.append(txn(i, tc, tu, status="INITIATED"))
        if su is not None:
            batch.append(txn(i, sc, su, status="DONE"))
    return spark.createDataFrame(target, TXN), spark.createDataFrame(batch, TXN)


@pytest.mark.parametrize("lookback,column", [(dt.timedelta(days=7), 6), (None, 7)])
def test_upsert_cases(spark, lookback, column):
    target, batch = _upsert_frames(spark)
    got = merge_upsert(target, batch, window=(START, END), lookback=lookback).collect()
    expected = []
    for case in UPSERT_CASES:
        _, i, tc, tu, sc, su = case[:6]
        outcome = case[column]
        if "T" in outcome:
            expected.append(txn(i, tc, tu, status="INITIATED"))
        if "S" in outcome:
            expected.append(txn(i, sc, su, status="DONE"))
    assert_same_rows([tuple(r) for r in got], expected, f"upsert lookback={lookback}")


def test_newer_null_overwrites_old_value(spark):
    target = spark.createDataFrame([(1, "A", "DONE", "Store9", "Store2", ts("10-22 09:00"), ts("10-22 09:00"), None)], TXN)
    batch = spark.createDataFrame([(1, "A", "DONE", None, "Store2", ts("10-22 09:00"), ts("10-23 10:10"), None)], TXN)
    row = merge_upsert(target, batch, window=(START, END)).collect()
    assert len(row) == 1 and row[0]["pos_origin"] is None


# (case, customer, target created, 7-day result, key-only result)
DELETE_CASES = [
    ("del-1", "A", "10-22 09:00", "deleted", "deleted"),
    ("del-2", "A", "10-16 10:00", "deleted", "deleted"),
    ("del-3", "A", "10-16 09:59", "kept", "deleted"),
    ("del-4", "A", "10-23 10:45", "deleted", "deleted"),
    ("del-5", "A", None, "kept", "deleted"),
    ("del-6", "B", "10-22 09:00", "kept", "kept"),
    ("del-7", None, "10-22 09:00", "kept", "kept"),
]


@pytest.mark.parametrize("lookback,column", [(dt.timedelta(days=7), 3), (None, 4)])
def test_delete_cases(spark, lookback, column):
    rows = [txn(n, c, "10-22 09:00", customer=cust) for n, (_, cust, c, _, _) in enumerate(DELETE_CASES)]
    target = spark.createDataFrame(rows, TXN)
    tombs = spark.createDataFrame(
        [("A", ts("10-23 10:20")), ("A", ts("10-23 10:30")), ("Z", ts("10-23 10:30"))], TOMBSTONE
    )
    got = merge_delete(target, tombs, window=(START, END), lookback=lookback).collect()
    expected = [rows[n] for n, case in enumerate(DELETE_CASES) if case[column] == "kept"]
    assert_same_rows([tuple(r) for r in got], expected, "delete")


def test_latest_per_key_null_versions(spark):
    df = spark.createDataFrame(
        [txn(1, "10-22 09:00", "10-23 10:10"), txn(1, "10-22 09:00", "10-23 10:20"), txn(1, "10-22 09:00", None),
         txn(2, "10-22 09:00", None)],
        TXN,
    )
    got = latest_per_key(df, "id", ["updated_at"]).collect()
    assert sorted((r["id"], r["updated_at"]) for r in got) == [(1, ts("10-23 10:20")), (2, None)]


LOG = [
    (1, "I", "10:00", 1, "A", "DONE"),
    (2, "U", "10:10", 1, "A", "PROCESSING"),
    (3, "U", "10:20", 1, "A", "DONE"),
    (4, "U", "10:30", 1, "A", "DONE"),
    (5, "U", "10:40", 1, "A", "CANCELLED"),
    (6, "I", "10:41", 2, "A", "INITIATED"),
    (7, "D", "10:45", 1, "A", "CANCELLED"),
    (8, "D", "10:50", 2, "A", "INITIATED"),
]


def _log(spark, rows=LOG):
    data = [(s, op, ts(f"10-23 {t}"), i, c, st, "Store1", None, ts(f"10-23 {t}")) for s, op, t, i, c, st in rows]
    return spark.createDataFrame(data + data[:2], CHANGE)  # the first two changes are redelivered


def test_audit_stamps_follow_the_triggers(spark):
    got = {r["seq"]: r for r in stamp_all(_log(spark)).collect()}
    expect = {
        1: ("10:00", "10:00", None), 2: ("10:00", "10:10", None), 3: ("10:00", "10:20", "10:20"),
        4: ("10:00", "10:30", "10:30"), 5: ("10:00", "10:40", "10:30"), 6: ("10:41", "10:41", None),
    }
    assert set(got) == set(expect)
    for seq, (c, u, d) in expect.items():
        r = got[seq]
        assert (r["created_at"], r["updated_at"], r["deleted_at"]) == (
            ts(f"10-23 {c}"), ts(f"10-23 {u}"), None if d is None else ts(f"10-23 {d}"))


def test_final_snapshot_and_archive(spark):
    assert rebuild_state(_log(spark)).count() == 0
    archive = spark.createDataFrame([("A", ts("10-01 00:00")), ("B", ts("10-02 00:00"))], TOMBSTONE)
    got = sorted(tuple(r) for r in archive_deletes(archive, _log(spark)).collect())
    assert got == [("A", ts("10-23 10:50")), ("B", ts("10-02 00:00"))]


def test_ndjson_round_trip_is_exact(spark, tmp_path):
    # Made-up rows: microseconds, NULLs, a quote and a newline, non-ASCII text.
    rows = [
        (1, "CUST1", "DONE", 'Store "5"\nback', "Gérai Tïmur", ts("10-23 10:00").replace(microsecond=123456),
         ts("10-23 10:30"), None),
        (2, "CUST2", None, None, "Store 7 ", None, ts("10-23 10:40").replace(microsecond=1), ts("10-23 10:41")),
    ]
    df = spark.createDataFrame(rows, TXN)
    attempt = ndjson.export_ndjson(df, str(tmp_path), "transactions", "20241023", "2024102303")
    back = ndjson.load_ndjson(spark, attempt, TXN).collect()
    assert_same_rows([tuple(r) for r in back], rows, "round trip")
    text = "".join(p.read_text() for p in (tmp_path / "20241023" / "transactions-2024102303.json").rglob("*.json"))
    assert '"deleted_at":null' in text and ".123456" in text


LINES = [
    ('{"id":1,"customer_id":"C","last_status":"DONE","updated_at":"2024-10-23 10:00:00.5","extra":1}', None),
    ('{"id":2,"customer_id":"C"}', None),
    ('{"id":"x3","customer_id":"C"}', "bad_type"),
    ('{"id":4.5}', "bad_type"),
    ('{"id":5,"customer_id":7}', "bad_type"),
    ('{"id":6,"updated_at":"2024/10/23 10:00:00"}', "bad_type"),
    ('{"id":7,"updated_at":"2024-10-23T10:00:00.1234567"}', "bad_type"),
    ('{"id":8,"customer_id":"C","last_sta', "not_json"),
    ('[1,2]', "not_json"),
    ('{"id":99999999999999999999}', "bad_type"),
]


def test_line_validation(spark):
    lines = spark.createDataFrame([(f"f{i}", i, b) for i, (b, _) in enumerate(LINES)], "file string, line_no long, body string")
    got = {r["line_no"]: r["_reason"] for r in ndjson.validate_lines(lines, TXN).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(LINES)}


def test_strict_load_fails_on_any_bad_line(spark):
    lines = spark.createDataFrame([(b,) for b, _ in LINES[:3]], "body string")
    with pytest.raises(ndjson.LoadError):
        ndjson.load_lines_strict(lines, TXN)
    good = spark.createDataFrame([(b,) for b, _ in LINES[:2]], "body string")
    rows = ndjson.load_lines_strict(good, TXN).collect()
    assert sorted(r["id"] for r in rows) == [1, 2]
    assert [r for r in rows if r["id"] == 1][0]["updated_at"] == ts("10-23 10:00").replace(microsecond=500000)


def test_window_labels_and_overrides():
    from tablesync.functions.windows import parse_bound, range_label
    from tablesync.plans.sync import _window_labels, resolve_range

    logical = dt.datetime(2024, 10, 22, 17)
    assert _window_labels(logical + dt.timedelta(hours=7)) == ("20241022", "2024102217")
    assert range_label("2024-10-01", "2024-10-05") == "20241001_20241005"
    assert range_label("2024-10-01", None) == "20241001_"
    assert parse_bound("2024-10-05") == dt.datetime(2024, 10, 5)
    assert parse_bound("2024-10-28T03:00") == dt.datetime(2024, 10, 28, 3)
    for bad in ("", "yesterday"):
        with pytest.raises(ValueError):
            parse_bound(bad)
    with pytest.raises(ValueError):
        resolve_range("2024-11-25", "2024-11-24")


def test_ids_follow_the_order_within_and_across_blocks(spark):
    """A bulk load committed at one moment is numbered in many blocks without gaps."""
    moments = ["2024-10-01 10:00:00", "2024-10-01 10:00:00.5", "2024-10-01 11:00:00", "2024-10-03 00:00:00"]
    rows = [(seq * 7 % 41, moments[0 if seq % 3 else seq % 4]) for seq in range(41)]
    df = spark.createDataFrame(rows, "seq long, at string").selectExpr("seq", "cast(at as timestamp_ntz) as op_ts")
    found = {r["seq"]: r["new_id"] for r in assign_ids(df, 100, block_size=4).collect()}
    in_order = sorted(rows, key=lambda r: (moments.index(r[1]), r[0]))
    assert found == {seq: 101 + i for i, (seq, _) in enumerate(in_order)}


def test_rows_without_a_time_or_seq_take_up_a_number_but_are_left_out(spark):
    rows = [(5, "2024-10-01 10:00:00"), (4, None), (None, "2024-10-01 10:00:00"), (3, "2024-10-01 10:00:00"), (1, "2024-10-02 00:00:00")]
    df = spark.createDataFrame(rows, "seq long, at string").selectExpr("seq", "cast(at as timestamp_ntz) as op_ts")
    assert {r["seq"]: r["new_id"] for r in assign_ids(df, 100).collect()} == {3: 103, 5: 104, 1: 105}
    assert assign_ids(df.where("seq > 9"), 100).collect() == []


def test_new_ids_move_each_insert_twice(spark, tmp_path, capsys):
    """Once to drop redelivered copies and once to sort; only inserts move."""
    from tablesync.plans.changelog import assign_ids as assign_ids_of_log
    from tablesync.schema import TABLES

    spark.createDataFrame([], TABLES["txn_changes"]).write.parquet(f"{tmp_path}/txn_changes.parquet")
    assign_ids_of_log(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 1
    assert "EqualTo(op,I)" in plan
