"""Jobs over landed change files. All lines are made up for the tests; some are broken on purpose."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import tempfile

import pytest

from tablesync import streaming
from tablesync.schema import TABLES
from tablesync.session import apply_conf
from tablesync.sources.ndjson import LoadError
from tablesync.sources.staging import Staging

from conftest import assert_same_rows

SOFT, HARD, GONE = "20241001/transactions-20241001%02d.json", "20241001/transactions-hd-20241001%02d.json", "20241001/transactions-hd-arcv-2024100101.json"
BROKEN = ['{"id": 1', '{"id": 1}, "x"', '{"id": "x1"}', '{"id": 1.5}', "[]", '{"id": 5, "updated_at": "soon"}']


def moment(hour):
    return None if hour is None else dt.datetime(2024, 10, 1) + dt.timedelta(hours=hour)


def made_up_lines(name, seed):
    """``(file, line_no, body)`` and, for the valid ones, ``(file, line_no, id, customer, updated)``."""
    rng, lines, rows = random.Random(seed), [], []
    for n in range(300):
        file = name % rng.randint(0, 9)
        if n % 20 == 0:
            lines.append((file, n, rng.choice(BROKEN)))
            continue
        row = (rng.choice([None, *range(1, 40)]), rng.choice("ABCD"), rng.choice([None, *range(1, 20)]))
        lines.append((file, n, json.dumps({"id": row[0], "customer_id": row[1], "updated_at": row[2] and str(moment(row[2])), "extra": [1]})))
        rows.append((file, n, *row))
    return lines, rows


def merged(replica, rows):
    """The replica after merging the newest row of each id, row by row."""
    newest = {}
    for file, n, i, customer, updated in rows:
        key = i if i is not None else ("no id", customer, updated)
        newest[key] = max(newest.get(key, ((-1, "", 0),)), ((-1 if updated is None else updated, file, n), i, customer, updated))
    out = []
    for i, customer, updated in replica:
        new = newest.get(i)
        out.append(new[1:] if new and None not in (updated, new[3]) and new[3] > updated else (i, customer, updated))
    known = {i for i, _, _ in replica}
    return out + [new[1:] for key, new in newest.items() if key not in known]


def add(spark, root, name, rows):
    spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def short(df):
    return [(r["id"], r["customer_id"], r["updated_at"]) for r in df.collect()]


@pytest.mark.parametrize("hard", [False, True])
def test_file_streams_merge_each_line_once(spark, hard):
    apply_conf(spark)
    lines, rows = made_up_lines(HARD if hard else SOFT, 3)
    other, _ = made_up_lines(SOFT if hard else HARD, 4)
    replica = [(i, "old", 5 if i % 3 else None) for i in range(20, 60)] + [(20, "twice", 1), (None, "old", 3)]
    table, job = ("txn_replica_hd", streaming.stream_files_hard_delete) if hard else ("txn_replica", streaming.stream_files_soft_delete)
    width = 7 if hard else 8
    root, work = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="work-")
    add(spark, root, table, [(i, c, None, None, None, None, moment(u), None)[:width] for i, c, u in replica])
    add(spark, root, "change_files", [(GONE, 1, '{"customer_id": "A", "deleted_at": "2024-10-01 00:00:00"}'), (GONE, 2, '{"customer_id": 7}')])
    for part in (slice(0, 150), slice(150, 300)):
        for start in range(part.start, part.stop, 75):
            add(spark, root, "change_files", lines[start : start + 75] + other[start : start + 75])
        job(spark, root, work, files_per_batch=1)
    want = [(i, c, moment(u)) for i, c, u in merged(replica, rows) if not hard or c != "A"]
    assert_same_rows(short(job(spark, root, work)), want)
    broken = {(file, n) for file, n, body in lines if body in BROKEN} | ({(GONE, 2)} if hard else set())
    assert {(r.file, r.line_no) for r in streaming.files.rejected(streaming.files.staged_lines(spark, work)).collect()} == broken


def test_restaged_labels_are_replaced(spark):
    apply_conf(spark)
    staging = Staging(spark, tempfile.mkdtemp(prefix="staging-"))
    assert staging.rows().count() == 0
    load = lambda *rows: staging.load(spark.createDataFrame(list(rows), TABLES["change_files"]))
    load((SOFT % 1, 1, '{"id": 1}'), (SOFT % 2, 1, '{"id": 2}'), (SOFT % 2, 2, "x"), (HARD % 1, 1, '{"id": 3}'), (GONE, 1, "{}"))
    assert {(r.file, r.id) for r in staging.rows().collect()} == {(SOFT % 1, 1), (SOFT % 2, 2), (HARD % 1, 3)}
    load((SOFT % 1, 1, "no longer valid"))
    load((SOFT % 2, 5, '{"id": 5}'))
    assert {(r.file, r.id) for r in staging.rows().collect()} == {(SOFT % 2, 5), (HARD % 1, 3)}
    assert [tuple(r) for r in staging.rejected().collect()] == [(SOFT % 1, 1, "not_json")]


def test_deliveries_match_notices_with_lines_in_any_order(spark):
    apply_conf(spark)
    root, work = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="work-")
    at = lambda hour: dt.datetime(2024, 10, 1, hour, 0, 5)
    manual = "20241001_20241002/transactions-20241001_20241002.json"
    add(spark, root, "change_files", [(SOFT % 1, 1, "{}"), (SOFT % 1, 2, "broken"), (SOFT % 3, 1, "{}")])
    add(spark, root, "file_landings", [(SOFT % 2, at(10)), (manual, at(3))])
    first = {tuple(r) for r in streaming.stream_file_deliveries(spark, root, work).collect()}
    assert (SOFT % 1, 2, None, None, "unannounced") in first and (SOFT % 2, 0, at(10), 5_000_000, "empty") in first
    add(spark, root, "file_landings", [(SOFT % 1, at(8))])
    add(spark, root, "change_files", [(SOFT % 2, 1, "{}"), (SOFT % 1, 3, "{}"), (manual, 1, "{}")])
    for _ in range(2):
        assert {tuple(r) for r in streaming.stream_file_deliveries(spark, root, work).collect()} == {
            (SOFT % 1, 3, at(8), -3_595_000_000, "complete"), (SOFT % 2, 1, at(10), 5_000_000, "complete"),
            (SOFT % 3, 1, None, None, "unannounced"), (manual, 1, at(3), None, "complete"),
        }
