"""Two copies of a table, compared by checksums and row by row. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from tablesync.operators.copies import compare_copies
from tablesync.session import apply_conf


def test_only_ranges_that_differ_are_compared(spark):
    apply_conf(spark)
    rng = random.Random(8)
    ids = [base + rng.randrange(50_000) for base in (-9_000_000_000, 0, 7 << 50) for _ in range(800)]
    a = [(i, rng.choice(["X", "x", "X ", None]), rng.choice([None, "X"])) for i in ids] + [(None, "n", None)] * 3
    b = list(a)
    b[5] = (b[5][0], "changed", None)
    b[900] = (b[900][0], *(("X", None) if a[900][1:] != ("X", None) else (None, "X")))
    b += [a[1700], a[1700], (42, None, "new"), (None, "n", None)]
    del b[2000]
    want = {}
    for row, n in (Counter(a) - Counter(b)).items():
        want.setdefault(row[0], [0, 0])[0] += n
    for row, n in (Counter(b) - Counter(a)).items():
        want.setdefault(row[0], [0, 0])[1] += n
    frames = [spark.createDataFrame(rows, "id long, p string, q string") for rows in (a, b)]
    found = compare_copies(*frames)
    assert {r["id"]: [r["only_in_a"], r["only_in_b"]] for r in found.differences.collect()} == want
    assert found.rows == len(a) + len(b) and 0 < found.compared < found.rows / 5
    same = compare_copies(frames[0], frames[0].orderBy("q"))
    assert same.differences.count() == same.compared == 0


def test_swapped_values_differ(spark):
    frames = [spark.createDataFrame([(1, *pair)], "id long, p string, q string") for pair in ((None, "X"), ("X", None))]
    assert [tuple(r) for r in compare_copies(*frames).differences.collect()] == [(1, 1, 1)]
    empty = frames[0].where("id > 1")
    assert [tuple(r) for r in compare_copies(empty, frames[1]).differences.collect()] == [(1, 0, 1)]
    assert compare_copies(empty, empty).differences.count() == 0
