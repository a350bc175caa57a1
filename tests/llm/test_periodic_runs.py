"""Periodic runs against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random

from tablesync.llm import periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1) if end > start else start + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeated(words: list[str], runs) -> str:
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "x a b a b a b a b y", "é " * 40, "a b a b " * 6]
    for _ in range(300):
        text = []
        while len(text) < rng.choice([5, 60, 300]):
            block = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 12))]
            text += block * rng.choice([1, 1, 2, 4, 5]) + block[: rng.randint(0, len(block))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    long = [str(i) for i in range(3000)] * 5
    return texts + [" ".join(long[:14000]), " ".join(["start", *long, "end"])]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, text, "kept out") for i, text in enumerate(texts)] + [(None, "a a a a a a", ""), (0, texts[6], "")]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row, (number, text, _) in zip(sorted(found, key=lambda r: (r.id is None, r.id or 0, r.collapsed)), sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))):
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_force(words) if len(words) < 10_000 else None
        got = [tuple(r) for r in row.runs]
        assert row.id == number
        if want is None:
            want = [(0, 14000, 3000)] if words[0] == "0" else [(1, 15000, 3000)]
        assert got == want, text[:200]
        assert row.collapsed == repeated(words, want)


def test_digests_name_the_strongest_run(spark):
    rows = [(1, "x " + "a b " * 4 + "c " * 6 + "d " * 6), (2, None), (3, "one two three")]
    found = {r.doc_id: r for r in periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (3, 9, 6, 1, 6000)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (0, None, None)
    assert found[2].runs_sha256 == found[3].runs_sha256 == found[2].collapsed_sha256


def test_no_documents(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
