"""Stretches of words that repeat with a fixed period, and texts without the repeats.

Every word of a run that holds at least ``repeats`` periods occurs that often in it. So a
word that occurs less often within its segment cannot belong to a run and splits the segment.
Splitting goes on until no segment changes; most texts have nothing left by then. The
segments that remain are compared with themselves at the lags where blocks recur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm import batches

MIN_LENGTH, MIN_REPEATS = 6, 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    repeats: int = MIN_REPEATS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0. A run is a longest stretch
    whose words equal those ``period`` words further on, for the smallest such period, and
    that holds ``min_length`` words and ``repeats`` periods at least. ``runs`` is ordered by
    start, then period. ``collapsed`` joins the words by one space, without those that a run
    repeats: of each run only the first period stays, unless another run drops it. A null text
    and one without words have no runs and an empty ``collapsed``. Rows are judged by
    themselves, so repeated rows and null ids give a row each; other columns are left out.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "text"):
            texts = [text.encode("utf-8").split() for text in batches.texts(batch, "text").to_pylist()]
            found, collapsed = _search(texts, min_length, repeats)
            arrays = [batch.column("id"), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that holds most periods; of equal ones the first. Null if there is none."""
    return F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest run, and checksums of all runs and the collapsed text."""
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _search(texts: list[list[bytes]], min_length: int, repeats: int) -> tuple[list[list[tuple]], list[str]]:
    """The runs and the collapsed text of each list of words."""
    numbers = defaultdict(count().__next__)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    runs, repeated = [[] for _ in texts], {}
    for first, last in _segments(words, lengths, min_length, repeats):
        text = int(np.searchsorted(starts, first, "right")) - 1
        offset = first - int(starts[text])
        for start, length, period in _scan(words[first:last], min_length, repeats):
            runs[text].append((start + offset, length, period))
            repeated.setdefault(text, np.zeros(lengths[text], bool))[start + offset + period : start + offset + length] = True
    for text, dropped in repeated.items():
        texts[text] = [texts[text][i] for i in np.flatnonzero(~dropped)]
    in_order = [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]
    return in_order, [b" ".join(text).decode("utf-8") for text in texts]


def _segments(words: np.ndarray, lengths: np.ndarray, min_length: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches in which every word occurs at least ``repeats`` times."""
    place = np.arange(len(words))
    segment = np.repeat(np.arange(len(lengths)), lengths)
    while len(place):
        _, which, times = np.unique(segment * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        often = times[which] >= repeats
        before = len(place)
        place, segment = place[often], segment[often]
        if not len(place):
            return
        new = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(segment) > 0)])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= min_length
        place, segment = place[long], segment[long]
        if len(place) == before:
            edges = np.flatnonzero(np.diff(segment, prepend=-1, append=segment[-1] + 1))
            yield from ((int(place[a]), int(place[b - 1]) + 1) for a, b in zip(edges, edges[1:]))
            return


def _scan(words: np.ndarray, min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of one segment."""
    found = {}
    for lag in _lags(words, repeats):
        same = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        starts, ends = np.flatnonzero(np.diff(same.astype(np.int8))).reshape(-1, 2).T
        for start, length in zip(starts.tolist(), (ends - starts + lag).tolist()):
            if length >= max(min_length, repeats * lag):
                found.setdefault((start, length), lag)  # a multiple of the period meets the same stretch later
    return [(start, length, lag) for (start, length), lag in found.items()]


def _lags(words: np.ndarray, repeats: int) -> list[int]:
    """Every lag that can be the period of a run, in increasing order.

    For periods from ``size`` up to twice that, blocks of ``2 * size`` words are compared: in
    a run each block recurs after exactly one period, and more than ``size`` blocks do so.
    Needs ``repeats`` of four or more.
    """
    lags, size = [], 1
    block = np.unique(words, return_inverse=True)[1]
    while repeats * size <= len(words):
        block = np.unique(block[:-size] * (int(block.max()) + 1) + block[size:], return_inverse=True)[1]
        order = np.argsort(block, kind="stable")
        lag = np.diff(order)[np.diff(block[order]) == 0]
        often = np.bincount(lag[(lag >= size) & (lag < 2 * size)]) > size
        lags += np.flatnonzero(often).tolist()
        size *= 2
    return lags
