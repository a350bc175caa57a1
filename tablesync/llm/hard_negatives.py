"""Hard negatives: the best-scoring vectors of other labels just below each positive.

A positive's window reaches from a share of its score up to the score itself, so the windows
of one anchor overlap. The upper limits cut the scores into disjoint slots instead. Every task
keeps the best few candidates of each slot, and a window's answer is found in the merge of its
own slot with all lower ones. No candidate is sent once for every window that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.store import saved
from tablesync.llm.vectors import finite

POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80  # a negative scores at least this share of its positive
STEPS = 256  # vectors are compared in steps of 1/256, so scores are whole numbers
BLOCK_ROWS = 16_384  # vectors, and anchors, that meet in one task
_AT_ONCE = 64  # anchors scored together


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    steps: int = STEPS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id, vector, label``; anchors are the rows that ``is_anchor`` selects.
    A score is the inner product with the anchor, of components rounded down to ``steps`` a
    unit. An anchor's positives are its best rows of the same label; a positive's negatives are
    the best rows of other labels that score no more than it and at least ``least_percent`` of
    that. Ties go to the smaller id. Positives without such rows, as all with a negative score,
    give no row.

    Rows with a null id, label or vector, or with a component that is null or not finite, take
    no part. Shorter vectors are read as ending in zeros. Of rows that share an id, the one
    with the least label and vector counts. Scores must fit 64 bits.
    """
    steps_of = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * steps))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    one = whole.select("vec_id", F.struct("label", steps_of.alias("vector"), is_anchor.alias("asks")).alias("row"))
    table = saved(one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    total, asking = table.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asking // BLOCK_ROWS))

    kind = "anchor_id bigint, slot int, vec_id bigint, score bigint"
    same = _in_blocks(table, parts, blocks, _positives(positives), kind)
    best = saved(_best(same, ["anchor_id"], positives).drop("slot"), "positives")
    limits = best.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_set("score"))).alias("limits"))
    asked = table.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    other = _in_blocks(asked, parts, blocks, _negatives(negatives, least_percent), kind)
    slots = _best(other, ["anchor_id", "slot"], negatives)

    # An anchor has at most as many slots as positives, and each slot few rows.
    found = slots.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot"))).alias("found")
    )
    windows = best.join(limits, "anchor_id").join(found, "anchor_id")
    own_slot = F.array_position("limits", F.col("score"))
    merged = F.slice(F.filter("found", lambda f: f["slot"] >= own_slot), 1, negatives)
    kept = F.filter(merged, lambda f: -f["below"] * 100 >= F.col("score") * least_percent)
    return windows.select("anchor_id", F.col("vec_id").alias("positive_id"), "score", F.posexplode(kept).alias("place", "hit")).select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.vec_id").alias("negative_id"),
        F.col("score").alias("positive_score"),
        (-F.col("hit.below")).alias("negative_score"),
    )


def _best(hits: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best hits of each group; each task drops the others before they are shuffled."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id"))
    return hits.withColumn("place", place).where(F.col("place") <= k).drop("place")


def _in_blocks(table: DataFrame, parts: int, blocks: int, pick: Callable, kind: str) -> DataFrame:
    """Let every block of anchors meet every part of the table; ``pick`` chooses among the scores."""
    columns = [c for c in table.columns if c != "asks"]
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id", F.lit("anchor")), F.lit(blocks))
    rows = table.select(*columns, F.lit(False).alias("asks"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    anchors = table.where("asks").select(*columns, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"))

    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, labels, rows = group["vec_id"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"])
        order = np.argsort(ids[~asks])
        ids_in, labels_in, rows_in = (column[~asks][order] for column in (ids, labels, rows))
        limits = group["limits"].filter(pa.array(asks)).to_pylist() if "limits" in group.column_names else None
        out = []
        for at, scores in _scores(rows[asks], rows_in):
            anchor, label = ids[asks][at], labels[asks][at]
            slot, hits = pick(scores, ids_in != anchor, labels_in == label, limits and limits[at])
            out.append((np.full(len(hits), anchor), slot, ids_in[hits], scores[hits]))
        empty = (np.zeros(0, np.int64),) * 4
        found = [np.concatenate(column) for column in zip(empty, *out)]
        return pa.table({"anchor_id": found[0], "slot": found[1].astype(np.int32), "vec_id": found[2], "score": found[3]})

    return rows.union(anchors).groupBy("part", "block").applyInArrow(run, kind)


def _positives(k: int) -> Callable:
    def pick(scores: np.ndarray, others: np.ndarray, alike: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        hits = _first(np.flatnonzero(others & alike), scores, k)
        return np.zeros(len(hits), np.int64), hits

    return pick


def _negatives(k: int, least_percent: int) -> Callable:
    def pick(scores: np.ndarray, others: np.ndarray, alike: np.ndarray, limits: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
        # Only windows of positives that score zero or more can hold a row; slots count from 1.
        limits = [limit for limit in limits or [] if limit >= 0]
        slots, hits = [], []
        for slot, upper in enumerate(limits, 1):
            above = limits[slot] if slot < len(limits) else -(-upper * least_percent // 100) - 1
            inside = np.flatnonzero(others & ~alike & (scores <= upper) & (scores > above))
            hits.append(_first(inside, scores, k))
            slots.append(np.full(len(hits[-1]), slot))
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *slots]), np.concatenate([none, *hits])

    return pick


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of ``rows``, which are in order of their ids."""
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[-k]
        rows = rows[scores[rows] >= least]
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The scores of every row for each anchor. Products of doubles are exact below 2**53."""
    size = max(anchors.shape[1], 1)
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * size
    kind = np.float64 if largest < 2**53 else np.int64
    across = rows.astype(kind).T
    for start in range(0, len(anchors), _AT_ONCE):
        scores = (anchors[start : start + _AT_ONCE].astype(kind) @ across).astype(np.int64)
        yield from enumerate(scores, start)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix, short lists filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows
