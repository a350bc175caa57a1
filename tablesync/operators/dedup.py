"""Keeping one row per key.

Reductions to the latest row are grouped aggregations (``max_by`` over an ordering
struct) rather than ranking windows, so Spark combines map-side before the
shuffle and a hot key never has to fit one task's sort buffer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a change log that one task sorts at most, unless a single id has more.
CHANGES_PER_TASK = 250_000


def dedupe_by_seq(changes: DataFrame, key: str = "seq") -> DataFrame:
    """Drop redelivered copies: rows sharing ``key`` are copies of one change."""
    return changes.dropDuplicates([key])


def _order_struct(order: list[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[Column | str],
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` lists the version column first and tie-breakers after it; NULL
    sorts lowest. Rows with a NULL key are never grouped together: they are
    passed through unchanged (``keep_null_keys``) or dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = df.columns
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    best = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), _order_struct(order)).alias("_row")
    )
    result = best.select("_row.*")
    if keep_null_keys:
        result = result.unionByName(df.where(~has_key))
    return result


def latest_tombstone(tombstones: DataFrame, key: str = "customer_id", version: str = "deleted_at") -> DataFrame:
    """The greatest non-NULL ``version`` per key (NULL when a key has none).

    Keys compare exactly; every distinct key, NULL included, gives one row.
    """
    return tombstones.groupBy(key).agg(F.max(version).alias(version))


def gather_by_id(changes: DataFrame) -> DataFrame:
    """``changes`` with those of an id in one partition, and more partitions the more changes there are.

    Adaptive execution merges small partitions but cannot split one that must hold whole ids, so
    with a fixed number of them each task would sort more as the log grows. Counting a stored
    log reads little more than its files' footers.
    """
    rows = changes.count()
    if rows <= CHANGES_PER_TASK:
        return changes.repartition("id")
    cores = changes.sparkSession.sparkContext.defaultParallelism
    return changes.repartition(max(cores, math.ceil(rows / CHANGES_PER_TASK)), "id")


def histories(changes: DataFrame) -> DataFrame:
    """Each change once, with all changes of an id in one partition.

    Copies share their ``id`` and ``seq``, and their time with these. Windows over an id need no
    further shuffle; those ordered by ``op_ts`` and ``seq`` need no further sort either.
    """
    in_order = Window.partitionBy("id").orderBy("op_ts", "seq")
    seq = F.struct("seq")  # so that the first change, which has none before it, differs from one without a seq
    marked = gather_by_id(changes).withColumn("_copy", F.lag(seq).over(in_order).eqNullSafe(seq))
    return marked.where(~F.col("_copy")).drop("_copy")
