"""The three merges that keep a replica in step: upsert, unmarked upsert, delete.

Each is an equi-join plus a range predicate on the target (the merge scope).
They reproduce the warehouse ``MERGE`` statements exactly, including their
less obvious effects:

* Only target rows whose scope column lies in ``[start - lookback, end]`` can
  match. A batch row whose key exists only outside that range is inserted as
  another row with the same key; target keys are never assumed unique.
* A matched row is overwritten with every batch value (NULLs included) only
  when the batch version is strictly newer; NULL on either side keeps it.
* NULL keys never match, so NULL-key batch rows are always inserted.
* Deletes match by the tombstone key (the customer), not by the row key.

Inserts are found without shuffling the target: the scoped target keys are
semi-joined to the batch first (the batch is the build side, broadcast by
adaptive execution when it is small), then the batch is anti-joined to that
small key set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.filters import Bound, lookback_scope
from tablesync.schema import TXN_COLUMNS

LOOKBACK = dt.timedelta(days=7)


def _scope(scope_col: str, window: tuple[Bound, Bound] | None, lookback: dt.timedelta | None) -> Column:
    if window is None or lookback is None:
        return F.lit(True)
    return lookback_scope(scope_col, window[0], window[1], lookback)


def upsert_updates(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    window: tuple[Bound, Bound] | None = None,
    lookback: dt.timedelta | None = LOOKBACK,
    scope_col: str = "created_at",
    columns: list[str] | None = None,
) -> DataFrame:
    """Every target row after the update branch of the merge (no inserts)."""
    cols = list(columns or TXN_COLUMNS)
    in_scope = _scope(scope_col, window, lookback)
    t = target.select(*cols).withColumn("_in_scope", F.col(key).isNotNull() & in_scope)
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    joined = t.join(b, (F.col(key) == F.col(f"_b_{key}")) & F.col("_in_scope"), "left")
    newer = F.coalesce(F.col(f"_b_{version}") > F.col(version), F.lit(False))
    return joined.select(*[F.when(newer, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def upsert_inserts(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    window: tuple[Bound, Bound] | None = None,
    lookback: dt.timedelta | None = LOOKBACK,
    scope_col: str = "created_at",
    columns: list[str] | None = None,
) -> DataFrame:
    """Batch rows the merge inserts: those whose key no in-scope target row has."""
    cols = list(columns or TXN_COLUMNS)
    in_scope = _scope(scope_col, window, lookback)
    scoped_keys = target.where(F.col(key).isNotNull() & in_scope).select(key)
    matched = scoped_keys.join(batch.select(key), key, "left_semi").distinct()
    return batch.select(*cols).join(matched, key, "left_anti")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    window: tuple[Bound, Bound] | None = None,
    lookback: dt.timedelta | None = LOOKBACK,
    scope_col: str = "created_at",
    columns: list[str] | None = None,
) -> DataFrame:
    """Upsert a batch (at most one row per key) into ``target``.

    ``window=(start, end)`` with ``lookback`` limits matches to target rows with
    ``start - lookback <= scope_col <= end``; ``window=None`` or
    ``lookback=None`` matches on the key alone.
    """
    kw = dict(key=key, window=window, lookback=lookback, scope_col=scope_col, columns=columns)
    updated = upsert_updates(target, batch, version=version, **kw)
    return updated.unionByName(upsert_inserts(target, batch, **kw))


def merge_upsert_unmarked(
    target: DataFrame,
    batch: DataFrame,
    marker: str = "deleted_at",
    **kwargs,
) -> DataFrame:
    """``merge_upsert`` for a replica without the soft-delete marker column."""
    cols = [c for c in (kwargs.pop("columns", None) or TXN_COLUMNS) if c != marker]
    return merge_upsert(target, batch.drop(marker), columns=cols, **kwargs)


def merge_delete(
    target: DataFrame,
    tombstones: DataFrame,
    key: str = "customer_id",
    window: tuple[Bound, Bound] | None = None,
    lookback: dt.timedelta | None = LOOKBACK,
    scope_col: str = "created_at",
) -> DataFrame:
    """Remove every in-scope target row whose ``key`` has a tombstone.

    Tombstone times play no part; duplicates among tombstones do not matter.
    Rows out of scope, and rows with a NULL key, stay.
    """
    in_scope = _scope(scope_col, window, lookback)
    keys = tombstones.select(F.col(key).alias("_tomb_key")).where("_tomb_key IS NOT NULL").distinct()
    return target.join(keys, (F.col(key) == F.col("_tomb_key")) & in_scope, "left_anti")


def merge_outcome(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    window: tuple[Bound, Bound] | None = None,
    lookback: dt.timedelta | None = LOOKBACK,
    scope_col: str = "created_at",
) -> DataFrame:
    """Count what ``merge_upsert`` would do, in one row.

    ``updated_rows`` and ``kept_rows`` count in-scope target rows that match a
    batch key and are or are not overwritten; ``inserted_new`` counts batch rows
    whose key is in no target row and ``inserted_duplicates`` those whose key
    exists only out of scope.
    """
    in_scope = _scope(scope_col, window, lookback)
    b = batch.select(F.col(key).alias("_bk"), F.col(version).alias("_bv"))
    t = target.select(key, version, F.col(key).isNotNull() & in_scope).toDF("_tk", "_tv", "_in")
    # Per batch key: in-scope matches (updated or kept) and whether any target row has it.
    per_row = t.join(b, F.col("_tk") == F.col("_bk"), "inner").select(
        "_bk",
        F.col("_in").alias("_in"),
        (F.col("_in") & F.coalesce(F.col("_bv") > F.col("_tv"), F.lit(False))).alias("_upd"),
    )
    per_key = per_row.groupBy("_bk").agg(
        F.sum(F.col("_upd").cast("long")).alias("upd"),
        F.sum((F.col("_in") & ~F.col("_upd")).cast("long")).alias("kept"),
        F.max(F.col("_in").cast("int")).alias("any_in"),
    )
    per_batch = b.join(per_key, "_bk", "left")
    return per_batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.coalesce(F.sum("upd"), F.lit(0)).cast("long").alias("updated_rows"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("kept_rows"),
        F.count_if(F.col("any_in").isNull()).alias("inserted_new"),
        F.count_if(F.col("any_in") == 0).alias("inserted_duplicates"),
    )
