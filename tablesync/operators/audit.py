"""Audit columns, tombstones and ids, derived from a change log.

The source database sets these with column defaults and row triggers: an
insert stamps ``created_at`` and ``updated_at``, every update resets
``updated_at``, an update that makes the status ``DONE`` sets ``deleted_at``
(which then stays), a delete replaces the customer's tombstone, and new rows
take serial ids. Here the same effects are computed over a whole change log
(``seq, op, op_ts, id, ...`` with one full row image per change) as windows
and aggregations, in parallel over ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.dedup import dedupe_by_seq, histories

INSERT, UPDATE, DELETE = "I", "U", "D"
DONE = "DONE"


def _history_window():
    return (
        Window.partitionBy("id")
        .orderBy("op_ts", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _created(op_ts="op_ts"):
    return F.when(F.col("op") == INSERT, F.col(op_ts))


def _marked(op_ts="op_ts"):
    return F.when((F.col("op") == UPDATE) & (F.col("last_status") == DONE), F.col(op_ts))


def stamp_all(changes: DataFrame) -> DataFrame:
    """Every non-delete change with the audit columns the row had after it.

    ``created_at`` is the time of the id's earliest insert ordered at or
    before the change, ``updated_at`` the change time, and ``deleted_at`` the
    time of the latest update to exactly ``DONE`` at or before it. Changes are
    ordered by ``op_ts`` then ``seq`` within an id; copies of a ``seq`` count once.
    """
    w = _history_window()
    stamped = histories(changes).select(
        "*",
        F.min(_created()).over(w).alias("created_at"),
        F.col("op_ts").alias("updated_at"),
        F.max(_marked()).over(w).alias("deleted_at"),
    )
    return stamped.where(F.col("op") != DELETE)


def stamp_created(changes: DataFrame) -> DataFrame:
    """``seq, id, created_at`` for every non-delete change (insert default)."""
    return stamp_all(changes).select("seq", "id", "created_at")


def stamp_updated(changes: DataFrame) -> DataFrame:
    """``seq, id, updated_at`` for every non-delete change (update trigger)."""
    return (
        dedupe_by_seq(changes)
        .where(F.col("op") != DELETE)
        .select("seq", "id", F.col("op_ts").alias("updated_at"))
    )


def stamp_soft_delete(changes: DataFrame) -> DataFrame:
    """``seq, id, deleted_at`` for every non-delete change (status trigger)."""
    return stamp_all(changes).select("seq", "id", "deleted_at")


def change_versions(changes: DataFrame, with_seq: bool = True) -> DataFrame:
    """Row versions of the operational table, one per non-delete change."""
    cols = ["id", "customer_id", "last_status", "pos_origin", "pos_destination", "created_at", "updated_at", "deleted_at"]
    return stamp_all(changes).select(*(["seq"] if with_seq else []), *cols)


def rebuild_state(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Replay a change log into the table's current state (or its state at ``as_of``).

    One row per id whose latest change is not a delete, with the values of the
    latest change and the audit columns the triggers would have set. A grouped
    aggregation: partial aggregates combine map-side, so long histories and
    redelivered copies shrink before the shuffle.
    """
    log = changes
    if as_of is not None:
        log = log.where(F.col("op_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = log.groupBy("id").agg(
        F.max_by(
            F.struct("op", "customer_id", "last_status", "pos_origin", "pos_destination", "op_ts"),
            F.struct("op_ts", "seq"),
        ).alias("_last"),
        F.min(_created()).alias("created_at"),
        F.max(_marked()).alias("deleted_at"),
    )
    return latest.where(F.col("_last.op") != DELETE).select(
        "id",
        "_last.customer_id",
        "_last.last_status",
        "_last.pos_origin",
        "_last.pos_destination",
        "created_at",
        F.col("_last.op_ts").alias("updated_at"),
        "deleted_at",
    )


def version_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of every row version, for point-in-time questions.

    ``valid_to`` is the time of the id's next change (a delete included) and
    ``closed_by_delete`` says whether that change was a delete.
    """
    w = Window.partitionBy("id").orderBy("op_ts", "seq")
    nxt = histories(changes).select(
        "*",
        F.lead("op_ts").over(w).alias("valid_to"),
        F.lead("op").over(w).alias("_next_op"),
    )
    return nxt.where(F.col("op") != DELETE).select(
        "id",
        "seq",
        "customer_id",
        "last_status",
        "pos_origin",
        "pos_destination",
        F.col("op_ts").alias("valid_from"),
        "valid_to",
        F.coalesce(F.col("_next_op") == DELETE, F.lit(False)).alias("closed_by_delete"),
    )


def deletion_tombstones(changes: DataFrame) -> DataFrame:
    """``customer_id, deleted_at`` of every delete change (copies counted once)."""
    return (
        dedupe_by_seq(changes)
        .where(F.col("op") == DELETE)
        .select("customer_id", F.col("op_ts").alias("deleted_at"))
    )


def archive_deletes(archive: DataFrame, changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """Apply the delete trigger to a tombstone archive.

    Each customer with deletes gets one tombstone at its last deletion; its
    earlier archive rows go. Other archive rows stay as they are, repeats
    included.
    """
    latest = deletion_tombstones(changes).groupBy(key).agg(F.max("deleted_at").alias("deleted_at"))
    kept = archive.join(latest.select(key), key, "left_anti")
    return kept.select(key, "deleted_at").unionByName(latest)


def assign_ids(rows: DataFrame, last_id: int, time: str = "op_ts", seq: str = "seq", block_size: int | None = None) -> DataFrame:
    """Give rows increasing, gap-free ids above ``last_id``, ordered by ``time`` and then ``seq``.

    Rows are sorted in ranges of ``time`` and ``seq``, so a bulk load committed at a single time is
    split too. The pandas API's distributed sequence then numbers them through without moving any:
    it counts the rows of each range first. A row without a time or a ``seq`` takes up a number but
    is left out. ``block_size`` has no effect any more, since Spark sizes the ranges.
    """
    from pyspark.pandas import option_context  # loads pandas, which nothing else here needs

    with option_context("compute.default_index_type", "distributed-sequence"):
        numbered = rows.orderBy(time, seq).pandas_api().to_spark(index_col="_place")
    complete = numbered.where(F.col(time).isNotNull() & F.col(seq).isNotNull())
    return complete.select(*rows.columns, (F.lit(last_id + 1) + F.col("_place")).cast("long").alias("new_id"))
