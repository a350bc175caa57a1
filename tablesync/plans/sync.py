"""The hourly syncs and their manual range reruns, against a replica store.

A sync reads one window of changed rows, optionally stages them as NDJSON and
as a staging table, and merges them into a day-partitioned replica:

* soft delete: upsert all eight columns, carrying the ``deleted_at`` marker;
* hard delete: upsert seven columns, then delete in-scope rows of customers
  with tombstones in the same window, in the same commit.

Only days that actually change are rewritten. The scoped target is probed
with its key, version, customer and day columns to find the days holding rows
the window overwrites or deletes (a handful of dates reach the driver); those
days are read whole, merged and replaced, and inserted rows are appended to
their days. Days left without rows are dropped from the replica.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.windows import label_ymd, label_ymdh, parse_bound, range_label, storage_safe
from tablesync.operators.dedup import latest_per_key
from tablesync.operators.filters import filter_window, lookback_scope, project_schema
from tablesync.operators.merge import LOOKBACK, merge_delete, upsert_inserts, upsert_updates
from tablesync.schema import TOMBSTONE, TXN, TXN_HD
from tablesync.session import apply_conf, run_dir
from tablesync.sources import ndjson
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def _window_labels(start: dt.datetime, offset_hours: int = 7) -> tuple[str, str]:
    logical = start - dt.timedelta(hours=offset_hours)
    return logical.strftime("%Y%m%d"), logical.strftime("%Y%m%d%H")


def touched_days(
    store: ReplicaStore,
    batch: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    lookback: dt.timedelta | None,
    tombstones: DataFrame | None = None,
    key: str = "id",
    version: str = "updated_at",
    tomb_key: str = "customer_id",
) -> tuple[list, list]:
    """(scope days, days holding rows this window overwrites or deletes)."""
    if lookback is None:
        scope_days = store.days()
    else:
        scope_days = store.days_between(start - lookback, end)
    scoped = store.read(scope_days).select(key, version, tomb_key, "created_at").where(
        lookback_scope("created_at", start, end, lookback)
    )
    day = F.to_date("created_at").alias("_day")
    b = batch.select(F.col(key).alias("_bk"), F.col(version).alias("_bv"))
    hits = (
        scoped.join(b, F.col(key) == F.col("_bk"))
        .where(F.coalesce(F.col("_bv") > F.col(version), F.lit(False)))
        .select(day)
    )
    if tombstones is not None:
        tk = tombstones.select(F.col(tomb_key).alias("_tk")).where("_tk IS NOT NULL").distinct()
        hits = hits.unionByName(scoped.join(tk, F.col(tomb_key) == F.col("_tk")).select(day))
    days = [r["_day"] for r in hits.distinct().collect()]
    return scope_days, [None if d is None else d.isoformat() for d in days]


def apply_window(
    store: ReplicaStore,
    batch: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    lookback: dt.timedelta | None = LOOKBACK,
    tombstones: DataFrame | None = None,
    progress: dict | None = None,
) -> bool:
    """Merge one window's batch (latest row per id) and tombstones into ``store``.

    The upsert runs first and the delete sees its result; both land in one
    commit. Returns False when the window changes nothing.
    """
    cols = store.schema.fieldNames()
    batch = batch.select(*cols)
    window = (start, end)
    scope_days, days = touched_days(store, batch, start, end, lookback, tombstones)
    scoped = store.read(scope_days)
    inserted = upsert_inserts(scoped, batch, window=window, lookback=lookback, columns=cols)
    updated = upsert_updates(store.read(days), batch, window=window, lookback=lookback, columns=cols)
    result = updated.unionByName(inserted)
    if tombstones is not None:
        result = merge_delete(result, tombstones, window=window, lookback=lookback)
    if not days and inserted.isEmpty():
        if progress is not None:
            store.record_progress(progress)
        return False
    store.write(result, replace=days, progress=progress)
    return True


def replica_store(spark: SparkSession, root: str, table: str, schema, path: str | None = None) -> ReplicaStore:
    """A replica store that starts as ``{root}/{table}.parquet``, which is not copied.

    The store lies at ``path``, and goes on from what it holds if it exists; without a
    path it is new, in this run's work folder.
    """
    store = ReplicaStore(spark, path or run_dir(spark, "replica"), schema)
    store.create()
    if not store.manifest().progress.get("loaded"):
        store.adopt(f"{root.rstrip('/')}/{table}.parquet", progress={"loaded": True})
    return store


def _staged_window(
    spark: SparkSession,
    rows: DataFrame,
    work: str,
    feed: str,
    ymd: str,
    label: str,
    schema,
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Export rows as NDJSON, load them back strictly and stage them.

    Returns the staged rows and the (folder, view) pairs to drop after success.
    """
    attempt = ndjson.export_ndjson(project_schema(rows, schema), f"{work}/files", feed, ymd, label)
    loaded = ndjson.load_ndjson(spark, attempt, schema)
    table = storage_safe(feed.replace("-", "_"))
    folder, staged = ndjson.stage_batch(spark, loaded, f"{work}/staging", table, storage_safe(label))
    return staged, [(folder, f"{table}_{storage_safe(label)}"), (attempt, "")]


def _cleanup(spark: SparkSession, items: list[tuple[str, str]]) -> None:
    from tablesync.sources import fs

    for folder, view in items:
        if view:
            spark.catalog.dropTempView(view)
        fs.delete_tree(spark, folder)


def sync_soft_delete(
    spark: SparkSession,
    source: DataFrame,
    store: ReplicaStore,
    start: dt.datetime,
    end: dt.datetime,
    label: tuple[str, str],
    lookback: dt.timedelta | None = LOOKBACK,
    stage: bool = True,
) -> None:
    """Soft-delete sync of one window: extract, stage, upsert, clean up."""
    work = run_dir(spark, "sync")
    batch = project_schema(filter_window(source, "updated_at", start, end), TXN)
    cleanup: list[tuple[str, str]] = []
    if stage:
        batch, cleanup = _staged_window(spark, batch, work, ndjson.FEED_TRANSACTIONS, label[0], label[1], TXN)
    latest = latest_per_key(batch, "id", ["updated_at"])
    apply_window(store, latest, start, end, lookback)
    _cleanup(spark, cleanup)


def sync_hard_delete(
    spark: SparkSession,
    source: DataFrame,
    archive: DataFrame,
    store: ReplicaStore,
    start: dt.datetime,
    end: dt.datetime,
    label: tuple[str, str],
    lookback: dt.timedelta | None = LOOKBACK,
    stage: bool = True,
) -> None:
    """Hard-delete sync of one window: upsert without the marker, then delete."""
    work = run_dir(spark, "sync-hd")
    batch = project_schema(filter_window(source, "updated_at", start, end), TXN)
    tombs = project_schema(filter_window(archive, "deleted_at", start, end), TOMBSTONE)
    cleanup: list[tuple[str, str]] = []
    if stage:
        batch, c1 = _staged_window(spark, batch, work, ndjson.FEED_TRANSACTIONS_HD, label[0], label[1], TXN)
        tombs, c2 = _staged_window(spark, tombs, work, ndjson.FEED_ARCHIVE, label[0], label[1], TOMBSTONE)
        cleanup = c1 + c2
    latest = latest_per_key(batch.drop("deleted_at"), "id", ["updated_at"])
    apply_window(store, latest, start, end, lookback, tombstones=tombs)
    _cleanup(spark, cleanup)


# -- jobs over the input tables ------------------------------------------------------
DEFAULT_HOUR = dt.datetime(2024, 11, 20, 10)
DEFAULT_RANGE = ("2024-11-18", "2024-11-21")


def sync_soft_delete_hour(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_HOUR) -> DataFrame:
    """Scheduled soft-delete sync of the hour starting at ``start``; returns the replica."""
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN)
    source = read_table(spark, root, "txn_snapshot")
    sync_soft_delete(spark, source, store, start, start + HOUR, _window_labels(start))
    return store.read()


def sync_hard_delete_hour(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_HOUR) -> DataFrame:
    """Scheduled hard-delete sync of the hour starting at ``start``; returns the replica."""
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD)
    source = read_table(spark, root, "txn_snapshot")
    archive = read_table(spark, root, "txn_archive")
    sync_hard_delete(spark, source, archive, store, start, start + HOUR, _window_labels(start))
    return store.read()


def resolve_range(start_text: str, end_text: str) -> tuple[dt.datetime, dt.datetime, str]:
    """Parse a manual range; reject empty, unparseable or reversed bounds."""
    start, end = parse_bound(start_text), parse_bound(end_text)
    if start > end:
        raise ValueError(f"window start {start_text!r} is after its end {end_text!r}")
    return start, end, range_label(start_text, end_text)


def sync_soft_delete_range(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]
) -> DataFrame:
    """Manual soft-delete rerun over a typed date range; returns the replica."""
    apply_conf(spark)
    s, e, label = resolve_range(start, end)
    store = replica_store(spark, root, "txn_replica", TXN)
    sync_soft_delete(spark, read_table(spark, root, "txn_snapshot"), store, s, e, (label, label))
    return store.read()


def sync_hard_delete_range(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]
) -> DataFrame:
    """Manual hard-delete rerun over a typed date range; returns the replica."""
    apply_conf(spark)
    s, e, label = resolve_range(start, end)
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD)
    source = read_table(spark, root, "txn_snapshot")
    archive = read_table(spark, root, "txn_archive")
    sync_hard_delete(spark, source, archive, store, s, e, (label, label))
    return store.read()
