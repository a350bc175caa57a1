"""Backfills: apply every hourly window of a span to a replica, in order.

Windows are applied strictly in increasing order by one writer. They are
grouped into commits of ``windows_per_commit`` consecutive windows: each
group is one Spark job (see ``operators.fold``) over the replica days its
scopes can reach, and its result is published together with a progress
record in one atomic manifest commit. A restarted backfill reads the record
and continues with the first window not yet applied, so no window is applied
twice or skipped and no partial write is ever visible. Windows with neither
batch rows nor tombstones are skipped.

The change-log variants turn the log into row versions with the audit columns
the source's triggers set, so every historical version passes through its
window; the snapshot variants read the operational table as it is now, so a
row enters only the window(s) of its current ``updated_at``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.windows import window_starts
from tablesync.operators.audit import change_versions, deletion_tombstones
from tablesync.operators.dedup import latest_per_key
from tablesync.operators.filters import filter_window
from tablesync.operators.fold import apply_in_order
from tablesync.operators.merge import LOOKBACK
from tablesync.plans.runs import missing_windows
from tablesync.plans.sync import apply_window, replica_store
from tablesync.schema import TXN, TXN_HD
from tablesync.session import apply_conf, checkpoint_dir
from tablesync.sources import fs
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
SPAN = (dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 30, 23))
HARD_DELETE_START = dt.datetime(2024, 10, 31)
DEFAULT_CHANGE_LOG_WINDOW = (dt.datetime(2024, 11, 19), dt.datetime(2024, 11, 22))
# Windows per commit. Soft-delete groups carry only batch rows, so a whole
# span fits one job; hard-delete groups look up each customer's tombstone windows,
# so they are kept to two weeks to bound those lists.
WINDOWS_PER_COMMIT = 24 * 7
SOFT_WINDOWS_PER_COMMIT = 24 * 62
HARD_WINDOWS_PER_COMMIT = 24 * 14


def window_entries(rows: DataFrame, cursor: str, first: dt.datetime, last: dt.datetime, order: list) -> DataFrame:
    """The latest row per (id, window) for every hourly window in ``[first, last]``.

    Each row is tagged with the start of each window holding its ``cursor`` (two when it lies
    exactly on the hour), unless the id's next row lies in that window too. ``order`` starts with
    ``cursor``. One sort by id serves the whole step, also for rows that come sorted that way.
    """
    following = F.lead(cursor).over(Window.partitionBy("id").orderBy(*order))
    tagged = rows.withColumn("_next", following).withColumn("window_start", F.explode(window_starts(cursor)))
    latest = F.col("id").isNull() | F.col("_next").isNull() | (F.col("_next") > F.col("window_start") + F.lit(HOUR))
    within = F.col("window_start").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    return tagged.where(within & latest).drop("_next")


def tombstone_windows(tombstones: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Distinct (customer_id, window_start) of tombstones for windows in ``[first, last]``."""
    tagged = tombstones.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.explode(window_starts("deleted_at")).alias("window_start")
    )
    lo, hi = F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")
    return tagged.where(F.col("window_start").between(lo, hi)).distinct()


def _materialise(df: DataFrame, path: str, start: dt.datetime, hours: int) -> DataFrame:
    """Write ``df`` partitioned by the span of ``hours`` from ``start`` on that holds ``window_start``, and read it back."""
    since = F.timestamp_diff("HOUR", F.lit(start).cast("timestamp_ntz"), F.col("window_start"))
    df.withColumn("span", F.floor(since / hours).cast("int")).write.mode("errorifexists").partitionBy("span").parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField("span", T.IntegerType())])
    return df.sparkSession.read.schema(schema).parquet(path)  # there may be no rows, and so no files


def _chunks(windows: list[dt.datetime], size: int) -> list[list[dt.datetime]]:
    """Group non-empty windows into runs covering at most ``size`` hours each."""
    groups: list[list[dt.datetime]] = []
    for w in windows:
        if groups and w - groups[-1][0] < size * HOUR:
            groups[-1].append(w)
        else:
            groups.append([w])
    return groups


def catch_up(
    store: ReplicaStore,
    entries: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    tombstones: DataFrame | None = None,
    lookback: dt.timedelta = LOOKBACK,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
    stop_after: int | None = None,
) -> int:
    """Apply every non-empty window from ``first`` to ``last`` to ``store``, in order.

    ``entries`` is the latest batch row per (id, window_start) and
    ``tombstones`` the (customer_id, window_start) pairs. Resumes after the
    last window recorded in the store. ``stop_after`` stops after that many
    commits (an interruption, for restart drills). Returns the commits made.
    """
    columns = store.schema.fieldNames()
    spark = store.spark
    done_text = store.manifest().progress.get("applied_through")
    start = first if done_text is None else max(first, dt.datetime.fromisoformat(done_text) + HOUR)
    if start > last:
        return 0
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")
    # Materialise the batch rows and tombstones once, laid out by spans as long as a
    # commit's, so each group reads one or two of them instead of recomputing its rows.
    work = f"{store.root}/_work/{uuid.uuid4().hex[:12]}"
    entries = _materialise(entries.where(F.col("window_start").between(lo, hi)), f"{work}/entries", start, windows_per_commit)
    if tombstones is not None:
        tombstones = _materialise(tombstones.where(F.col("window_start").between(lo, hi)), f"{work}/tombstones", start, windows_per_commit)
    # The distinct non-empty window starts: at most one value per hour of the span.
    busy = entries.select("window_start")
    if tombstones is not None:
        busy = busy.unionByName(tombstones.select("window_start"))
    windows = sorted(r["window_start"] for r in busy.distinct().collect())
    commits = 0
    for group in _chunks(windows, windows_per_commit):
        g0, g1 = group[0], group[-1]
        glo, ghi = F.lit(g0).cast("timestamp_ntz"), F.lit(g1).cast("timestamp_ntz")
        spans = [(g - start) // (windows_per_commit * HOUR) for g in (g0, g1)]
        in_group = F.col("span").between(*spans) & F.col("window_start").between(glo, ghi)
        merge_in_order(
            store,
            hourly_scope(entries.where(in_group), lookback),
            (g0 - lookback, g1 + HOUR),
            deletes=None if tombstones is None else hourly_scope(tombstones.where(in_group), lookback),
            progress={"applied_through": g1.isoformat()},
        )
        commits += 1
        if stop_after is not None and commits >= stop_after:
            return commits
    store.record_progress({"applied_through": last.isoformat()})
    return commits


def hourly_scope(rows: DataFrame, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Add the position and the merge scope of each row's hourly window."""
    start = F.col("window_start")
    return rows.withColumns({"at": start, "scope_from": start - F.lit(lookback), "scope_to": start + F.lit(HOUR)})


def merge_in_order(
    store: ReplicaStore,
    batches: DataFrame,
    reach: tuple[dt.datetime, dt.datetime],
    deletes: DataFrame | None = None,
    progress: dict | None = None,
) -> None:
    """Apply merges and deletes to ``store`` in the order of their positions, in one commit.

    Both are as ``operators.fold`` takes them. ``reach`` spans all their scopes. Only days that
    hold rows of their ids or customers are written again.
    """
    columns = store.schema.fieldNames()
    reached = store.read(store.days_between(*reach)).join(batches.select("id").distinct().withColumn("_by_id", F.lit(True)), "id", "left")
    touched = F.col("_by_id").isNotNull()
    if deletes is not None:
        customers = deletes.select("customer_id").distinct().withColumn("_by_customer", F.lit(True))
        reached = reached.join(customers, "customer_id", "left")
        touched = touched | F.col("_by_customer").isNotNull()
    touched_rows = reached.where(touched).select(*columns)
    day = F.to_date("created_at")
    days = [r["day"] for r in touched_rows.select(day.alias("day")).distinct().collect()]
    others = reached.where(~touched & day.isin(days)).select(*columns)
    merged = apply_in_order(touched_rows, batches, columns, deletes)
    store.write(others.unionByName(merged), replace=[d.isoformat() for d in days], progress=progress)


# -- jobs over the input tables ------------------------------------------------------
def snapshot_entries(source: DataFrame, first: dt.datetime, last: dt.datetime, columns) -> DataFrame:
    """Batch rows per window from the operational table as it is now."""
    return window_entries(source.select(*columns), "updated_at", first, last, ["updated_at"])


def change_log_entries(changes: DataFrame, first: dt.datetime, last: dt.datetime, columns) -> DataFrame:
    """Batch rows per window from the change log: the latest version per id and window."""
    versions = change_versions(changes).select("seq", *columns)
    return window_entries(versions, "updated_at", first, last, ["updated_at", "seq"]).drop("seq")


def catch_up_soft_delete(
    spark: SparkSession, root: str, windows_per_commit: int = SOFT_WINDOWS_PER_COMMIT
) -> DataFrame:
    """Backfill every hourly window of the span into the soft-delete replica."""
    apply_conf(spark)
    first, last = SPAN
    store = replica_store(spark, root, "txn_replica", TXN)
    entries = snapshot_entries(read_table(spark, root, "txn_snapshot"), first, last, TXN.fieldNames())
    catch_up(store, entries, first, last, windows_per_commit=windows_per_commit)
    return store.read()


def catch_up_hard_delete(
    spark: SparkSession, root: str, windows_per_commit: int = HARD_WINDOWS_PER_COMMIT
) -> DataFrame:
    """Backfill every hourly window since the hard-delete sync started into its replica."""
    apply_conf(spark)
    first, last = HARD_DELETE_START, SPAN[1]
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD)
    entries = snapshot_entries(read_table(spark, root, "txn_snapshot"), first, last, TXN_HD.fieldNames())
    tombs = tombstone_windows(read_table(spark, root, "txn_archive"), first, last)
    catch_up(store, entries, first, last, tombstones=tombs, windows_per_commit=windows_per_commit)
    return store.read()


def catch_up_change_log_soft(
    spark: SparkSession, root: str, windows_per_commit: int = SOFT_WINDOWS_PER_COMMIT, store_path: str | None = None
) -> DataFrame:
    """Backfill the soft-delete replica from the change log, hour by hour.

    With a ``store_path``, a restart goes on with the first window that the store has not recorded.
    """
    apply_conf(spark)
    first, last = SPAN
    store = replica_store(spark, root, "txn_replica", TXN, store_path)
    entries = change_log_entries(read_table(spark, root, "txn_changes"), first, last, TXN.fieldNames())
    catch_up(store, entries, first, last, windows_per_commit=windows_per_commit)
    return store.read()


def catch_up_change_log_hard(
    spark: SparkSession, root: str, windows_per_commit: int = HARD_WINDOWS_PER_COMMIT, store_path: str | None = None
) -> DataFrame:
    """Backfill the hard-delete replica from the change log: upserts, then deletes, per window.

    With a ``store_path``, a restart goes on with the first window that the store has not recorded.
    """
    apply_conf(spark)
    first, last = SPAN
    changes = read_table(spark, root, "txn_changes")
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD, store_path)
    entries = change_log_entries(changes, first, last, TXN_HD.fieldNames())
    tombs = tombstone_windows(deletion_tombstones(changes), first, last)
    catch_up(store, entries, first, last, tombstones=tombs, windows_per_commit=windows_per_commit)
    return store.read()


def resumable_path(spark: SparkSession, name: str, root: str) -> str:
    """The replica's place for a restartable job: one per job and state of the input files."""
    files = [fs.describe(spark, f"{root.rstrip('/')}/{table}.parquet") for table in ("txn_snapshot", "txn_replica")]
    digest = hashlib.sha1(repr((root, files)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/tablesync/{name}-{digest}"


def resume_catch_up_soft_delete(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
    stop_after: int | None = None,
) -> DataFrame:
    """A soft-delete backfill that can be stopped and restarted at any point.

    The replica lives at ``store_path`` (or a fixed place per input folder).
    The first start takes over the input replica in one commit; every later commit
    applies a group of windows and records it, so a restart continues with the
    first window not recorded and ends exactly as an uninterrupted run.
    """
    apply_conf(spark)
    first, last = SPAN
    store = replica_store(spark, root, "txn_replica", TXN, store_path or resumable_path(spark, "resume-catch-up", root))
    entries = snapshot_entries(read_table(spark, root, "txn_snapshot"), first, last, TXN.fieldNames())
    catch_up(store, entries, first, last, windows_per_commit=windows_per_commit, stop_after=stop_after)
    return store.read()


def run_missed_windows(
    spark: SparkSession, root: str, store_path: str | None = None, windows_per_commit: int = SOFT_WINDOWS_PER_COMMIT
) -> DataFrame:
    """Run the soft-delete windows that no scheduled run completed, in order, into the stored replica.

    Each window is recorded in the commit that merges it. Started again with the same
    ``store_path``, the job runs only windows not yet recorded.
    """
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN, store_path)
    # At most one value per hour of the log.
    missed = missing_windows(spark, root).where("sync = 'soft_delete'").select("start_date").distinct().collect()
    done = store.manifest().progress.get("missed_windows_run", [])
    left = sorted(r["start_date"] for r in missed if r["start_date"].isoformat() not in done)
    for group in _chunks(left, windows_per_commit):
        done = done + [w.isoformat() for w in group]
        entries = snapshot_entries(read_table(spark, root, "txn_snapshot"), group[0], group[-1], TXN.fieldNames())
        batches = hourly_scope(entries.where(F.col("window_start").isin([F.lit(w).cast("timestamp_ntz") for w in group])))
        merge_in_order(store, batches, (group[0] - LOOKBACK, group[-1] + HOUR), progress={"missed_windows_run": done})
    return store.read()


def changed_histories(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The changes up to ``end`` of the ids that changed in the window: all that its row versions depend on."""
    up_to_end = changes.where(F.col("op_ts") <= F.lit(end).cast("timestamp_ntz"))
    return up_to_end.join(filter_window(changes, "op_ts", start, end).select("id").distinct(), "id", "left_semi")


def change_log_sync_soft(
    spark: SparkSession,
    root: str,
    start: dt.datetime = DEFAULT_CHANGE_LOG_WINDOW[0],
    end: dt.datetime = DEFAULT_CHANGE_LOG_WINDOW[1],
) -> DataFrame:
    """Upsert one window of change-log versions into the soft-delete replica."""
    apply_conf(spark)
    versions = change_versions(changed_histories(read_table(spark, root, "txn_changes"), start, end))
    batch = latest_per_key(filter_window(versions, "updated_at", start, end), "id", ["updated_at", "seq"])
    store = replica_store(spark, root, "txn_replica", TXN)
    apply_window(store, batch.drop("seq"), start, end, LOOKBACK)
    return store.read()


def change_log_sync_hard(
    spark: SparkSession,
    root: str,
    start: dt.datetime = DEFAULT_CHANGE_LOG_WINDOW[0],
    end: dt.datetime = DEFAULT_CHANGE_LOG_WINDOW[1],
) -> DataFrame:
    """Upsert one window of change-log versions into the hard-delete replica, then delete."""
    apply_conf(spark)
    changes = read_table(spark, root, "txn_changes")
    versions = change_versions(changed_histories(changes, start, end))
    batch = latest_per_key(filter_window(versions, "updated_at", start, end), "id", ["updated_at", "seq"])
    tombs = filter_window(deletion_tombstones(changes), "deleted_at", start, end)
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD)
    apply_window(store, batch.drop("seq", "deleted_at"), start, end, LOOKBACK, tombstones=tombs)
    return store.read()
