"""Jobs over the replicas: health views, repairs, comparisons and bulk merges."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators.dedup import gather_by_id, latest_per_key, latest_tombstone as reduce_tombstones
from tablesync.operators.filters import lookback_scope, filter_window
from tablesync.operators.merge import LOOKBACK, merge_delete, merge_outcome, merge_upsert
from tablesync.plans.sync import DEFAULT_HOUR, HOUR, replica_store
from tablesync.schema import TXN, TXN_COLUMNS, TXN_HD_COLUMNS
from tablesync.session import apply_conf, run_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, root, name)


def _same(columns: list[str], left: str, right: str) -> Column:
    """True when two aliased rows, or two structs, agree on every column (NULL equals NULL)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


# Ordering of "newest": greatest updated_at, then created_at, NULL lowest.
NEWEST = ["updated_at", "created_at"]


def newest_rows(replica: DataFrame) -> DataFrame:
    """One row per non-NULL id: greatest ``updated_at``, then ``created_at`` (NULL lowest)."""
    return latest_per_key(replica, "id", NEWEST, keep_null_keys=False)


def duplicate_replica_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one replica row, with their version spread."""
    rep = _table(spark, root, "txn_replica").where(F.col("id").isNotNull())
    return (
        rep.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.countDistinct("updated_at") + F.max(F.col("updated_at").isNull().cast("long"))).alias("versions"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .where(F.col("row_count") > 1)
    )


def _day_status_counts(rep: DataFrame, *keys: Column) -> DataFrame:
    return rep.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("id_count"),
        F.count("deleted_at").alias("marked_count"),
    )


def replica_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and marked rows per creation day and status."""
    rep = _table(spark, root, "txn_replica")
    return _day_status_counts(rep, F.to_date("created_at").alias("created_date"), F.col("last_status"))


def customer_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and marked rows per customer and status."""
    rep = _table(spark, root, "txn_replica")
    return _day_status_counts(rep, F.col("customer_id"), F.col("last_status"))


def live_replica_rows(spark: SparkSession, root: str) -> DataFrame:
    """The live view: newest row per id, unless it carries the soft-delete marker."""
    newest = newest_rows(_table(spark, root, "txn_replica"))
    return newest.where(F.col("deleted_at").isNull()).select(*TXN_HD_COLUMNS)


def dedupe_replica(spark: SparkSession, root: str) -> DataFrame:
    """Repair the replica to its newest row per id, rewriting only days that lose rows."""
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN)
    current = store.read()
    keep = newest_rows(current).unionByName(current.where(F.col("id").isNull()))
    day = F.to_date("created_at").alias("_day")
    before = current.groupBy(day).count().withColumnRenamed("count", "_before")
    after = keep.groupBy(day).count().withColumnRenamed("count", "_after")
    lost = before.join(after.withColumnRenamed("_day", "_kept_day"), F.col("_day").eqNullSafe(F.col("_kept_day")), "left").where(F.coalesce("_after", F.lit(0)) < F.col("_before"))
    days = [None if r["_day"] is None else r["_day"].isoformat() for r in lost.select("_day").collect()]
    if days:
        rewritten = keep.where(F.to_date("created_at").isin([d for d in days if d is not None]) | (
            F.col("created_at").isNull() & F.lit(None in days)))
        store.write(rewritten, replace=days)
    return store.read()


def reconcile_source_replica(spark: SparkSession, root: str) -> DataFrame:
    """Classify each source row against the replica: match, stale, ahead, differs, missing."""
    src = _table(spark, root, "txn_snapshot")
    rep = _table(spark, root, "txn_replica").where(F.col("id").isNotNull())
    w = Window.partitionBy("id")
    rep = rep.withColumn("_max_u", F.max("updated_at").over(w))
    newest = rep.where(F.col("updated_at").eqNullSafe(F.col("_max_u")))
    s, r = src.alias("s"), newest.alias("r")
    per_id = (
        s.join(r, F.col("s.id") == F.col("r.id"), "left")
        .groupBy(F.col("s.id").alias("id"))
        .agg(
            F.count(F.col("r.id")).alias("_newest"),
            F.first(F.col("s.updated_at")).alias("_su"),
            F.max(F.col("r._max_u")).alias("_ru"),
            F.max(_same(TXN_COLUMNS, "s", "r").cast("int")).alias("_eq"),
        )
    )
    counts = rep.groupBy("id").agg(F.count(F.lit(1)).alias("replica_rows"))
    joined = per_id.join(counts, "id", "left")
    state = (
        F.when(F.col("replica_rows").isNull(), "missing")
        .when(F.col("_su").isNotNull() & F.col("_ru").isNotNull() & (F.col("_ru") < F.col("_su")), "stale")
        .when(F.col("_su").isNotNull() & F.col("_ru").isNotNull() & (F.col("_ru") > F.col("_su")), "ahead")
        .when(F.col("_eq") == 1, "match")
        .otherwise("differs")
    )
    return joined.select("id", F.coalesce("replica_rows", F.lit(0)).cast("long").alias("replica_rows"), state.alias("state"))


def replica_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the two replicas id by id on their seven shared columns.

    The rows of both meet in one shuffle by id and are counted there by content. Two copies of an id
    are the same when the newest content that both hold is as new as the newest of each.
    """

    def rows_of(name: str, soft: bool) -> DataFrame:
        return _table(spark, root, name).where(F.col("id").isNotNull()).select(*TXN_HD_COLUMNS, F.lit(soft).alias("_soft"))

    def newest(held: Column) -> Column:
        return F.struct(F.max(F.when(held, F.col("updated_at"))).alias("updated_at"))

    rows = gather_by_id(rows_of("txn_replica", True).unionByName(rows_of("txn_replica_hd", False)))
    contents = rows.groupBy(*TXN_HD_COLUMNS).agg(F.count_if("_soft").alias("_in_soft"), F.count_if(~F.col("_soft")).alias("_in_hard"))
    in_soft, in_hard = F.col("_in_soft") > 0, F.col("_in_hard") > 0
    ids = contents.groupBy("id").agg(
        F.sum("_in_soft").alias("soft_rows"),
        F.sum("_in_hard").alias("hard_rows"),
        F.count_if(in_soft & in_hard).alias("_shared"),
        newest(in_soft).alias("soft"),
        newest(in_hard).alias("hard"),
        newest(in_soft & in_hard).alias("both"),
    )
    state = (
        F.when(F.col("hard_rows") == 0, "soft_only")
        .when(F.col("soft_rows") == 0, "hard_only")
        .when((F.col("_shared") > 0) & _same(["updated_at"], "soft", "both") & _same(["updated_at"], "hard", "both"), "same")
        .otherwise("differs")
    )
    return ids.select("id", "soft_rows", "hard_rows", state.alias("state"))


def latest_tombstone(spark: SparkSession, root: str) -> DataFrame:
    """The latest deletion time per customer of the tombstone extracts."""
    return reduce_tombstones(_table(spark, root, "txn_archive"))


def undeleted_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hard-delete replica rows created no later than their customer's last tombstone."""
    tomb = reduce_tombstones(_table(spark, root, "txn_archive")).where(F.col("deleted_at").isNotNull())
    rep = _table(spark, root, "txn_replica_hd")
    t = tomb.select(F.col("customer_id").alias("_c"), F.col("deleted_at").alias("tombstone_at"))
    joined = rep.join(t, (F.col("customer_id") == F.col("_c")) & (F.col("created_at") <= F.col("tombstone_at")))
    return joined.select(*TXN_HD_COLUMNS, "tombstone_at")


def tombstone_dry_run(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_HOUR) -> DataFrame:
    """Per customer with tombstones in a window, the hard-delete rows the delete would remove."""
    end = start + HOUR
    tombs = filter_window(_table(spark, root, "txn_archive"), "deleted_at", start, end)
    customers = tombs.select("customer_id").distinct()
    rep = _table(spark, root, "txn_replica_hd").where(lookback_scope("created_at", start, end, LOOKBACK))
    hits = customers.join(rep.select(F.col("customer_id").alias("_c"), "id"), F.col("customer_id") == F.col("_c"), "left")
    return hits.groupBy("customer_id").agg(
        F.count("_c").alias("rows_deleted"), F.countDistinct("id").alias("ids_deleted")
    )


def merge_outcome_counts(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_HOUR) -> DataFrame:
    """What one soft-delete window would do to the replica, as counts."""
    end = start + HOUR
    batch = filter_window(_table(spark, root, "txn_snapshot"), "updated_at", start, end)
    latest = latest_per_key(batch, "id", ["updated_at"])
    return merge_outcome(_table(spark, root, "txn_replica"), latest, window=(start, end), lookback=LOOKBACK)


def merge_upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh: upsert the whole operational table into the replica on id alone."""
    batch = latest_per_key(_table(spark, root, "txn_snapshot"), "id", ["updated_at"])
    return merge_upsert(_table(spark, root, "txn_replica"), batch, lookback=None)


def merge_delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Remove every hard-delete replica row of every archived customer, with no time scope."""
    return merge_delete(_table(spark, root, "txn_replica_hd"), _table(spark, root, "txn_archive"), lookback=None)


DEFAULT_SCAN = (dt.datetime(2024, 11, 1), dt.datetime(2024, 11, 7, 23, 59, 59, 999999))


def scan_replica(
    spark: SparkSession,
    root: str,
    lo: dt.datetime | None = DEFAULT_SCAN[0],
    hi: dt.datetime | None = DEFAULT_SCAN[1],
) -> DataFrame:
    """Replica rows with ``lo <= created_at <= hi``, reading only the days touched."""
    if lo is None or hi is None:
        raise ValueError("scan_replica needs both bounds")
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN)
    return store.scan(lo, hi)


def bootstrap_replica(spark: SparkSession, root: str) -> DataFrame:
    """First full load of an empty replica from the operational table."""
    store = ReplicaStore(spark, run_dir(spark, "replica"), TXN)
    store.bootstrap(_table(spark, root, "txn_snapshot"))
    return store.read()


def compact_replica(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite every day of the replica into few sorted files; rows stay as they are."""
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN)
    store.compact()
    return store.read()


DEFAULT_RETENTION = dt.datetime(2024, 11, 1)


def purge_soft_deleted(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_RETENTION, store_path: str | None = None
) -> DataFrame:
    """Move transactions whose latest soft-delete marker is before ``cutoff`` to an archive.

    All rows of such an id go, whatever their own marker; a row without an id goes by its
    own. Removed rows are first written to a folder of their own. The commit that replaces
    their days also lists that folder in the progress record, under ``archives``, so an
    interrupted run leaves the replica whole and its unlisted folder is no part of the archive.
    """
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN, store_path)
    current, limit = store.read(), F.lit(cutoff).cast("timestamp_ntz")
    expired = current.where("id is not null").groupBy(F.col("id").alias("_expired_id")).agg(F.max("deleted_at").alias("_last"))
    expired = expired.where(F.col("_last") < limit)
    marked = current.join(expired, F.col("id") == F.col("_expired_id"), "left")
    gone = F.col("_expired_id").isNotNull() | F.coalesce(F.col("id").isNull() & (F.col("deleted_at") < limit), F.lit(False))
    archive = f"{store.root}/archive/{uuid.uuid4().hex}"
    marked.where(gone).select(*TXN_COLUMNS).write.parquet(archive)
    removed = spark.read.schema(TXN).parquet(archive)
    days = [row["day"] for row in removed.select(F.to_date("created_at").cast("string").alias("day")).distinct().collect()]
    if days:
        rest = store.read(days).join(expired, F.col("id") == F.col("_expired_id"), "left").where(~gone).select(*TXN_COLUMNS)
        store.write(rest, replace=days, progress={"archives": [*store.manifest().progress.get("archives", []), archive]})
    return store.read()


def replica_change_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction of the change log, how many changes its replica copy is behind, and since when."""
    copies = (
        _table(spark, root, "txn_replica")
        .where("id is not null")
        .groupBy("id")
        .agg(F.count("*").alias("replica_rows"), F.max("updated_at").alias("replica_updated_at"))
    )
    changes = read_table(spark, root, "txn_changes").select("seq", "op", "op_ts", "id").dropDuplicates(["id", "seq"])
    missed = (F.col("op") != "D") & (F.col("replica_updated_at").isNull() | (F.col("op_ts") > F.col("replica_updated_at")))
    return (
        changes.join(copies, "id", "left")
        .groupBy("id")
        .agg(
            F.coalesce(F.first("replica_rows"), F.lit(0)).cast("long").alias("replica_rows"),
            F.first("replica_updated_at").alias("replica_updated_at"),
            F.count_if(missed).alias("changes_behind"),
            F.min(F.when(missed, F.col("op_ts"))).alias("behind_since"),
            (F.max_by("op", F.struct("op_ts", "seq")) == "D").alias("source_deleted"),
        )
    )


def store_flows_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day and point of sale, the transactions that left and reached it, and how many are done."""
    order = ["updated_at", "created_at", "deleted_at", "last_status", "pos_origin", "pos_destination"]
    newest = _table(spark, root, "txn_replica").where("id is not null").groupBy("id").agg(F.max(F.struct(*order)).alias("row"))
    ends = F.array(
        F.struct(F.col("row.pos_origin").alias("store"), F.lit(True).alias("out")),
        F.struct(F.col("row.pos_destination").alias("store"), F.lit(False).alias("out")),
    )
    done = F.coalesce(F.col("row.last_status") == "DONE", F.lit(False)).alias("done")
    rows = newest.select(F.to_date("row.created_at").alias("day"), done, F.explode(ends).alias("end")).select("day", "done", "end.*")
    return (
        rows.where("store is not null")
        .groupBy("day", "store")
        .agg(
            F.count_if("out").alias("outgoing"),
            F.count_if(~F.col("out")).alias("incoming"),
            F.count_if(F.col("out") & F.col("done")).alias("outgoing_done"),
            F.count_if(~F.col("out") & F.col("done")).alias("incoming_done"),
        )
    )
