"""Jobs that put a stored replica right, and keep versions that a replica overwrites.

Each job changes the stored replica in one commit, writes only days that hold changed rows, and
finds nothing to do when it is repeated. Without a ``store_path`` the replica is new, in this
run's work folder, and starts as the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.hashing import row_hash
from tablesync.functions.windows import floor_hour, hours
from tablesync.operators.audit import DELETE
from tablesync.operators.merge import LOOKBACK
from tablesync.plans.sync import replica_store
from tablesync.schema import TXN, TXN_COLUMNS, TXN_HD, TXN_HD_COLUMNS
from tablesync.session import apply_conf, run_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table, save_table

HISTORY = T.StructType([*TXN.fields, T.StructField("valid_to", T.TimestampNTZType())])


def _days(rows: DataFrame) -> list[str | None]:
    """The days of ``created_at`` that ``rows`` lie on: at most one value per day of the replica."""
    return [r["day"] for r in rows.select(F.to_date("created_at").cast("string").alias("day")).distinct().collect()]


def reach_of_deletes(tombstones: DataFrame) -> DataFrame:
    """``customer_id, reach_from, reach_to``: when rows were created that hourly hard deletes removed.

    The ranges of a customer do not overlap. As each spans more than a week, there are few of
    them, however many tombstones the customer has.
    """
    hour = floor_hour("deleted_at")
    # A tombstone exactly on the hour is in the window before as well.
    first = F.when(F.col("deleted_at") == hour, hour - hours(1)).otherwise(hour)
    reach = tombstones.where("customer_id is not null and deleted_at is not null").select(
        "customer_id", (first - F.lit(LOOKBACK)).alias("reach_from"), (hour + hours(1)).alias("reach_to")
    )
    in_order = Window.partitionBy("customer_id").orderBy("reach_from", "reach_to")
    apart = F.col("reach_from") > F.max("reach_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = reach.distinct().withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    islands = numbered.withColumn("island", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("customer_id", "island").agg(F.min("reach_from").alias("reach_from"), F.max("reach_to").alias("reach_to")).drop("island")


def restore_overdeleted_rows(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Put back live transactions that were deleted along with another one of their customer.

    The hard-delete sync removes by customer. What the operational table still holds, a delete
    reached and the replica lacks is added again.
    """
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD, store_path)
    live = read_table(spark, root, "txn_snapshot").select(*TXN_HD_COLUMNS)
    missing = live.join(store.read().where("id is not null").select("id"), "id", "left_anti")
    reach = reach_of_deletes(read_table(spark, root, "txn_archive")).withColumnRenamed("customer_id", "deleted_customer")
    reached = (F.col("customer_id") == F.col("deleted_customer")) & F.col("created_at").between(F.col("reach_from"), F.col("reach_to"))
    restored = save_table(missing.join(reach, reached, "left_semi"), run_dir(spark, "restored"))
    if not restored.isEmpty():
        store.write(restored)
    return store.read()


def mark_physical_deletes(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Give replica rows of physically deleted transactions a soft-delete marker.

    A transaction is deleted if the latest change of its id is a delete; its time becomes the
    marker of all its rows that have none.
    """
    apply_conf(spark)
    store = replica_store(spark, root, "txn_replica", TXN, store_path)
    last = read_table(spark, root, "txn_changes").groupBy(F.col("id").alias("deleted_id")).agg(F.max(F.struct("op_ts", "seq", "op")).alias("last"))
    deleted = save_table(last.where(F.col("last.op") == DELETE).select("deleted_id", F.col("last.op_ts").alias("at")), run_dir(spark, "deleted"))
    of_deleted = F.col("id") == F.col("deleted_id")
    days = _days(store.read().where("deleted_at is null").select("id", "created_at").join(deleted, of_deleted, "left_semi"))
    if days:
        marked = store.read(days).join(deleted, of_deleted, "left").withColumn("deleted_at", F.coalesce("deleted_at", "at"))
        store.write(marked.select(*TXN_COLUMNS), replace=days)
    return store.read()


def merge_into_history(store: ReplicaStore, rows: DataFrame, progress: dict | None = None) -> bool:
    """Merge row versions into a stored history; returns False if it holds them all already.

    A version is an ``id`` with an ``updated_at``. Of several rows for one version, incoming ones
    win over stored ones, then the greatest values do. Only ids with new or changed versions are
    written again: the version before is closed by the same commit that adds the next.
    """
    incoming = rows.where("id is not null").select(*TXN_COLUMNS)
    rank = ["created_at", "deleted_at", "customer_id", "last_status", "pos_origin", "pos_destination"]
    one = incoming.groupBy("id", "updated_at").agg(F.max(F.struct(*rank)).alias("row")).select("id", "updated_at", "row.*").select(*TXN_COLUMNS)
    stored = store.read()
    known = stored.select(row_hash(TXN_COLUMNS).alias("known"), F.col("id").alias("known_id"))
    new = one.withColumn("hash", row_hash(TXN_COLUMNS)).join(known, (F.col("id") == F.col("known_id")) & (F.col("hash") == F.col("known")), "left_anti")
    new = save_table(new.select(*TXN_COLUMNS), run_dir(store.spark, "new-versions"))
    if new.isEmpty():
        if progress:
            store.record_progress(progress)
        return False

    changed = new.select("id").distinct()
    touched = stored.join(changed, "id", "left_semi")
    days = _days(touched)
    replaced = new.select("id", F.col("updated_at").alias("replaced_at"))
    same = (touched["id"] == replaced["id"]) & F.col("updated_at").eqNullSafe(F.col("replaced_at"))
    versions = touched.join(replaced, same, "left_anti").select(*TXN_COLUMNS).union(new)
    dated = versions.withColumn("valid_to", F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at")))
    others = store.read(days).join(changed, "id", "left_anti").select(*HISTORY.fieldNames())
    store.write(others.unionByName(dated), replace=days, progress=progress)
    return True


def merge_version_history(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Every version of each transaction with its validity, kept by merging the operational table.

    The stored history starts as the versions that the soft-delete replica holds.
    """
    apply_conf(spark)
    store = ReplicaStore(spark, store_path or run_dir(spark, "history"), HISTORY)
    store.create()
    if not store.manifest().progress.get("started"):
        merge_into_history(store, read_table(spark, root, "txn_replica"), {"started": True})
    merge_into_history(store, read_table(spark, root, "txn_snapshot"))
    return store.read()
