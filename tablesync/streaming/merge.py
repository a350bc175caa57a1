"""Merging the changed state of a stream into a stored replica, on the id alone.

A stream keeps the newest version of each id in Spark's state store and passes on the ids that
a batch touched. Each row that the stream wrote carries a hash of the version it holds. So a
version that was merged before, in a repeated batch or after redelivered changes, changes
nothing, and one whose audit columns a late change corrected replaces its earlier form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.hashing import row_hash
from tablesync.plans.sync import replica_store
from tablesync.session import run_dir
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import save_table

VERSION = "version"


def streamed_replica(spark: SparkSession, root: str, table: str, schema: T.StructType, path: str) -> ReplicaStore:
    """The replica stored at ``path``, which starts as ``{root}/{table}.parquet``."""
    return replica_store(spark, root, table, T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())]), path)


def merge_versions(store: ReplicaStore, versions: DataFrame) -> bool:
    """Merge ``versions``, one row per id, into ``store``; returns False if nothing changed.

    Rows that the stream did not write take a version only if it is strictly newer; unknown ids
    are inserted. A version without an id is inserted once for each content. Of the replica, only
    ids, times and hashes are read to find the days to write again.
    """
    columns = [c for c in store.schema.fieldNames() if c != VERSION]
    new = versions.select(*columns, row_hash(columns).alias(VERSION))
    new = save_table(new, run_dir(store.spark, "versions"))
    stored, n = store.read(), new.select(*[F.col(c).alias(f"new_{c}") for c in new.columns])
    written = F.col(VERSION).isNotNull()
    takes = F.when(written, F.col(VERSION) != F.col(f"new_{VERSION}")).otherwise(F.col("new_updated_at") > F.col("updated_at"))
    takes = F.coalesce(takes, F.lit(False))

    changed = stored.select("id", "created_at", "updated_at", VERSION).join(n, F.col("id") == F.col("new_id")).where(takes)
    days = [None if r[0] is None else r[0].isoformat() for r in changed.select(F.to_date("created_at")).distinct().collect()]
    known = stored.where("id is not null").select("id")
    unnamed = stored.where(F.col("id").isNull() & written).select(VERSION)
    inserted = save_table(
        new.where("id is not null").join(known, "id", "left_anti").select(*new.columns)
        .union(new.where("id is null").join(unnamed, VERSION, "left_anti").select(*new.columns)),
        run_dir(store.spark, "inserts"),
    )
    if not days and inserted.isEmpty():
        return False
    rows = store.read(days).join(n, F.col("id") == F.col("new_id"), "left")
    merged = rows.select(*[F.when(takes, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in new.columns])
    store.write(merged.unionByName(inserted), replace=days)
    return True


def delete_customers(store: ReplicaStore, customers: DataFrame) -> bool:
    """Remove all rows of ``customers(customer_id)``; returns False if there were none."""
    gone = customers.select("customer_id").where("customer_id is not null").distinct()
    hit = store.read().select("customer_id", "created_at").join(gone, "customer_id", "left_semi")
    days = [None if r[0] is None else r[0].isoformat() for r in hit.select(F.to_date("created_at")).distinct().collect()]
    if days:
        kept = store.read(days).join(gone, "customer_id", "left_anti")
        store.write(kept, replace=days)
    return bool(days)
