"""Consume the change log as a stream into the replicas.

Spark's streaming state holds, for each id, its newest change, its earliest insert and its
latest update to ``DONE``: all that the row's audit columns depend on, however late a change
arrives and however often it is delivered. After each batch, only the ids it touched are merged
into the stored replica. State and progress lie in the checkpoint, so a restart goes on where
the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.audit import DELETE, DONE, INSERT, UPDATE
from tablesync.schema import TOMBSTONE, TXN, TXN_HD
from tablesync.session import apply_conf, run_dir
from tablesync.sources.tables import run_available, stream_table
from tablesync.streaming.merge import delete_customers, merge_versions, streamed_replica


def newest_versions(changes: DataFrame) -> DataFrame:
    """The newest version of each id with its audit columns, for a table or a stream of changes.

    Deletes change no version. Changes without an id belong to no row and are left out.
    """
    newest = F.struct("op_ts", "seq", "customer_id", "last_status", "pos_origin", "pos_destination")
    by_id = changes.where((F.col("op") != DELETE) & F.col("id").isNotNull()).groupBy("id").agg(
        F.max(newest).alias("newest"),
        F.min(F.when(F.col("op") == INSERT, F.col("op_ts"))).alias("created_at"),
        F.max(F.when((F.col("op") == UPDATE) & (F.col("last_status") == DONE), F.col("op_ts"))).alias("deleted_at"),
    )
    row = ["customer_id", "last_status", "pos_origin", "pos_destination"]
    return by_id.select("id", *[f"newest.{c}" for c in row], "created_at", F.col("newest.op_ts").alias("updated_at"), "deleted_at")


def stream_change_log_upsert(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the soft-delete replica current from the change log stream, by id.

    Run again with the same ``work`` folder, it reads only changes that have come since.
    """
    apply_conf(spark)
    work = work or run_dir(spark, "stream-change-log")
    store = streamed_replica(spark, root, "txn_replica", TXN, f"{work}/replica")
    versions = newest_versions(stream_table(spark, root, "txn_changes", files_per_batch))
    merged = versions.writeStream.outputMode("update").foreachBatch(lambda batch, _: merge_versions(store, batch))
    run_available(merged, f"{work}/merged")
    return store.read().select(*TXN.fieldNames())


def stream_change_log_hard_delete(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the change log into the hard-delete replica: upsert versions, delete customers.

    The deletes go to an archive of tombstones. Once all changes that are there have been
    merged, the rows of every customer in the archive are removed, whatever their times.
    """
    apply_conf(spark)
    work = work or run_dir(spark, "stream-change-log-hd")
    store = streamed_replica(spark, root, "txn_replica_hd", TXN_HD, f"{work}/replica")
    changes = stream_table(spark, root, "txn_changes", files_per_batch)
    tombstones = changes.where(F.col("op") == DELETE).select("customer_id", F.col("op_ts").alias("deleted_at"))
    run_available(tombstones.writeStream.format("parquet").option("path", f"{work}/archive"), f"{work}/archived")
    merged = newest_versions(changes).writeStream.outputMode("update").foreachBatch(lambda batch, _: merge_versions(store, batch))
    run_available(merged, f"{work}/merged")
    delete_customers(store, spark.read.schema(TOMBSTONE).parquet(f"{work}/archive"))
    return store.read().select(*TXN_HD.fieldNames())
