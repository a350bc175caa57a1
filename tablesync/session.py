"""Session settings and the shared work folder.

Jobs that persist intermediate state (replica stores, staging tables, progress
records) write below the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. When it is
unset, a local session takes a fresh temporary folder and sets it, so that later
jobs in the same session find it; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps compare in UTC, adaptive
# execution re-plans joins and shuffle partitions from runtime sizes and splits
# skewed join partitions (one customer may hold a large share of the rows).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A line may repeat a field; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state may outgrow memory; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "tablesync", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set does a local session create and register a temporary folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tablesync-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return str(configured).rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/tablesync/{purpose}-{uuid.uuid4().hex[:12]}"
