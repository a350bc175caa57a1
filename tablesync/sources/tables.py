"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablesync.schema import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the declared schema of ``name``.

    Passing the schema skips inference and keeps column pruning and filter
    pushdown to the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work.

    A small input stored as one Parquet row group scans as a single task;
    round-robin repartitioning then lets per-line parsing use the whole
    cluster. Inputs that already have at least as many partitions as the
    default parallelism (any large table) are left as they are, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to the new folder ``path`` and return it reread, without its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``{root}/{name}.parquet`` as a stream of its files.

    The file source lists folders, so the table, a folder or a single file, is given as a pattern.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all input that is there, then stop it."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
