"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it reread.

    Cuts the lineage: later jobs, and tasks repeated after a lost executor, read the
    files instead of computing the rows again.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """Write ``df`` once as a table bucketed by ``key``: grouping it by ``key`` moves no rows, however often it is done.

    Every task writes a file for each bucket that it has rows of, so no rows are moved for the writing either.
    The table lies in the shared folder; its name is unique and is known to this session only.
    """
    path = run_dir(df.sparkSession, purpose)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer than all column names of ``df``."""
    return name + "_" * max([0, *map(len, df.columns)])


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``{folder}/{name}.parquet`` as it is stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
