"""Staged copies of landed change files, replaced by feed and label.

Every load appends its checked lines, valid and not, and then records the feeds and labels it
covers. The latest recorded load of a feed and label is the current one, also where it left no
valid line. Earlier loads, and one that broke off, are never read; nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.schema import TXN
from tablesync.sources import fs, ndjson

LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("reason", T.StringType()),
        *TXN.fields,
        T.StructField("load", T.LongType()),
    ]
)
LOADS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("label", T.StringType()), T.StructField("load", T.LongType())])


class Staging:
    """The staged lines of the transaction feeds below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines_path, self.loads_path = f"{root.rstrip('/')}/lines", f"{root.rstrip('/')}/loads"

    def load(self, change_files: DataFrame, feeds: tuple[str, ...] = (ndjson.FEED_TRANSACTIONS, ndjson.FEED_TRANSACTIONS_HD)) -> None:
        """Check and stage all lines of ``feeds``; they replace what was staged of their labels."""
        _, feed, label = ndjson.file_parts(F.col("file"))
        wanted = change_files.where(feed.isin(*feeds))
        checked = ndjson.validate_change_files(wanted).withColumnRenamed("_reason", "reason")
        load = time.time_ns()
        columns = [c for c in LINES.fieldNames() if c != "load"]
        laid_out = checked.select(*columns, F.lit(load).alias("load")).sortWithinPartitions("feed", "label")
        laid_out.write.mode("append").partitionBy("load").parquet(self.lines_path)
        covered = wanted.select(feed.alias("feed"), label.alias("label")).distinct()
        covered.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(self.loads_path)

    def _current(self) -> DataFrame:
        if not fs.exists(self.spark, self.loads_path):
            return self.spark.createDataFrame([], LINES)
        loads = self.spark.read.schema(LOADS).parquet(self.loads_path).groupBy("feed", "label").agg(F.max("load").alias("load"))
        return self.spark.read.schema(LINES).parquet(self.lines_path).join(loads, ["feed", "label", "load"], "left_semi")

    def rows(self) -> DataFrame:
        """The valid lines: ``file, line_no, feed, label`` and the typed columns."""
        return self._current().where("reason is null").select("file", "line_no", "feed", "label", *TXN.fieldNames())

    def rejected(self) -> DataFrame:
        """``file, line_no, reason`` of the lines that were set aside."""
        return self._current().where("reason is not null").select("file", "line_no", "reason")
