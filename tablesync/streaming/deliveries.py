"""Match landing notices with the lines of their files, as two streams.

Both streams flow into one aggregation per file, so a notice may come before, between or long
after its lines; no watermark drops what is late. The result lies in the stream's state, which
Spark keeps with the progress in the checkpoint, and is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.windows import DEFAULT_OFFSET_HOURS, hours
from tablesync.session import apply_conf, run_dir
from tablesync.sources.ndjson import file_parts
from tablesync.sources.tables import run_available, stream_table


def stream_file_deliveries(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``file, lines, landed_at, delay_us, state`` of every file that was announced or has lines.

    ``delay_us`` runs from the end of the file's hourly window to its landing. ``state`` is
    ``complete``, ``empty`` (announced, but no lines) or ``unannounced``. Run again with the same
    ``work`` folder, the job adds what has come since.
    """
    apply_conf(spark)
    work = work or run_dir(spark, "deliveries")
    notices = stream_table(spark, root, "file_landings", files_per_batch).select("file", "landed_at", F.lit(0).alias("line"))
    lines = stream_table(spark, root, "change_files", files_per_batch).select("file", F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(1).alias("line"))
    files = notices.union(lines).groupBy("file").agg(F.sum("line").alias("lines"), F.max("landed_at").alias("landed_at"))
    run_available(files.writeStream.outputMode("update").format("noop"), f"{work}/deliveries")

    state = spark.read.format("statestore").load(f"{work}/deliveries")
    lines_field, landed_field = state.schema["value"].dataType.fieldNames()
    found = state.select("key.file", F.col("value").getField(lines_field).alias("lines"), F.col("value").getField(landed_field).alias("landed_at"))
    label = file_parts(F.col("file"))[2]
    logical = F.when(label.rlike(r"^\d{10}$"), F.try_to_timestamp(label, F.lit("yyyyMMddHH"))).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", logical + hours(DEFAULT_OFFSET_HOURS + 1), F.col("landed_at"))
    outcome = F.when(F.col("landed_at").isNull(), "unannounced").when(F.col("lines") == 0, "empty").otherwise("complete")
    return found.select("file", "lines", "landed_at", delay.alias("delay_us"), outcome.alias("state"))
