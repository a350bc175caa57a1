"""Jobs over the log of sync runs: window resolution, gaps and coverage.

A scheduled run with logical time ``L`` covers ``[floor_hour(L + 7h),
floor_hour(L + 8h)]``. Manual runs may override either bound with typed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.windows import floor_hour, hours, parse_override
from tablesync.session import apply_conf
from tablesync.sources.tables import read_table

SCHEDULED, MANUAL, SUCCESS, FAILED = "scheduled", "manual", "success", "failed"


def _runs(spark: SparkSession, root: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, root, "sync_runs")


def resolve_run_windows(spark: SparkSession, root: str, offset_hours: int = 7) -> DataFrame:
    """Each run's window bounds and staging labels, with overrides applied."""
    runs = _runs(spark, root)
    L = F.col("logical_date")
    start = F.when(F.col("conf_start").isNotNull(), parse_override(F.col("conf_start"))).otherwise(
        floor_hour(L + hours(offset_hours))
    )
    end = F.when(F.col("conf_end").isNotNull(), parse_override(F.col("conf_end"))).otherwise(
        floor_hour(L + hours(offset_hours + 1))
    )
    manual_label = F.concat(
        F.regexp_replace("conf_start", "-", ""), F.lit("_"), F.regexp_replace(F.coalesce("conf_end", F.lit("")), "-", "")
    )
    has_start = F.col("conf_start").isNotNull() & (F.col("conf_start") != "")
    resolved = runs.select(
        "run_id",
        start.alias("start_date"),
        end.alias("end_date"),
        F.when(has_start, manual_label).otherwise(F.date_format(L, "yyyyMMdd")).alias("ymd"),
        F.when(has_start, manual_label).otherwise(F.date_format(L, "yyyyMMddHH")).alias("ymdh"),
    )
    valid = F.coalesce(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")),
        F.lit(False),
    )
    return resolved.withColumn("valid", valid)


def hour_grid(runs: DataFrame) -> DataFrame:
    """Per sync, every hourly logical time from its first to its last scheduled run."""
    span = runs.where(F.col("run_type") == SCHEDULED).groupBy("sync").agg(
        F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi")
    )
    return span.select("sync", F.explode(F.sequence("lo", "hi", hours(1))).alias("logical_date"))


def _succeeded(runs: DataFrame) -> DataFrame:
    return (
        runs.where((F.col("run_type") == SCHEDULED) & (F.col("state") == SUCCESS))
        .select("sync", "logical_date")
        .distinct()
    )


def missing_windows(spark: SparkSession, root: str, offset_hours: int = 7) -> DataFrame:
    """Hourly windows of each sync with no successful scheduled run."""
    runs = _runs(spark, root)
    missing = hour_grid(runs).join(_succeeded(runs), ["sync", "logical_date"], "left_anti")
    L = F.col("logical_date")
    return missing.select(
        "sync",
        "logical_date",
        (L + hours(offset_hours)).alias("start_date"),
        (L + hours(offset_hours + 1)).alias("end_date"),
        F.date_format(L, "yyyyMMddHH").alias("ymdh"),
    )


def run_coverage_by_day(spark: SparkSession, root: str, offset_hours: int = 7) -> DataFrame:
    """Per sync and day: hourly windows, successes, failed runs and manual reruns."""
    runs = _runs(spark, root)
    day = F.to_date(F.col("logical_date") + hours(offset_hours)).alias("day")
    ok = _succeeded(runs).withColumn("_ok", F.lit(1))
    grid = hour_grid(runs).join(ok, ["sync", "logical_date"], "left")
    per_day = grid.groupBy("sync", day).agg(
        F.count(F.lit(1)).alias("hours"), F.count("_ok").alias("succeeded")
    )
    failed = (
        runs.where((F.col("run_type") == SCHEDULED) & (F.col("state") == FAILED))
        .groupBy("sync", day)
        .agg(F.count(F.lit(1)).alias("failed_runs"))
    )
    manual = runs.where(F.col("run_type") == MANUAL).groupBy("sync", day).agg(F.count(F.lit(1)).alias("manual_runs"))
    return (
        per_day.join(failed, ["sync", "day"], "left")
        .join(manual, ["sync", "day"], "left")
        .select(
            "sync",
            "day",
            "hours",
            "succeeded",
            F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"),
            F.coalesce("manual_runs", F.lit(0)).cast("long").alias("manual_runs"),
        )
    )


def sync_run_lag(spark: SparkSession, root: str, offset_hours: int = 7) -> DataFrame:
    """Per sync and day, how long after their end the scheduled windows first succeeded."""
    start = floor_hour(F.col("logical_date") + hours(offset_hours))
    runs = _runs(spark, root).where(F.col("run_type") == SCHEDULED).select("run_id", "sync", start.alias("start"))
    tries = read_table(spark, root, "sync_attempts").where(F.col("state") == SUCCESS).groupBy("run_id").agg(F.min("finished_at").alias("done"))
    windows = runs.join(tries, "run_id", "left").groupBy("sync", "start").agg(F.min("done").alias("done"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("start") + hours(1), F.col("done")) / 1e6
    return windows.groupBy("sync", F.to_date("start").alias("day")).agg(
        F.count("*").alias("windows"),
        F.count("done").alias("succeeded"),
        F.avg(seconds).alias("avg_lag_seconds"),
        F.max(seconds).alias("max_lag_seconds"),
    )
