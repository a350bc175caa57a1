"""What the syncs missed, and the fewest reruns that repair it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.windows import floor_hour, hours
from tablesync.operators.audit import DELETE
from tablesync.operators.dedup import histories
from tablesync.plans.changelog import windows_to_rerun
from tablesync.plans.runs import hour_grid, missing_windows, resolve_run_windows
from tablesync.session import apply_conf
from tablesync.sources.tables import read_table

LONGEST_RANGE_HOURS = 24


def changes_missed_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """``attempt_id, seq, id, reason``: the changes of its window that each attempt could not read.

    The operational table holds a change from its arrival until a later one of the same id has
    arrived. An attempt reads the table when it starts. A change of its window that was committed
    by then is missed if it arrived ``late``, if a newer change had ``overwritten`` it, or if the
    row was ``deleted``. Changes meet attempts by the hours of their windows.
    """
    apply_conf(spark)
    later = Window.partitionBy("id").orderBy(F.col("op_ts").desc(), F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    held = histories(read_table(spark, root, "txn_changes")).select(
        "seq", "id", "op", "op_ts", F.col("captured_at").alias("held_from"), F.min("captured_at").over(later).alias("held_to")
    )
    runs = resolve_run_windows(spark, root).where("valid").select("run_id", "start_date", "end_date")
    attempts = read_table(spark, root, "sync_attempts").join(runs, "run_id").select("attempt_id", "started_at", "start_date", "end_date")
    by_hour = attempts.withColumn("hour", F.explode(F.sequence(floor_hour("start_date"), floor_hour("end_date"), hours(1))))
    in_window = F.col("op_ts").between(F.col("start_date"), F.least("end_date", "started_at"))
    unread = (F.col("started_at") < F.col("held_from")) | F.coalesce(F.col("held_to") <= F.col("started_at"), F.lit(False))
    missed = held.where(F.col("op") != DELETE).withColumn("hour", floor_hour("op_ts")).join(by_hour, "hour").where(in_window & unread)

    # At most one delete of an id is its latest known change at any time.
    deletes = held.where((F.col("op") == DELETE) & (F.col("held_to").isNull() | (F.col("held_from") < F.col("held_to"))))
    deletes = deletes.select(F.col("id").alias("deleted_id"), F.col("held_from").alias("gone_from"), F.col("held_to").alias("gone_to"))
    gone = (F.col("gone_from") <= F.col("started_at")) & (F.col("gone_to").isNull() | (F.col("started_at") < F.col("gone_to")))
    reason = F.when(F.col("started_at") < F.col("held_from"), "late").when(F.col("deleted_id").isNotNull(), "deleted").otherwise("overwritten")
    return missed.join(deletes, (F.col("id") == F.col("deleted_id")) & gone, "left").select("attempt_id", "seq", "id", reason.alias("reason"))


def plan_repair_ranges(spark: SparkSession, root: str, longest_hours: int = LONGEST_RANGE_HOURS, offset_hours: int = 7) -> DataFrame:
    """The fewest manual reruns that cover every missing or late hourly window of each sync.

    ``sync, start_date, end_date, missing_count, late_count``. In time order, each range starts
    with the earliest window not yet covered and ends with the last one that fits into
    ``longest_hours``; no plan needs fewer. A window can be both missing and late.
    """
    if longest_hours < 1:
        raise ValueError("a range must hold at least one hourly window")
    missing = missing_windows(spark, root, offset_hours).select("sync", "start_date", F.lit(1).alias("missing"), F.lit(0).alias("late"))
    checked = hour_grid(read_table(spark, root, "sync_runs")).select("sync", (F.col("logical_date") + hours(offset_hours)).alias("start_date"))
    late = checked.join(windows_to_rerun(spark, root).select("start_date"), "start_date").select("sync", "start_date", F.lit(0), F.lit(1))
    windows = missing.union(late).groupBy("sync", "start_date").agg(F.max("missing").alias("missing"), F.max("late").alias("late"))

    # One short entry per hour of the log at most, so a sync's windows fit one row.
    gaps = windows.groupBy("sync").agg(F.array_sort(F.collect_list(F.struct("start_date", "missing", "late"))).alias("gaps"))
    kind = "array<struct<start_date: timestamp_ntz, end_date: timestamp_ntz, missing_count: bigint, late_count: bigint>>"

    def extend(ranges: Column, gap: Column) -> Column:
        last = F.get(ranges, F.size(ranges) - 1)
        end = gap["start_date"] + hours(1)
        fits = F.coalesce(end <= last["start_date"] + hours(longest_hours), F.lit(False))
        longer = F.struct(last["start_date"].alias("start_date"), end, last["missing_count"] + gap["missing"], last["late_count"] + gap["late"])
        new = F.struct(gap["start_date"].alias("start_date"), end, gap["missing"].cast("bigint"), gap["late"].cast("bigint"))
        one = F.when(fits, longer).otherwise(new)
        before = F.when(fits, F.slice(ranges, 1, F.size(ranges) - 1)).otherwise(ranges)
        return F.concat(before, F.array(one).cast(kind))

    ranges = F.aggregate("gaps", F.array().cast(kind), extend)
    return gaps.select("sync", F.inline(ranges))
