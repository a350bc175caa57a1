"""Jobs over the change log: state replay, audit stamps, windows and log health.

The log has one row per insert, update or delete with the full row image;
redelivered copies share a ``seq`` and count once everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.windows import floor_hour, hours, label_ymd, label_ymdh, window_starts
from tablesync.operators import audit
from tablesync.operators.dedup import dedupe_by_seq, histories
from tablesync.session import apply_conf
from tablesync.sources.tables import read_table

# log2 of the register count of the distinct-count sketches (DataSketches HLL,
# about 1.6% relative error; small groups stay exact in the sketch's list mode).
SKETCH_LG_K = 14
# Rank accuracy asked of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 100_000


def _log(spark: SparkSession, root: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, root, "txn_changes")


def _micros(col) -> F.Column:
    return F.unix_micros(F.col(col).cast("timestamp") if isinstance(col, str) else col.cast("timestamp"))


def dedupe_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log with each change once."""
    return dedupe_by_seq(_log(spark, root))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row version with its validity interval."""
    return audit.version_history(_log(spark, root))


def rebuild_source_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The operational table replayed from its change log."""
    return audit.rebuild_state(_log(spark, root))


def point_in_time_state(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 11, 15)) -> DataFrame:
    """The operational table as it stood at ``as_of`` (by commit time)."""
    return audit.rebuild_state(_log(spark, root), as_of=as_of)


def stamp_created(spark: SparkSession, root: str) -> DataFrame:
    return audit.stamp_created(_log(spark, root))


def stamp_updated(spark: SparkSession, root: str) -> DataFrame:
    return audit.stamp_updated(_log(spark, root))


def stamp_soft_delete(spark: SparkSession, root: str) -> DataFrame:
    return audit.stamp_soft_delete(_log(spark, root))


def archive_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The tombstone archive after the log's deletes."""
    return audit.archive_deletes(read_table(spark, root, "txn_archive"), _log(spark, root))


def assign_ids(spark: SparkSession, root: str, last_id: int = 100_000_000_000_000) -> DataFrame:
    """New serial ids for the log's inserts, above ``last_id``."""
    inserts = _log(spark, root).where(F.col("op") == audit.INSERT).select("seq", "op_ts")
    return audit.assign_ids(dedupe_by_seq(inserts), last_id).select("seq", "new_id")


def change_windows(changes: DataFrame, cursor: str = "op_ts") -> DataFrame:
    """Changes (once per seq) tagged with each hourly window that extracts them."""
    return dedupe_by_seq(changes).withColumn("start_date", F.explode(window_starts(cursor)))


def assign_windows(spark: SparkSession, root: str) -> DataFrame:
    """``seq`` and the window(s) and staging labels of every change."""
    tagged = change_windows(_log(spark, root))
    start = F.col("start_date")
    return tagged.select(
        "seq",
        "start_date",
        (start + hours(1)).alias("end_date"),
        label_ymd(start).alias("ymd"),
        label_ymdh(start).alias("ymdh"),
    )


def window_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes and distinct ids per window and operation."""
    return change_windows(_log(spark, root)).groupBy("start_date", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("id").alias("ids")
    )


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes captured after the last window holding them had closed."""
    log = dedupe_by_seq(_log(spark, root))
    closes = floor_hour("op_ts") + hours(1)
    return log.where(F.col("captured_at") > closes).select(
        "seq",
        "id",
        "op",
        "op_ts",
        "captured_at",
        (_micros("captured_at") - _micros(closes)).alias("delay_us"),
    )


def windows_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose extract ran before some of their changes were captured."""
    tagged = change_windows(_log(spark, root))
    late = tagged.where(F.col("captured_at") > F.col("start_date") + hours(1))
    return late.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("late_changes"), F.countDistinct("id").alias("late_ids")
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each status follows each other, over consecutive changes of an id."""
    log = histories(_log(spark, root))
    w = Window.partitionBy("id").orderBy("op_ts", "seq")
    prev = log.select("op", "last_status", F.lag("last_status").over(w).alias("from_status"),
                      F.lag("seq").over(w).alias("_prev_seq"))
    return (
        prev.where((F.col("op") == audit.UPDATE) & F.col("_prev_seq").isNotNull())
        .groupBy("from_status", F.col("last_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def time_to_first_done(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: transactions, those reaching DONE by an update, mean time to it."""
    log = dedupe_by_seq(_log(spark, root))
    created = log.where(F.col("op") == audit.INSERT).groupBy("id").agg(F.min("op_ts").alias("created"))
    dones = log.where((F.col("op") == audit.UPDATE) & (F.col("last_status") == audit.DONE)).select("id", "op_ts")
    first_done = (
        created.join(dones, "id", "left")
        .groupBy("id", "created")
        .agg(F.min(F.when(F.col("op_ts") >= F.col("created"), F.col("op_ts"))).alias("done"))
    )
    secs = (_micros("done") - _micros("created")) / F.lit(1_000_000.0)
    return first_done.groupBy(F.to_date("created").alias("created_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("done").alias("done_count"),
        F.avg(secs).alias("avg_seconds_to_done"),
    )


def top_customers_by_changes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most changes (a top-k report)."""
    counts = dedupe_by_seq(_log(spark, root)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "changes")


def approx_distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers with changes per day (mergeable HLL sketches)."""
    return _log(spark, root).groupBy(F.to_date("op_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).cast("double").alias("customers")
    )


def approx_changed_ids_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ids changed per hourly window (mergeable HLL sketches)."""
    log = _log(spark, root).select("id", F.explode(window_starts("op_ts")).alias("start_date"))
    return log.groupBy("start_date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_LG_K)).cast("double").alias("ids"))


def approx_capture_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile capture lag (seconds) per operation."""
    log = dedupe_by_seq(_log(spark, root))
    lag = (_micros("captured_at") - _micros("op_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return log.groupBy("op").agg(q.alias("_q")).select(
        "op",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def anomalous_window_volume(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Hourly windows whose change volume is unusual for their hour of day and weekday.

    Every window between the first and last change counts, empty ones as 0.
    The normal volume of an (hour of day, weekday) slot is its median across
    weeks and its spread the scaled median absolute deviation; a window is
    anomalous when it lies more than ``threshold`` spreads from the median.
    """
    log = _log(spark, root)
    counts = change_windows(log).groupBy("start_date").agg(F.count(F.lit(1)).alias("changes"))
    span = log.agg(F.min(floor_hour("op_ts")).alias("lo"), F.max(floor_hour("op_ts")).alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", hours(1))).alias("start_date"))
    volume = grid.join(counts, "start_date", "left").fillna(0, ["changes"]).select(
        "start_date",
        F.hour("start_date").alias("hour_of_day"),
        F.dayofweek("start_date").alias("weekday"),
        F.col("changes").cast("long").alias("changes"),
    )
    slot = Window.partitionBy("hour_of_day", "weekday")
    with_median = volume.withColumn("expected", F.percentile_approx("changes", 0.5, 10_000).over(slot).cast("double"))
    with_mad = with_median.withColumn(
        "spread",
        (F.percentile_approx(F.abs(F.col("changes") - F.col("expected")), 0.5, 10_000).over(slot) * 1.4826).cast("double"),
    )
    score = (F.col("changes") - F.col("expected")) / F.greatest(F.col("spread"), F.lit(1.0))
    return with_mad.withColumn("score", score).withColumn("anomalous", F.abs(F.col("score")) > threshold)
