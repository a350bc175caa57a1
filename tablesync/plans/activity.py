"""How changes arrive and cluster: impossible histories, bursts per store, rolling weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.windows import floor_hour
from tablesync.operators.audit import DELETE, INSERT
from tablesync.operators.dedup import dedupe_by_seq, histories
from tablesync.session import apply_conf, run_dir
from tablesync.sources.tables import read_table, save_table

BURST_GAP_SECONDS = 600
WEEK_DAYS = 7
# log2 of the entries of the distinct-count sketches (about 1% error), and the size of the
# quantile sketches (about 0.2% error in rank).
THETA_LG_K, KLL_K = 14, 1600


def _log(spark: SparkSession, root: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, root, "txn_changes")


def impossible_histories(spark: SparkSession, root: str) -> DataFrame:
    """``seq, id, op, fault``: changes that cannot follow those of their id that arrived before.

    ``before_insert``: an update or delete of a row never inserted; ``after_delete``: one of a
    row that was deleted last; ``inserted_again``: an insert of an id used before. Changes are
    taken in order of arrival, since that is what a consumer applying them one by one meets.
    """
    earlier = Window.partitionBy("id").orderBy("captured_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    op = F.col("op")
    seen = histories(_log(spark, root)).select(
        "seq",
        "id",
        "op",
        F.coalesce(F.bool_or(op == INSERT).over(earlier), F.lit(False)).alias("inserted"),
        F.last(F.when(op.isin(INSERT, DELETE), op), ignorenulls=True).over(earlier).alias("last_op"),
    )
    fault = (
        F.when((op == INSERT) & F.col("last_op").isNotNull(), "inserted_again")
        .when((op != INSERT) & ~F.col("inserted"), "before_insert")
        .when((op != INSERT) & (F.col("last_op") == DELETE), "after_delete")
    )
    return seen.select("seq", "id", "op", fault.alias("fault")).where("fault is not null")


def store_change_bursts(spark: SparkSession, root: str, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """``store, started_at, ended_at, changes, ids``: runs of a store's changes without a longer gap.

    Changes within one slice of time no longer than the gap belong to one burst. So bursts are
    found among slices, of which even the busiest store has few, and not among changes.
    """
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    gap = gap_seconds * 1_000_000
    at = F.unix_micros(F.col("op_ts").cast("timestamp"))
    changes = dedupe_by_seq(_log(spark, root)).where("pos_origin is not null").select(F.col("pos_origin").alias("store"), "id", "op_ts", F.floor(at / gap).alias("slice"))
    per_id = changes.groupBy("store", "slice", "id").agg(F.min("op_ts").alias("first"), F.max("op_ts").alias("last"), F.count("*").alias("n"))
    per_id = save_table(per_id, run_dir(spark, "store-changes"))

    in_order = Window.partitionBy("store").orderBy("slice")
    slices = per_id.groupBy("store", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    since = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    starts = slices.withColumn("start", F.when(since.isNull() | (since > gap), F.col("first")))
    bursts = starts.select("store", "slice", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))
    return per_id.join(bursts, ["store", "slice"]).groupBy("store", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("changes"), F.countDistinct("id").alias("ids")
    )


def hourly_summaries(changes: DataFrame) -> DataFrame:
    """One mergeable summary per hour of ``op_ts``: ``hour, ids, lags`` (distinct ids; capture lag in seconds)."""
    lag = F.timestamp_diff("MICROSECOND", F.col("op_ts"), F.col("captured_at")) / 1e6
    return dedupe_by_seq(changes).groupBy(floor_hour("op_ts").alias("hour")).agg(
        F.theta_sketch_agg("id", THETA_LG_K).alias("ids"), F.kll_sketch_agg_double(lag, KLL_K).alias("lags")
    )


def weekly_overlap(summaries: DataFrame) -> DataFrame:
    """``day, ids, ids_in_both, p50, p90`` of the week ending with each day, from hourly summaries alone.

    ``ids_in_both`` estimates the ids that also changed in the week before. Its error grows with
    the ids of both weeks together.
    """
    days = summaries.groupBy(F.to_date("hour").alias("date")).agg(F.theta_union_agg("ids", THETA_LG_K).alias("ids"), F.kll_merge_agg_double("lags", KLL_K).alias("lags"))
    ends = F.explode(F.sequence("date", F.date_add("date", 2 * WEEK_DAYS - 1))).alias("day")
    this_week = F.col("day") < F.date_add("date", WEEK_DAYS)
    weeks = days.select("date", ends, "ids", "lags").groupBy("day").agg(
        F.theta_union_agg(F.when(this_week, F.col("ids")), THETA_LG_K).alias("now"),
        F.theta_union_agg(F.when(~this_week, F.col("ids")), THETA_LG_K).alias("before"),
        F.kll_merge_agg_double(F.when(this_week, F.col("lags")), KLL_K).alias("lags"),
    )
    span = summaries.agg(F.to_date(F.min("hour")).alias("first"), F.to_date(F.max("hour")).alias("last"))
    span = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = F.kll_sketch_get_n_double("lags") > 0

    def quantile(rank: float):
        return F.when(filled, F.kll_sketch_get_quantile_double("lags", F.lit(rank)))

    return span.join(weeks, "day", "left").select(
        "day",
        F.coalesce(F.theta_sketch_estimate("now"), F.lit(0)).cast("double").alias("ids"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("double").alias("ids_in_both"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
    )


def approx_weekly_overlap(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Distinct changed ids, their overlap with the week before, and capture lag, for every rolling week.

    The hourly summaries are stored at ``summaries`` (a new folder), where later questions about
    any range of hours can read them instead of the log.
    """
    return weekly_overlap(save_table(hourly_summaries(_log(spark, root)), summaries or run_dir(spark, "hourly-summaries")))
