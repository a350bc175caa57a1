"""Stream landed change-file lines into the replicas.

Lines are checked against the declared schema once, as they come, and staged with their typed
values or the reason why they cannot be loaded. A second stream reads the staged lines: Spark's
streaming state holds the newest row of each id (greatest ``updated_at``, then file, then line
number; NULL lowest), and after each batch only ids it touched are merged into the stored
replica. The merge uses the key alone, so the result does not depend on the order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.windows import DEFAULT_OFFSET_HOURS, hours
from tablesync.operators.dedup import latest_per_key
from tablesync.operators.merge import LOOKBACK
from tablesync.plans.catchup import merge_in_order
from tablesync.plans.sync import replica_store
from tablesync.schema import TXN, TXN_HD
from tablesync.session import apply_conf, run_dir
from tablesync.sources import ndjson
from tablesync.sources.replica import ReplicaStore
from tablesync.sources.tables import read_table, run_available, save_table, stream_table
from tablesync.streaming.merge import delete_customers, merge_versions, streamed_replica

STAGED = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("reason", T.StringType()),
        *TXN.fields,
    ]
)


def checked_lines(lines: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """The lines of ``feeds`` with their typed values, or the ``reason`` why they cannot be loaded."""
    wanted = lines.where(ndjson.file_parts(F.col("file"))[1].isin(*feeds))
    return ndjson.validate_change_files(wanted).withColumnRenamed("_reason", "reason").select(*STAGED.fieldNames())


def rejected(staged: DataFrame) -> DataFrame:
    """``file, line_no, reason`` of the lines that were set aside."""
    return staged.where("reason is not null").select("file", "line_no", "reason")


def newest_rows(staged: DataFrame) -> DataFrame:
    """The newest staged row per id; rows without an id are kept once per distinct content."""
    content = F.when(F.col("id").isNull(), F.sha2(F.to_json(F.struct(*TXN.fieldNames())), 256))
    newest = F.max(F.struct("updated_at", "file", "line_no", F.struct(*TXN.fieldNames()).alias("row")))
    return staged.groupBy("id", content.alias("content")).agg(newest.alias("newest")).select("newest.row.*")


def merge_staged(spark: SparkSession, root: str, work: str, replica: str, schema: T.StructType, feeds: tuple[str, ...], files_per_batch: int | None) -> DataFrame:
    """Stage the lines of ``feeds`` and merge the rows of the first one; tombstones of the others follow.

    Checking lines takes most of the time, so they are spread over all cores first.
    """
    lines = stream_table(spark, root, "change_files", files_per_batch).repartition(spark.sparkContext.defaultParallelism)
    run_available(checked_lines(lines, feeds).writeStream.format("parquet").option("path", f"{work}/staged"), f"{work}/checked")

    store = streamed_replica(spark, root, replica, schema, f"{work}/replica")
    valid = F.col("reason").isNull()
    rows = spark.readStream.schema(STAGED).parquet(f"{work}/staged").where(valid & (F.col("feed") == feeds[0]))
    merged = newest_rows(rows).writeStream.outputMode("update").foreachBatch(lambda batch, _: merge_versions(store, batch))
    run_available(merged, f"{work}/merged")
    if len(feeds) > 1:
        delete_customers(store, staged_lines(spark, work).where(valid & F.col("feed").isin(*feeds[1:])))
    return store.read().select(*schema.fieldNames())


def staged_lines(spark: SparkSession, work: str) -> DataFrame:
    """All lines that a file stream has staged below ``work``."""
    return spark.read.schema(STAGED).parquet(f"{work}/staged")


def stream_files_soft_delete(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Upsert every valid line of the transactions feed into the soft-delete replica by id.

    Run again with the same ``work`` folder, it reads only lines that have come since.
    """
    apply_conf(spark)
    return merge_staged(spark, root, work or run_dir(spark, "stream-files"), "txn_replica", TXN, (ndjson.FEED_TRANSACTIONS,), files_per_batch)


def stream_files_hard_delete(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the transactions-hd feed into the hard-delete replica, then apply its tombstones."""
    apply_conf(spark)
    feeds = (ndjson.FEED_TRANSACTIONS_HD, ndjson.FEED_ARCHIVE)
    return merge_staged(spark, root, work or run_dir(spark, "stream-files-hd"), "txn_replica_hd", TXN_HD, feeds, files_per_batch)


def file_scopes(landings: DataFrame) -> DataFrame:
    """``file, at, scope_from, scope_to``: each file's turn and the rows that its window may match."""
    _, _, label = ndjson.file_parts(F.col("file"))
    hour = F.try_to_timestamp(label, F.lit("yyyyMMddHH")).cast("timestamp_ntz") + hours(DEFAULT_OFFSET_HOURS)
    first, last = (F.try_to_timestamp(F.split_part(label, F.lit("_"), F.lit(i)), F.lit("yyyyMMdd")).cast("timestamp_ntz") for i in (1, 2))
    ranged = label.contains("_")
    return landings.select(
        "file",
        F.struct("landed_at", "file").alias("at"),
        (F.when(ranged, first).otherwise(hour) - F.lit(LOOKBACK)).alias("scope_from"),
        F.when(ranged, last).otherwise(hour + hours(1)).alias("scope_to"),
    )


def replay_landed_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply the hard-delete files to their replica one after another, in the order they landed.

    Landing notices are the stream: each batch of them brings in its files' lines, and the
    stored replica changes in one commit that also records the batch, so a restart with the
    same ``work`` folder neither skips nor repeats a file. Files landing late see, and may
    bring back, what files of later windows left. Invalid lines are set aside with their reason.
    """
    apply_conf(spark)
    root, work = root.rstrip("/"), work or run_dir(spark, "replay-files")
    store = replica_store(spark, root, "txn_replica_hd", TXN_HD, f"{work}/replica")
    feeds = (ndjson.FEED_TRANSACTIONS_HD, ndjson.FEED_ARCHIVE)

    def on_batch(landings: DataFrame, batch_id: int) -> None:
        progress = store.manifest().progress
        if progress.get("landings_batch", -1) >= batch_id:
            return
        scopes = file_scopes(landings.where(ndjson.file_parts(F.col("file"))[1].isin(*feeds)))
        reach = scopes.agg(F.min("scope_from"), F.max("scope_to")).first()
        if reach[0] is None:
            return
        lines = read_table(landings.sparkSession, root, "change_files").join(scopes.select("file"), "file", "left_semi")
        folder = run_dir(spark, "landed-lines")
        checked = save_table(checked_lines(lines, feeds), folder)
        valid = checked.where("reason is null")
        rows = latest_per_key(valid.where(F.col("feed") == feeds[0]), ["id", "file"], ["updated_at", "line_no"])
        deletes = valid.where((F.col("feed") == feeds[1]) & F.col("customer_id").isNotNull()).select("file", "customer_id").distinct()
        done = {"landings_batch": batch_id, "checked_lines": [*progress.get("checked_lines", []), folder]}
        merge_in_order(store, rows.join(scopes, "file"), tuple(reach), deletes.join(scopes, "file"), done)

    run_available(stream_table(spark, root, "file_landings").writeStream.foreachBatch(on_batch), f"{work}/checkpoint")
    return store.read()


def lines_not_replayed(spark: SparkSession, store: ReplicaStore) -> DataFrame:
    """The invalid lines that ``replay_landed_files`` set aside for the replica ``store``."""
    folders = store.manifest().progress.get("checked_lines", [])
    return rejected(spark.read.schema(STAGED).parquet(*folders) if folders else spark.createDataFrame([], STAGED))
