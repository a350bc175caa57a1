"""Apply many merges in order in one Spark job, by folding the history of each id.

Applying N windows one after another is N merge jobs. But an upsert only compares rows
with the same id, and a delete only asks whether a row's customer was deleted while the
row was in scope. So each id can be followed on its own: its stored rows and batch rows
meet in one group, and the batch rows are merged in their order. How long a row lasts is
known before that, since it depends on its own customer and ``created_at`` alone; a hot
customer therefore never gathers its rows in one task.

Each merge has a position ``at``, of any type that can be ordered, and a scope
``[scope_from, scope_to]``: it only matches, or deletes, rows created in it. At equal
positions a delete comes after the upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_end(rows: DataFrame, deletes: DataFrame | None, since: str | None = None) -> DataFrame:
    """Add ``_gone_at``: the first delete that takes the row, from ``since`` on; NULL if none does."""
    if deletes is None:
        return rows.withColumn("_gone_at", F.lit(None))
    of_customer = deletes.groupBy("customer_id").agg(F.collect_set(F.struct("at", "scope_from", "scope_to")).alias("_deletes"))

    def takes(delete: Column) -> Column:
        in_scope = F.col("created_at").between(delete["scope_from"], delete["scope_to"])
        return in_scope if since is None else in_scope & (delete["at"] >= F.col(since))

    first = F.array_min(F.transform(F.filter("_deletes", takes), lambda delete: delete["at"]))
    return rows.join(of_customer, "customer_id", "left").withColumn("_gone_at", first).drop("_deletes")


def _merged(state: Column, merge: Column) -> Column:
    """An id's rows after one batch row: strictly newer versions win, an unmatched row is added."""
    present = F.filter(state, lambda row: row["_gone_at"].isNull() | (row["_gone_at"] >= merge["at"]))

    def in_scope(row: Column) -> Column:
        return F.coalesce(row["created_at"].between(merge["scope_from"], merge["scope_to"]), F.lit(False))

    def newest(row: Column) -> Column:
        return F.when(in_scope(row) & (merge["row"]["updated_at"] > row["updated_at"]), merge["row"]).otherwise(row)

    return F.when(F.exists(present, in_scope), F.transform(present, newest)).otherwise(F.concat(present, F.array(merge["row"])))


def apply_in_order(rows: DataFrame, batches: DataFrame, columns: list[str], deletes: DataFrame | None = None) -> DataFrame:
    """``rows`` after every merge in ``batches`` and every delete in ``deletes``, in the order of ``at``.

    ``batches`` holds ``columns, at, scope_from, scope_to`` with one row per id and position;
    ``deletes`` holds ``customer_id, at, scope_from, scope_to``. Rows without an id match nothing.
    """
    place = ["at", "scope_from", "scope_to"]
    batches = _with_end(batches.select(*columns, *place), deletes, since="at")
    gone = batches.schema["_gone_at"].dataType if deletes is not None else batches.schema["at"].dataType
    row = F.struct(*columns, F.col("_gone_at").cast(gone).alias("_gone_at"))
    stored = _with_end(rows.select(*columns), deletes).select("id", row.alias("row"))
    merges = batches.select("id", F.struct(*place, row.alias("row")).alias("merge"))
    histories = (
        stored.unionByName(merges, allowMissingColumns=True)
        .where("id is not null")
        .groupBy("id")
        .agg(F.collect_list("row").alias("rows"), F.array_sort(F.collect_list("merge")).alias("merges"))
    )
    folded = histories.select(F.explode(F.aggregate("merges", F.col("rows"), _merged)).alias("row"))
    without_id = stored.where("id is null").select("row").union(merges.where("id is null").select("merge.row"))
    return folded.union(without_id).where("row._gone_at is null").select(*(f"row.{c}" for c in columns))
