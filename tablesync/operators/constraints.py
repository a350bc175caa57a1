"""Constraint checks of the operational table, reporting violating rows.

The source rejects a statement that breaks a constraint; here every staged row
is checked and each broken rule reported, so bad rows can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.schema import MAX_TEXT, STATUSES

RULES = (
    "id_null",
    "id_unique",
    "customer_id_null",
    "status_null",
    "status_enum",
    "customer_id_length",
    "pos_origin_length",
    "pos_destination_length",
)


def check_constraints(rows: DataFrame, group: str = "file", row_key: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per (row, broken rule): ``*row_key, rule``.

    ``id_unique`` flags ids repeated within the same ``group`` (a staged file).
    Lengths count Unicode characters; status values must match exactly.
    """
    # Rows without an id are spread by their own key: they repeat nothing.
    spread = F.when(F.col("id").isNull(), F.xxhash64(*row_key))
    rows = rows.withColumn("_repeats", F.count(F.lit(1)).over(Window.partitionBy(group, "id", spread)))
    repeats = F.col("_repeats")
    checks = {
        "id_null": F.col("id").isNull(),
        "id_unique": F.col("id").isNotNull() & (repeats > 1),
        "customer_id_null": F.col("customer_id").isNull(),
        "status_null": F.col("last_status").isNull(),
        "status_enum": F.col("last_status").isNotNull() & ~F.col("last_status").isin(*STATUSES),
        "customer_id_length": F.char_length("customer_id") > MAX_TEXT,
        "pos_origin_length": F.char_length("pos_origin") > MAX_TEXT,
        "pos_destination_length": F.char_length("pos_destination") > MAX_TEXT,
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return rows.select(*row_key, F.explode(broken).alias("rule"))
