"""Find what differs between two copies of a table without comparing all their rows.

Each copy is summed up as a tree of checksums over ranges of its key. The trees are compared
from the top; below a range with equal checksums nothing is looked at again. Only rows in the
smallest ranges that differ are compared one by one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.hashing import row_hash
from tablesync.session import run_dir
from tablesync.sources.tables import save_table

# A smallest range spans 2**10 key values, and each level above it 2**8 ranges of the one below.
RANGE_BITS, LEVEL_BITS, LEVELS = 10, 8, 5


class Comparison(NamedTuple):
    """``differences`` (key, ``only_in_a``, ``only_in_b``), the rows of both copies and how many were compared singly."""

    differences: DataFrame
    rows: int
    compared: int


def checksum_tree(copy: DataFrame, key: str) -> DataFrame:
    """``level, node, rows, checksum`` of ``copy``; level 0 holds the smallest ranges.

    The checksum adds up the hashes of all rows, repeated ones included, in any order. NULL keys
    form a range of their own.
    """
    ranges = copy.groupBy(F.shiftright(key, RANGE_BITS).alias("node")).agg(
        F.count("*").alias("rows"), F.sum(row_hash(copy.columns).cast("decimal(38,0)")).alias("checksum")
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    above = ranges.select(levels, "node", "rows", "checksum").withColumn("node", F.expr(f"shiftright(node, level * {LEVEL_BITS})"))
    tree = above.groupBy("level", "node").agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
    return save_table(tree, run_dir(copy.sparkSession, "checksums"))


def differing_ranges(a: DataFrame, b: DataFrame) -> DataFrame:
    """``node, rows`` of the smallest ranges whose checksums differ between two trees; rows of both copies."""
    both = a.withColumn("side", F.lit(1)).union(b.withColumn("side", F.lit(-1)))
    different = None
    for level in reversed(range(LEVELS)):
        nodes = both.where(F.col("level") == level)
        if different is not None:
            parents = different.select(F.col("node").alias("parent"))
            nodes = nodes.join(parents, F.shiftright("node", LEVEL_BITS).eqNullSafe(F.col("parent")), "left_semi")
        sums = nodes.groupBy("node").agg(
            F.sum(F.col("side") * F.col("rows")).alias("more"), F.sum(F.col("side") * F.col("checksum")).alias("off"), F.sum("rows").alias("rows")
        )
        different = sums.where("more <> 0 or off <> 0").select("node", "rows")
    return different


def compare_copies(a: DataFrame, b: DataFrame, key: str = "id") -> Comparison:
    """Which keys have other rows in ``a`` than in ``b``, and how many rows each has beyond the other.

    Rows are equal if all columns of ``a`` are, NULL being equal to NULL; a row repeated more
    often in one copy counts its surplus there.
    """
    b = b.select(*a.columns)
    trees = checksum_tree(a, key), checksum_tree(b, key)
    ranges = save_table(differing_ranges(*trees), run_dir(a.sparkSession, "ranges"))
    node = F.shiftright(key, RANGE_BITS)
    suspects = a.withColumn("side", F.lit(1)).union(b.withColumn("side", F.lit(-1))).join(ranges, node.eqNullSafe(F.col("node")), "left_semi")
    surplus = suspects.groupBy(*a.columns).agg(F.sum("side").alias("surplus")).where("surplus <> 0")
    differences = surplus.groupBy(key).agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("only_in_a"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("only_in_b")
    )
    rows = sum(tree.where("level = 0").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] for tree in trees)
    return Comparison(differences, rows, ranges.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
