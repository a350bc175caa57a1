"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` but the smallest of each component.

    ``component`` is the smallest node that can be reached. Nodes are moved towards their
    smallest neighbour in alternating passes: first the larger neighbours of each node, then
    the smaller ones, until every component is a star. Each pass reduces the neighbours to one
    minimum per node before it joins them back, and both sides of the join are plain tables,
    so the neighbours of a node with very many links are spread over tasks. Links with a null
    end and links of a node to itself have no effect.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = saved(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "least")
        large = saved(
            both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct(),
            "links",
        )
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = saved(moved.union(least).distinct(), "links")
