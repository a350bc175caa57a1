"""Near-duplicate texts by SimHash, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.bktree import Forest, unite
from tablesync.llm.components import components
from tablesync.llm.fingerprints import as_hex, fingerprints
from tablesync.llm.store import read, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_ROWS = 20_000


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: texts whose fingerprints chain together.

    Two fingerprints link when they differ in ``max_bits`` bits or fewer. ``component_id`` is
    the smallest id that can be reached by links, the document's own included. Equal
    fingerprints are reduced to one before any search, so exact copies cost nothing, however
    many there are. Rows that repeat an id are each returned; a null id stays null and joins the
    component of its fingerprint. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    reached = components(links(classes.where("first_id is not null"), max_bits)).withColumnRenamed("node", "first_id")
    ends = saved(
        classes.join(reached, "first_id", "left").select(
            "fingerprint", F.coalesce("component", "first_id").alias("component_id")
        ),
        "classes",
    )
    return prints.join(ends, "fingerprint").select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect whatever ``max_bits`` differing bits connect, by ``first_id``.

    Codes that differ in ``r`` bits agree in one of ``r + 1`` bands of bits at least, so each
    code goes to one shard per band and shards are searched apart. A shard of more than
    ``SHARD_ROWS`` codes is cut again by the bands of its other bits. Each task builds the
    BK-trees of its shards, follows only the edges within the radius and returns one link per
    code at most: a forest that spans the links it found.
    """
    width = 64 // (max_bits + 1)
    bands = [(band * width, width if band < max_bits else 64 - band * width) for band in range(max_bits + 1)]
    entries = classes.select("fingerprint", "first_id", F.explode(F.array(*[_band(i, *b) for i, b in enumerate(bands)])).alias("shard"))
    crowded = saved(entries.groupBy("shard").count().where(F.col("count") > SHARD_ROWS).select("shard", F.lit(True).alias("crowded")), "crowded")
    finer = F.array(*[F.xxhash64("shard", _rest(part, max_bits + 1, bands)) for part in range(max_bits + 1)])
    entries = (
        entries.join(crowded, "shard", "left")
        .select("fingerprint", "first_id", F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("shard"))).alias("shard"))
        .repartition("shard")
    )

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (filled := [part for part in parts if part.num_rows]):
            return
        table = pa.Table.from_batches(filled)
        shard = table["shard"].to_numpy()
        order = np.lexsort((table["fingerprint"].to_numpy(), shard))
        shard = shard[order]
        same = shard[1:] == shard[:-1]
        order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        shard = table["shard"].to_numpy()[order]
        ids = table["first_id"].to_numpy()[order]
        labels = np.arange(len(order))
        for a, b in Forest(shard, table["fingerprint"].to_numpy()[order].view(np.uint64)).within(max_bits):
            unite(labels, a, b)
        linked = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])

    return entries.select("fingerprint", F.col("first_id").cast("bigint"), "shard").mapInArrow(search, "a bigint, b bigint")


def _band(number: int, start: int, width: int):
    value = F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)
    return F.xxhash64(F.lit(number), value)


def _rest(part: int, parts: int, bands: list[tuple[int, int]]):
    """Which band of the fingerprint a shard stands for decides which bits are left to cut."""
    chosen = F.lit(None).cast("bigint")
    for number, band in enumerate(bands):
        bits = [b for b in range(64) if not band[0] <= b < sum(band)]
        share = bits[len(bits) * part // parts : len(bits) * (part + 1) // parts]
        mask = sum(1 << b for b in share)
        value = F.xxhash64(F.lit(part), F.col("fingerprint").bitwiseAND(mask - (1 << 64) if mask >> 63 else mask))
        chosen = F.when(F.col("shard") == _band(number, *band), value).otherwise(chosen)
    return chosen


def group_near_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hex."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", as_hex(F.col("fingerprint")))
