"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.store import read, saved
from tablesync.llm.vectors import matrix, with_vectors

NEIGHBOURS = 20
TABLES, PROJECTIONS, WIDTH, PROBES = 8, 6, 1.6, 80
EXPECTED_DISTANCE = 1.05
LENGTH_GROUPS = 2  # for each halving of the length
INDEX_ROWS, QUERY_ROWS = 16_384, 128
_STEPS = np.arange(-2, 3)
_HALF_PROBES = 96


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` others of largest inner product for each query.

    ``vectors`` has ``vec_id, vector``; queries are the rows that ``is_query`` selects, and a row
    never finds itself. The index is dealt into parts of about ``INDEX_ROWS`` vectors and the
    queries into blocks of about ``QUERY_ROWS``; each task searches one part for one block, so
    tasks stay equal however alike the vectors are. The best ``k`` of every part meet in the end.
    Equal scores go to the smaller id.
    """
    vectors = saved(vectors.withColumn("is_query", is_query), "vectors")
    total, queries = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    parts, blocks = max(1, round(total / INDEX_ROWS)), max(1, round(queries / QUERY_ROWS))
    deal = F.xxhash64("vec_id")
    part, block = F.pmod(deal, F.lit(parts)), F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(blocks))
    index = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = vectors.where("is_query").select("vec_id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"))

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, rows = table["vec_id"].to_numpy(), matrix(table["vector"])
        found = search(ids[~asks], rows[~asks], ids[asks], rows[asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    best = index.union(asked).groupBy("part", "block").applyInArrow(run, "query_id bigint, vec_id bigint, score double")
    # Each part returns k rows a query at most: the merge keeps the k greatest of them.
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v"))))
    ranked = best.groupBy("query_id").agg(F.slice(order, 1, k).alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.v").alias("vec_id"), (-F.col("hit.s")).alias("score"))


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, neighbours and exact scores, ``k`` a query at most.

    Vectors of like length are searched together, so that a few long ones do not push all
    others to one distance from every query.
    """
    if not len(ids) or not len(query_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    norms = np.linalg.norm(rows, axis=1)
    group = np.floor(LENGTH_GROUPS * np.log2(norms.max() / norms)).astype(int)
    units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    marked = np.zeros((len(queries), len(rows)), bool)
    for members in np.split(np.argsort(group, kind="stable"), np.flatnonzero(np.diff(np.sort(group))) + 1):
        marked[:, members] = _near(rows[members], norms[members], units, ids[members] != query_ids[:, None], k)
    out = []
    for query, vector, near in zip(query_ids, queries, marked):
        near = np.flatnonzero(near & (ids != query))
        score = rows[near] @ vector
        if len(near) > k:
            least = np.partition(score, len(score) - k)[-k]
            near, score = near[score >= least], score[score >= least]
        best = np.lexsort((ids[near], -score))[:k]
        out.append((np.full(len(best), query), ids[near[best]], score[best]))
    return tuple(np.concatenate(column) for column in zip(*out))


def _near(rows: np.ndarray, norms: np.ndarray, units: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """For each query, which rows its buckets hold: ``k`` of the ``others`` at least, if there are as many.

    Vectors get one more component that lifts them all to the length of the longest, and all are
    scaled to length one; then the largest inner product has the smallest distance. A query that
    has found too few vectors goes on to less likely buckets, and in the end to all vectors.
    """
    if len(rows) <= k:
        return np.ones(others.shape, bool)
    top = norms.max()
    lifted = np.column_stack([rows, np.sqrt(np.maximum(top**2 - norms**2, 0))]) / top
    asked = np.column_stack([units, np.zeros(len(units))])
    random = np.random.default_rng(11)
    tables = []
    for _ in range(TABLES):
        directions = random.normal(size=(lifted.shape[1], PROJECTIONS)) / WIDTH
        shift = random.uniform(size=PROJECTIONS)
        base = random.integers(1, 1 << 62, PROJECTIONS) | 1
        keys = np.floor(lifted @ directions + shift).astype(np.int64) @ base
        order = np.argsort(keys, kind="stable")
        tables.append((asked @ directions + shift, base, keys[order], order))
    marked = np.zeros(others.shape, bool)
    wanted = np.minimum(k, others.sum(1))
    short, most = np.flatnonzero(wanted), PROBES
    while len(short) and most <= _HALF_PROBES**2:
        for places, base, keys, order in tables:
            probes = _probes(places[short], base, most)
            low = np.searchsorted(keys, probes, "left").ravel()
            size = np.searchsorted(keys, probes, "right").ravel() - low
            hit = np.flatnonzero(size)
            spread = np.arange(size[hit].sum()) + np.repeat(low[hit] - np.cumsum(size[hit]) + size[hit], size[hit])
            marked[short[np.repeat(hit // probes.shape[1], size[hit])], order[spread]] = True
        short = short[(marked[short] & others[short]).sum(1) < wanted[short]]
        most *= 8
    marked[short] = True
    return marked


def _probes(places: np.ndarray, base: np.ndarray, most: int) -> np.ndarray:
    """Keys of the ``most`` buckets in which a near vector most likely lies, for each query.

    The difference of two projections is normal, so a neighbour's chance to fall some steps
    aside is known for each projection, and the chances multiply. The likeliest
    combinations of each half of the projections are combined in turn.
    """
    inside = places - np.floor(places)
    spread = EXPECTED_DISTANCE / WIDTH
    edges = np.concatenate([_STEPS, [_STEPS[-1] + 1]]) - inside[..., None]
    below = 0.5 * (1 + _erf(edges / spread / math.sqrt(2)))
    chance = np.log(np.maximum(np.diff(below, axis=2), 1e-12))
    moves = _STEPS * base[:, None]
    halves = []
    for columns in np.array_split(np.arange(places.shape[1]), 2):
        total, key = np.zeros((len(places), 1)), np.zeros((len(places), 1), np.int64)
        for column in columns:
            total = (total[:, :, None] + chance[:, None, column]).reshape(len(places), -1)
            key = (key[:, :, None] + moves[column]).reshape(len(places), -1)
            total, key = _likeliest(total, key, _HALF_PROBES)
        halves.append((total, key))
    (a, first), (b, second) = halves
    total = (a[:, :, None] + b[:, None]).reshape(len(places), -1)
    _, key = _likeliest(total, (first[:, :, None] + second[:, None]).reshape(len(places), -1), most)
    return key + (np.floor(places).astype(np.int64) @ base)[:, None]


def _likeliest(total: np.ndarray, key: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    if total.shape[1] <= most:
        return total, key
    chosen = np.argpartition(-total, most, axis=1)[:, :most]
    return np.take_along_axis(total, chosen, 1), np.take_along_axis(key, chosen, 1)


_erf = np.vectorize(math.erf)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id among all embeddings."""
    return nearest(with_vectors(read(spark, sf_dir, "embeddings"), "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
