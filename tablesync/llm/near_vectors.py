"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.store import read, saved
from tablesync.llm.vectors import matrix, with_vectors

MIN_COSINE = 0.93
SAMPLE_ROWS = 16_384
ROTATIONS = 40
CODE_BITS, BANDS = 64, 4
MAX_CODE_BITS = 24
_WIDTH = CODE_BITS // BANDS
_BAND_BITS = (1 << _WIDTH) - 1
_FLIPS = np.array([0, *(1 << i for i in range(_WIDTH))], np.int64)
_PAIRS_AT_ONCE = 4_000_000


def learn_rotation(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """A matrix whose products' signs are balanced binary codes that keep near vectors near.

    Fitted on about ``sample_rows`` vectors at most, chosen by hash: the principal directions,
    turned again and again so that the projections come closer to their own signs.
    """
    total = vectors.count()
    share = min(1.0, sample_rows / max(1, total))
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("vec_id").select("vector").toArrow()
    if not rows.num_rows:
        return np.zeros((0, CODE_BITS))
    units = matrix(rows["vector"])
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    size = units.shape[1]
    _, directions = np.linalg.eigh(units.T @ units)
    random = np.random.default_rng(5)
    # Fewer dimensions than bits: further random directions fill the code.
    basis = np.column_stack([directions[:, ::-1][:, :CODE_BITS], random.normal(size=(size, max(0, CODE_BITS - size))) / np.sqrt(size)])
    projected = units @ basis
    turn = np.linalg.qr(random.normal(size=(CODE_BITS, CODE_BITS)))[0]
    for _ in range(ROTATIONS):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return basis @ turn


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors(vec_id, vector, label)``.

    Two vectors link when their labels are equal and their cosine is at least ``min_cosine``.
    ``n_links`` counts the others that a vector links to directly; ``component_id`` is the
    smallest id within reach, its own included. Equal vectors of a label are one row until the
    end, so copies are counted, not compared. A null label links with nothing.
    """
    labelled = saved(vectors.where("label is not null").withColumn("class", F.xxhash64("label", "vector")), "vectors")
    classes = saved(
        labelled.groupBy("label", "class").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("size"), F.first("vector").alias("vector")),
        "classes",
    )
    codes = classes.select("label", "first_id", "vector")
    near = _candidates(codes, learn_rotation(codes.withColumnRenamed("first_id", "vec_id")))
    links = saved(_checked(near, classes, min_cosine), "links")
    both = links.select("a", F.col("size_b").alias("others")).union(links.select("b", "size_a"))
    counts = both.groupBy(F.col("a").alias("first_id")).agg(F.sum("others").alias("others"))
    reached = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    known = saved(
        classes.join(counts, "first_id", "left")
        .join(reached, "first_id", "left")
        .select(
            "label", "class", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
        ),
        "classes",
    )
    return labelled.join(known, ["label", "class"]).select("vec_id", "n_links", "component_id")


def _meet(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``(a, b)`` of the codes that share a bucket, from whole buckets of ``(place, first_id, code)``.

    Near copies share many buckets, but only one of them gives the pair, in the first band that
    brings both together. If their bits differ there, it is the bucket where the higher of the
    flipped bits is 0. Codes with equal bits share a bucket for each flip; these take turns, so
    that a large group of near copies is compared in many tasks.
    """
    if not (filled := [part for part in parts if part.num_rows]):
        return
    table = pa.Table.from_batches(filled)
    place, ids, code = (table[c].to_numpy() for c in ("place", "first_id", "code"))
    band = (place >> _WIDTH) & (BANDS - 1)
    flip = ((code >> (_WIDTH * band)) ^ place) & _BAND_BITS
    order = np.lexsort((code, ids, flip, place))
    place, ids, code, band, flip = place[order], ids[order], code[order].view(np.uint64), band[order], flip[order]
    rows = np.arange(len(place))
    bucket = np.searchsorted(place, place)
    continues = np.append(False, (place[1:] == place[:-1]) & (flip[1:] == flip[:-1]))
    equals = np.maximum.accumulate(np.where(continues, 0, rows))
    # Each entry meets a range of those before it: lower flips of its bucket, then entries of equal bits.
    begins = np.where((flip > 0) & (place & flip == 0), bucket, equals)
    ends = np.where((rows - equals) % len(_FLIPS) == np.searchsorted(_FLIPS, flip), rows, equals)
    partners = ends - begins
    at = 0
    while at < len(place):
        until = max(at + 1, int(np.searchsorted(np.cumsum(partners[at:]), _PAIRS_AT_ONCE, "right")) + at)
        size = partners[at:until]
        a = np.repeat(rows[at:until], size)
        b = np.arange(len(a)) - np.repeat(np.cumsum(size) - size - begins[at:until], size)
        near = np.bitwise_count(code[a] ^ code[b]) <= MAX_CODE_BITS
        a, b = a[near], b[near]
        for earlier in range(BANDS - 1):
            differing = ((code[a] ^ code[b]) >> np.uint64(_WIDTH * earlier)) & np.uint64(_BAND_BITS)
            first = (band[a] <= earlier) | (np.bitwise_count(differing) > 2)
            a, b = a[first], b[first]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])
        at = until


def _candidates(classes: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Pairs ``(a, b)`` whose codes agree in a band up to two bits, and differ in ``MAX_CODE_BITS`` at most.

    Each code enters one table per band under its own bits and under those with any one bit
    flipped; codes two flips apart meet under the code between them.
    """
    def enter(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            code = np.packbits(matrix(part.column("vector")) @ rotation >= 0, axis=1).view(">u8").ravel().astype(np.uint64)
            bands = np.stack([(code >> np.uint64(_WIDTH * b)).astype(np.int64) & _BAND_BITS for b in range(BANDS)], 1)
            keys = (bands[:, :, None] ^ _FLIPS) + (np.arange(BANDS)[:, None] << _WIDTH)
            repeated = np.repeat(np.arange(part.num_rows), BANDS * len(_FLIPS))
            yield pa.RecordBatch.from_arrays(
                [part.column(c).take(pa.array(repeated)) for c in ("label", "first_id")] + [pa.array(code.view(np.int64)[repeated]), pa.array(keys.ravel())],
                ["label", "first_id", "code", "key"],
            )

    label = classes.schema["label"].dataType.simpleString()
    entries = classes.select("label", "first_id", "vector").mapInArrow(enter, f"label {label}, first_id bigint, code bigint, key bigint")
    # The lowest bits of a place are its band and the band's bits, those above are the label's.
    place = F.shiftleft(F.xxhash64("label"), (BANDS * _BAND_BITS).bit_length()).bitwiseOR(F.col("key"))
    places = entries.select(place.alias("place"), "first_id", "code").repartition("place")
    return places.mapInArrow(_meet, "a bigint, b bigint").distinct()


def _checked(pairs: DataFrame, classes: DataFrame, min_cosine: float) -> DataFrame:
    """The pairs whose original vectors, of one label, are near enough, with the sizes of both classes."""
    sides = [classes.select(*(F.col(c).alias(f"{c}_{s}") for c in ("first_id", "label", "size", "vector"))) for s in "ab"]
    joined = pairs.join(sides[0], pairs["a"] == sides[0]["first_id_a"]).join(sides[1], pairs["b"] == sides[1]["first_id_b"])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            a, b = matrix(part.column("vector_a")), matrix(part.column("vector_b"))
            cosine = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
            yield part.select(["a", "b", "size_a", "size_b"]).filter(pa.array(cosine >= min_cosine))

    return joined.where("label_a = label_b").select("a", "b", "size_a", "size_b", "vector_a", "vector_b").mapInArrow(
        run, "a bigint, b bigint, size_a bigint, size_b bigint"
    )


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings. A vector that cannot be compared keeps to itself."""
    table = read(spark, sf_dir, "embeddings")
    found = near_duplicates(with_vectors(table, "vec_id", "embedding", "label"))
    everyone = table.select(F.col("vec_id").cast("bigint"))
    component = F.coalesce("component_id", "vec_id")
    return everyone.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
