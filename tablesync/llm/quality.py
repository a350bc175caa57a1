"""A text quality classifier: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import batches
from tablesync.llm.store import read, saved

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "marks", "symbols", "high_bytes", "line_breaks",
    "distinct_words", "repeats", "distinct_lines", "marked_words",
)
SAMPLE_ROWS = 50_000
FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
_UPPER, _LOWER, _DIGITS = (list(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
_MARKS, _SYMBOLS = (list(x) for x in (b".,;:!?'\"()-", b"#$%&*|<>{}[]=+~^_@/\\"))


class Model(NamedTuple):
    """What scoring needs; ``steps`` and ``levels`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray


def statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``(doc_id, stats)`` and the columns to ``keep``: the ``STATISTICS`` of each whole text; a null text counts as empty."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "text"):
            rows = np.array([_describe(text.encode()) for text in batches.texts(batch, "text").to_pylist()])
            stats = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, len(STATISTICS), dtype=np.int32)), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", *keep)] + [stats], ["doc_id", *keep, "stats"])

    kept = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *keep)
    return texts.mapInArrow(run, f"doc_id bigint{kept}, stats array<double>")


def _describe(text: bytes) -> tuple[float, ...]:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    size, n = max(1, len(text)), max(1, len(words))
    upper, lower = counts[_UPPER].sum(), counts[_LOWER].sum()
    return (
        np.log1p(len(words)),
        min(50.0, len(text) / n),
        upper / max(1, upper + lower),
        counts[_DIGITS].sum() / size,
        counts[_MARKS].sum() / n,
        counts[_SYMBOLS].sum() / n,
        counts[128:].sum() / size,
        counts[10] / n,
        len(set(words)) / n**0.8,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines),
        sum(not word[-1:].isalnum() and word[-1] < 128 for word in words) / n,
    )


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | float:
    """Fit ``labelled(doc_id, stats, quality)``; the only label there is, or 1 without any, unless both occur.

    The ridge weights come from about ``sample_rows`` labelled rows at most, chosen by hash.
    Every task sums the normal equations of its rows, so only those sums reach the driver. A
    fifth of the rows is left out of them, and calibrates the scores.
    """
    labelled = labelled.where("doc_id is not null and quality in (0, 1)")
    share = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0
    moments = [f(F.col("stats")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    total, good, *moments = labelled.agg(F.count("*"), F.sum("quality"), *moments).first()
    if not total or good in (0, total):
        return float(not total or good > 0)
    mean, scale = np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < sample_rows / total * (1 << 20))

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((FEATURES + 1, FEATURES + 2))
        for part in parts:
            features = _features(_matrix(part), mean, scale)
            gram += features.T @ np.column_stack([features, part.column("quality").to_numpy().astype(float)])
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()])], ["gram"])

    parts = sample.where(~share).select("stats", "quality").repartition(16).mapInArrow(sums, "gram binary").collect()
    gram = sum(np.frombuffer(row.gram).reshape(FEATURES + 1, FEATURES + 2) for row in parts)
    weights = np.linalg.solve(gram[:, :-1] + RIDGE * max(1.0, gram[-1, -2]) * np.eye(FEATURES + 1) / FEATURES, gram[:, -1])
    raw = Model(mean, scale, weights, np.array([]), np.array([]))
    bins = (
        score(labelled.where(share), raw, "quality")
        .groupBy(F.round("score", 2).alias("at"))
        .agg(F.count("*").alias("n"), F.avg("quality").alias("level"))
        .orderBy("at")
        .collect()
    )
    if not bins:
        return raw._replace(steps=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    steps, sizes, levels = (np.array([float(row[i]) for row in bins]) for i in range(3))
    return raw._replace(steps=steps, levels=_isotonic(levels, sizes))


def score(stats: DataFrame, model: Model | float, *keep: str) -> DataFrame:
    """``(doc_id, score)`` and the columns to ``keep``. A number as the model is every text's score."""
    if isinstance(model, float):
        return stats.select("doc_id", *keep, F.lit(model).alias("score"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = _features(_matrix(part), model.mean, model.scale) @ model.weights
            if len(model.steps):
                found = np.interp(found, model.steps, model.levels)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("doc_id", *keep)] + [pa.array(found)], ["doc_id", *keep, "score"])

    kept = "".join(f", {c} {stats.schema[c].dataType.simpleString()}" for c in keep)
    return stats.select("doc_id", "stats", *keep).mapInArrow(run, f"doc_id bigint{kept}, score double")


def _matrix(part: pa.RecordBatch) -> np.ndarray:
    return part.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))


def _features(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(size=(len(STATISTICS), FEATURES)) / KERNEL_WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip((stats - mean) / scale, -8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(stats))])


def _isotonic(levels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The rising steps nearest to ``levels``: neighbours that fall are averaged."""
    blocks: list[list[float]] = []
    for level, size in zip(levels, sizes):
        blocks.append([level, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            high, low = blocks.pop(-2), blocks.pop()
            weight = high[1] + low[1]
            blocks.append([(high[0] * high[1] + low[0] * low[1]) / weight, weight, high[2] + low[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def classify(docs: DataFrame, labels: DataFrame, learn_from: Column, *keep: str) -> DataFrame:
    """``(doc_id, score)`` and the columns to ``keep`` for every row of ``docs``, learning from the labels that ``learn_from`` selects.

    The score is the estimated chance that the text has quality label 1. Rows that repeat an
    id are each scored by their own text; empty and null texts are scored like any other. An
    empty table of labels gives score 1 throughout.
    """
    stats = saved(statistics(docs, *keep), "statistics")
    known = labels.where(learn_from).select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))
    return score(stats, fit(saved(stats.join(known, "doc_id"), "labelled")), *keep)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of the ids, by checksum, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = classify(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
