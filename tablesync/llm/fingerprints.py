"""SimHash fingerprints of word shingles.

A fingerprint has a bit set where more than half of the text's shingle hashes have it
set, so texts that share most of their shingles differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm import batches

HASH_SEED = 42


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One ``(id, fingerprint)`` per row of ``docs``; the fingerprint is a signed 64-bit number.

    Texts are lower-cased in A-Z and cut at ASCII white space. Repeated shingles count each
    time. A text of fewer words than a shingle is hashed whole; a null text or one without
    words has fingerprint zero. Other columns are left out.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "text"):
            found = _fingerprints(batches.texts(batch, "text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint bigint"
    )


def as_hex(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    result = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_digest
    for row, text in enumerate(texts):
        words = text.encode("utf-8").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        stops = ends[min(shingle, len(words)) - 1 :].tolist()
        hashes = b"".join([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, stops)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority = 2 * bits.sum(0, dtype=np.int64) > len(starts)
        result[row] = int.from_bytes(np.packbits(majority).tobytes(), "big")
    return result
