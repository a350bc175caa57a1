"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.llm import batches, word_tokens
from tablesync.llm.store import read

SEQUENCE_TOKENS = 1024
RANK_FILE = "byte_bpe_50k.tiktoken"
SEPARATOR_ID = 2
BLOCK_DOCUMENTS = 8192


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID
) -> DataFrame:
    """``(doc_id, piece, start, length, tokens)``: each document's ids, cut where they exceed ``capacity``.

    A document is its text's token ids and then ``separator``; a null text counts as empty.
    Only the first piece may be shorter than ``capacity``. ``tokens`` holds the ids as unsigned
    32-bit little-endian numbers, ready for a training file.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "text"):
            ids, ends = word_tokens.encode(batches.texts(batch, "text"), rank_file)
            ids = np.insert(ids, ends, separator).astype("<u4")
            totals = np.diff(ends, prepend=0) + 1
            counts = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = (totals - 1) % capacity + 1
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            edges = np.concatenate([[0], np.cumsum(length) * 4])
            tokens = pa.Array.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens],
                ["doc_id", "piece", "start", "length", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    )


def pack(pieces: DataFrame, blocks: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Pieces are dealt by hash over ``blocks`` groups of similar size that are packed apart, so
    the number of blocks grows with the corpus and each costs a few open sequences at most.
    Within a block, longer pieces go first, and each goes where the sum of squared counts of
    open sequences per remaining gap becomes smallest: this keeps the gaps varied, so that
    later pieces find one that they fill. Every other column is kept.
    """
    kept = [field for field in pieces.schema if field.name not in ("sequence_id", "offset")]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = [field.name for field in kept]

    def run(table: pa.Table) -> pa.Table:
        block = table["_block"][0].as_py()
        table = table.select(names).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(table["length"].to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array((block << 32) + sequence)).append_column("offset", pa.array(offset))

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, blocks)))
    return pieces.select(*names).withColumn("_block", block).groupBy("_block").applyInArrow(run, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each length, in the order given."""
    open_counts = np.zeros(capacity + 1, np.int64)  # by gap
    open_sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i, length in enumerate(lengths.tolist()):
        gap = capacity
        if length < capacity:
            # Taking one of n sequences with a gap changes n*n by 1 - 2n; adding one to m by 2m + 1.
            with_gap = open_counts[length:capacity]
            change = 1 - 2 * with_gap
            change[1:] += 2 * open_counts[1 : capacity - length] + 1
            change[with_gap == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * open_counts[capacity - length] + 1:
                gap = length + best
        if gap == capacity:
            chosen, used = used, used + 1
        else:
            chosen = open_sequences[gap].pop()
            open_counts[gap] -= 1
        if gap > length:
            open_sequences[gap - length].append(chosen)
            open_counts[gap - length] += 1
        sequence[i], offset[i] = chosen, capacity - gap
    return sequence, offset


def pack_documents(docs: DataFrame, with_tokens: bool = False) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with a checksum of its ids.

    ``with_tokens`` adds the ids themselves, as ``token_pieces`` describes them: a sequence is
    its pieces' ``tokens`` in the order of their ``offset``.
    """
    pieces = token_pieces(docs, f"{word_tokens.tokenizer_folder()}/{RANK_FILE}")
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), *(["tokens"] if with_tokens else []))
    return pack(checked, docs.count() // BLOCK_DOCUMENTS)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read(spark, sf_dir, "documents"))
