"""Byte-pair encoding as a stream with bounded lookahead, and decoding as a state machine.

A merge can only reach across the end of a token if an earlier merge made the symbol that
touches it, so what follows a token can change it only through a chain of ever earlier
merges. The longest such chain in the merge list bounds how far ahead the encoder must look.
It therefore works in a window: once the lookahead is full, the tokens before it are final.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import unicodedata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import batches, pretokens
from tablesync.llm.store import read
from tablesync.llm.word_tokens import tokenizer_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 100_000
SLICE_BYTES = 4 << 20


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next free one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    symbols = {byte: chr(byte) for byte in plain}
    hidden = [byte for byte in range(256) if byte not in symbols]
    return [symbols.get(byte) or chr(256 + hidden.index(byte)) for byte in range(256)]


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.normalises = spec["normalizer"] is not None
        self.cut = "bare" if self.normalises else "spaced"
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: token for token, i in {**self.vocabulary, **self.special}.items()}
        self.joins_bytes = (spec["decoder"] or {}).get("type") == "ByteLevel"
        self.lookahead = lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, self.vocabulary), default=1))
        self._symbols = byte_symbols()
        known = {symbol: byte for byte, symbol in enumerate(self._symbols)}
        self.token_bytes = {i: bytes(known[c] for c in token) for i, token in self.tokens.items()} if self.joins_bytes else {}
        self._known: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token."""
        found = self._known.get(word)
        if found is None:
            symbols = [self._symbols[byte] for byte in word.encode("utf-8")]
            symbols[-1] += self.word_end
            found = [self.vocabulary[token] for token in self.stream(symbols)]
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            if len(word) < 64:
                self._known[word] = found
        return found

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a stream of symbols, each as soon as nothing that follows can change it."""
        waiting: list[str] = []
        for symbol in symbols:
            waiting.append(symbol)
            if len(waiting) >= self.window:
                stable = len(waiting) - self.lookahead
                done = 0
                for token in self._merged(waiting):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                del waiting[:done]
        yield from self._merged(waiting)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges by rank, the leftmost of equal ones first."""
        parts, rank, never = list(symbols), self.ranks.get, len(self.ranks)
        order = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while order and (best := min(order)) < never:
            at = order.index(best)
            parts[at] += parts.pop(at + 1)
            del order[at]
            if at:
                order[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(order):
                order[at] = rank((parts[at], parts[at + 1]), never)
        return parts

    def normalised(self, text: str) -> str:
        if not self.normalises:
            return text
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text ends in it."""
        segments, marks, owners = [], [], []  # ordinary text, then the special token after it (or -1)
        for row, text in enumerate(texts):
            parts = self._special_pattern.split(text) if self._special_pattern and "<|" in text else [text]
            for at in range(0, len(parts), 2):
                segments.append(self.normalised(parts[at]))
                marks.append(self.special[parts[at + 1]] if at + 1 < len(parts) else -1)
                owners.append(row)
        pieces = pretokens.split(pa.array(segments, pa.string()), self.cut)
        words = [self.encode_word(word) for word in pieces.words.to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter((i for word in words for i in word), np.int32, int(lengths.sum()))
        per_piece = lengths[pieces.codes]
        ids = batches.ragged_take(flat, (np.cumsum(lengths) - lengths)[pieces.codes], per_piece)
        ends = np.concatenate([[0], np.cumsum(per_piece)])[pieces.row_ends]
        marked = np.array(marks, np.int64) >= 0
        ids = np.insert(ids, ends[marked], np.array(marks, np.int32)[marked])
        ends = ends + np.cumsum(marked)
        return ids, ends[np.searchsorted(np.array(owners), np.arange(len(texts)), side="right") - 1] if len(texts) else ends

    def decoded(self, ids: Iterable[int]) -> str:
        """The text of the ids."""
        machine = Decoder(self)
        return machine.feed(ids) + machine.end()


class Decoder:
    """Turns ids into text as they come; its state is the bytes of an unfinished character."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._begun = tokenizer, False
        self._text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The text that the next ids complete, one or many."""
        if self._tokenizer.joins_bytes:
            return self._text.decode(b"".join(map(self._tokenizer.token_bytes.__getitem__, ids)))
        text = " ".join(map(self._tokenizer.tokens.__getitem__, ids))  # tokens are shown as they are
        blank, self._begun = " " if self._begun and text else "", self._begun or bool(text)
        return blank + text

    def end(self) -> str:
        return self._text.decode(b"", final=True)


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols after a token can decide whether it is final.

    A merge ``(a, b)`` reaches over the end of ``a`` and needs ``b`` whole, which in turn hangs
    on earlier merges over the end of ``b``. ``reach[a]`` is the most symbols that the merges seen
    so far need after ``a`` or any symbol that ends it. Going through the merges in order
    makes every chain run from later to earlier ones. A length in characters is never less
    than the number of symbols.
    """
    reach: dict[str, int] = defaultdict(int)
    last_part: dict[str, str] = {}

    def needed(token: str) -> int:
        most = reach[token]
        while (token := last_part.get(token)) is not None:
            most = max(most, reach[token])
        return most

    for left, right in merges:
        reach[left] = max(reach[left], len(right) + needed(right))
        last_part[left + right] = right
    return max(map(needed, list(reach) + list(last_part)), default=0)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once in each worker process."""
    return Tokenizer(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text; a null text counts as empty."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "text", SLICE_BYTES):
            ids, ends = tokenizer(path).encode(batches.texts(batch, "text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its ``ids``."""
    kept = [field for field in encoded.schema if field.name != "decoded"]
    names = [field.name for field in kept]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # One row at a time: a list of Python numbers takes many times the memory of the ids.
            found = pa.array((None if not row.is_valid else tokenizer(path).decoded(row.values.to_numpy().tolist()) for row in part.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*names, "decoded"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return encoded.select(*names).mapInArrow(run, f"{schema}, decoded string")


def encode_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents; return token counts and checksums of the ids and of the decoded text."""
    path = f"{tokenizer_folder()}/{TOKENIZER_FILE}"
    return decode(encode(read(spark, sf_dir, "documents"), path), path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
