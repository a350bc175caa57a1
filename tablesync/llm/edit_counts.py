"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm import batches, pretokens
from tablesync.llm.word_tokens import PATTERN, encoder

LEAF_PIECES = 32
_PIECES = regex.compile(PATTERN)


class CountTree:
    """The pre-tokens of one text under a tree of sums of characters and tokens.

    A leaf holds some neighbouring pre-tokens; a node holds the sums of the two below it. An
    edit cuts only the text near it into pre-tokens again and updates the sums above.
    """

    def __init__(self, text: str, lengths: np.ndarray, tokens: np.ndarray, rank_file: str) -> None:
        self.text = text
        self.encoded_chars = 0
        self._bpe = encoder(rank_file)
        starts = np.arange(0, len(lengths), LEAF_PIECES)
        self._leaves = [(lengths[a : a + LEAF_PIECES].tolist(), tokens[a : a + LEAF_PIECES].tolist()) for a in starts]
        self._width = 1 << max(0, len(starts) - 1).bit_length()
        self._leaves += [([], []) for _ in range(self._width - len(starts))]
        self._sums = np.zeros((2 * self._width, 2), np.int64)
        if len(starts):
            self._sums[self._width : self._width + len(starts)] = np.add.reduceat(np.column_stack([lengths, tokens]), starts)
        level = self._width
        while level > 1:
            self._sums[level // 2 : level] = self._sums[level : 2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self._sums[1, 1])

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``; both are kept within the text."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        self.text = self.text[:start] + replacement + self.text[end:]
        grown = len(replacement) - (end - start)
        # How a pre-token ends can hang on the next one and on the character after that.
        first, place, begin = self._back(*self._find(start), 2)
        until, offset = start + len(replacement), begin
        lengths, tokens = [], []
        leaf, at, old = first, place, begin
        for found in _PIECES.finditer(self.text, begin):
            if offset >= until:
                while leaf < self._width and old + grown < offset:  # the old border here, if there is one
                    if at < len(self._leaves[leaf][0]):
                        old, at = old + self._leaves[leaf][0][at], at + 1
                    else:
                        leaf, at = leaf + 1, 0
                if old >= end and old + grown == offset:
                    break
            lengths.append(len(found[0]))
            tokens.append(len(self._bpe.encode_ordinary(found[0])))
            offset = found.end()
            self.encoded_chars += len(found[0])
        else:
            leaf, at = self._width, 0
        self._replace(first, place, leaf, at, lengths, tokens)

    def _find(self, char: int) -> tuple[int, int, int]:
        """Leaf, place in it and first character of the pre-token that holds ``char``."""
        node, begin = 1, 0
        while node < self._width:
            node *= 2
            if begin + self._sums[node, 0] <= char and self._sums[node + 1, 0]:
                begin += int(self._sums[node, 0])
                node += 1
        leaf, place = node - self._width, 0
        for length in self._leaves[leaf][0]:
            if begin + length > char:
                break
            begin, place = begin + length, place + 1
        return leaf, place, begin

    def _back(self, leaf: int, place: int, begin: int, steps: int) -> tuple[int, int, int]:
        while steps and begin:
            if place:
                place -= 1
                begin -= self._leaves[leaf][0][place]
                steps -= 1
            else:
                leaf -= 1
                place = len(self._leaves[leaf][0])
        return leaf, place, begin

    def _replace(self, first: int, place: int, last: int, until: int, lengths: list[int], tokens: list[int]) -> None:
        head = [part[:place] for part in self._leaves[first]]
        tail = [part[until:] for part in self._leaves[last]] if last < self._width else [[], []]
        touched = range(first, min(last, self._width - 1) + 1)
        for leaf in touched:
            self._leaves[leaf] = ([], [])
        if last == first or last >= self._width:
            self._leaves[first] = (head[0] + lengths + tail[0], head[1] + tokens + tail[1])
        else:
            self._leaves[first] = (head[0] + lengths, head[1] + tokens)
            self._leaves[last] = tuple(tail)
        nodes = {self._width + leaf for leaf in touched}
        for node in nodes:
            self._sums[node] = [sum(part) for part in self._leaves[node - self._width]]
        while nodes := {node // 2 for node in nodes if node > 1}:
            for node in nodes:
                self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]


def count_after_edits(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, tokens_before, n_tokens, encoded_chars)`` for ``docs(doc_id, text, edits)``.

    ``edits`` is an array of ``(start, length, replacement)`` in characters; each applies to the
    text that the one before it left. Bounds outside the text are moved to its ends, a null
    replacement deletes, null edits have no effect, and a null text counts as empty.
    ``encoded_chars`` is how much text the edits made it encode again. A marker for the end of
    a text is counted as the ordinary characters that it is written with.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        for batch in batches.slices(parts, "text"):
            texts = batches.texts(batch, "text")
            pieces = pretokens.split(texts, "spaced")
            sizes = np.array([len(bpe.encode_ordinary(word)) for word in pieces.words.to_pylist()], np.int64)
            tokens = sizes[pieces.codes] if len(sizes) else np.zeros(0, np.int64)
            rows, begin = [], 0
            for text, edits, end in zip(texts.to_pylist(), batch.column("edits").to_pylist(), pieces.row_ends.tolist()):
                tree = CountTree(text, pieces.char_lengths[begin:end], tokens[begin:end], rank_file)
                before, begin = tree.n_tokens, end
                for edit in edits or []:
                    if edit is not None:
                        tree.edit(edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "")
                rows.append((before, tree.n_tokens, tree.encoded_chars))
            counted = np.array(rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counted.T)], ["doc_id", "tokens_before", "n_tokens", "encoded_chars"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), "edits").mapInArrow(
        run, "doc_id bigint, tokens_before bigint, n_tokens bigint, encoded_chars bigint"
    )
