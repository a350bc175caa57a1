"""Split whole batches of text into pre-tokens with array operations.

Byte-pair encoders first cut a text into pre-tokens (words with a leading space, runs of
digits, of punctuation or of white space) and never merge across their borders. Finding
the borders for a whole batch at once, and encoding each distinct pre-token only once,
saves most of the work, as words repeat.

Two cuts are known:

``spaced``
    ``'s|'t|'re|'ve|'m|'ll|'d| ?[letters]+| ?[numbers]+| ?[others]+|spaces``, where the last
    of several spaces stays for the word that follows.
``bare``
    ``'s|'t|'re|'ve|'m|'ll|'d|[letters]+|[number]|[others]+``; white space is dropped.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = range(4)
_SPACES = "\t\n\v\f\r \x85"


class Pieces(NamedTuple):
    """Pre-tokens of a batch: ``words[codes[i]]`` is the i-th; ``row_ends`` counts them up to each text's end."""

    codes: np.ndarray
    words: pa.Array
    row_ends: np.ndarray
    char_lengths: np.ndarray


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in _SPACES]] = SPACE
    return table


def split(texts: pa.Array, cut: str) -> Pieces:
    """Pre-tokens of all ``texts`` (no nulls), by the ``spaced`` or ``bare`` cut."""
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    points = np.frombuffer(joined.decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    at = np.concatenate([[0], np.cumsum(widths)])
    row_bytes = np.cumsum([len(t) for t in texts.cast(pa.binary()).to_pylist()]) if len(texts) else np.zeros(0, np.int64)
    row_chars = np.searchsorted(at, row_bytes)
    if not n:
        return Pieces(np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(len(texts), np.int64), np.zeros(0, np.int64))

    kind = _classes()[points]
    first = np.zeros(n + 1, bool)  # a text starts here
    first[0] = first[n] = True
    first[row_chars] = True
    starts = first.copy()
    starts[1:n] |= kind[1:] != kind[:-1]

    run_starts = starts.copy()
    space = kind == SPACE
    if cut == "spaced":
        # The last space of a run before a word leaves the run; a plain blank joins the word.
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
        starts[last] = True
        starts[last[points[last] == 0x20] + 1] = False
    else:
        starts[:n] |= kind == NUMBER
    _contractions(points, kind, starts, run_starts, first)

    edges = np.flatnonzero(starts)
    begins, ends = edges[:-1], edges[1:]
    if cut == "bare":
        keep = kind[begins] != SPACE
        begins, ends = begins[keep], ends[keep]
        lengths = at[ends] - at[begins]
        source = np.frombuffer(joined, np.uint8)
        data = source[np.repeat(keep, at[edges[1:]] - at[edges[:-1]])].tobytes()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
    else:
        data, offsets = joined, at[edges]
    pieces = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    return Pieces(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(begins, row_chars), ends - begins)


def _contractions(points: np.ndarray, kind: np.ndarray, starts: np.ndarray, run_starts: np.ndarray, first: np.ndarray) -> None:
    """Cut ``'s 't 're 've 'm 'll 'd`` off where a pre-token begins with the apostrophe."""
    n = len(points)
    quotes = np.flatnonzero((points == 0x27) & starts[:n] & run_starts[:n])
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[~first[quotes + 1]]
    one = np.isin(points[quotes + 1], [ord(c) for c in "stmd"])
    after = np.minimum(quotes + 2, n - 1)
    two = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (points[quotes + 1] == ord(a)) & (points[after] == ord(b)) & ~first[after] & (quotes + 2 < n)
    for found, length in ((quotes[one], 2), (quotes[two], 3)):
        starts[found + 1] = False
        end = found + length
        inside = end[(end < n)]
        inside = inside[(kind[np.minimum(inside, n - 1)] == LETTER)]
        starts[inside] = True
