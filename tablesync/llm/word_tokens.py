"""Byte-level BPE token ids for whole batches of text."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tablesync.llm import batches, pretokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder() -> str:
    """The folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


class TokenRows(NamedTuple):
    """All ids of a batch in one array; row ``i`` ends before ``ends[i]``."""

    ids: np.ndarray
    ends: np.ndarray


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file; the marker for the end of a text takes the first free id."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(texts: pa.Array, rank_file: str) -> TokenRows:
    """Token ids of every text. Each distinct pre-token of the batch is encoded once."""
    bpe = encoder(rank_file)
    special = [i for i, found in enumerate(pc.match_substring(texts, END_OF_TEXT).to_pylist()) if found]
    if special:  # the marker is one token, whatever the words around it
        whole = [bpe.encode(texts[i].as_py(), allowed_special="all") for i in special]
        blank = np.zeros(len(texts), bool)
        blank[special] = True
        rest = encode(pc.if_else(pa.array(blank), "", texts), rank_file)
        lengths = np.diff(rest.ends, prepend=0)
        at = np.repeat(rest.ends[special], [len(x) for x in whole])
        lengths[special] = [len(x) for x in whole]
        return TokenRows(np.insert(rest.ids, at, [i for x in whole for i in x]), np.cumsum(lengths))
    pieces = pretokens.split(texts, "spaced")
    words = [bpe.encode_ordinary(word) for word in pieces.words.to_pylist()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((i for word in words for i in word), np.uint32, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    per_piece = lengths[pieces.codes]
    totals = np.concatenate([[0], np.cumsum(per_piece)])
    return TokenRows(batches.ragged_take(flat, starts[pieces.codes], per_piece), totals[pieces.row_ends])
