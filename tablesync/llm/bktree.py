"""Burkhard-Keller trees over 64-bit codes, many trees at once.

Each node keys its children by their Hamming distance to it. By the triangle inequality a
search with radius ``r`` that stands at distance ``d`` from a node only needs the children
whose key lies in ``d - r .. d + r``.
"""

from __future__ import annotations

import numpy as np

_KEYS = 65  # distances 0 to 64
_FRONTIER = 4_000_000


class Forest:
    """One tree for each run of equal values in ``trees`` (sorted); codes may repeat across trees."""

    def __init__(self, trees: np.ndarray, codes: np.ndarray) -> None:
        self.codes = codes
        is_root = np.concatenate([[True], trees[1:] != trees[:-1]]) if len(trees) else np.zeros(0, bool)
        self.roots = np.flatnonzero(is_root)[np.cumsum(is_root) - 1] if len(trees) else np.zeros(0, np.int64)
        edges, children = [], []
        waiting = np.flatnonzero(~is_root)
        at = self.roots[waiting]
        while len(waiting):
            edge = at * _KEYS + np.bitwise_count(codes[waiting] ^ codes[at])
            keys, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(waiting[first])
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            at, waiting = waiting[first][place][rest], waiting[rest]
        edge, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edge)
        self._edges, self._children = edge[order], child[order]

    def within(self, radius: int):
        """Yield arrays ``(a, b)`` of entries of one tree that differ in ``radius`` bits at most."""
        todo = [(np.arange(len(self.codes)), self.roots)]
        while todo:
            query, node = todo.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            hit = (distance <= radius) & (query > node)
            if hit.any():
                yield query[hit], node[hit]
            if not len(self._edges):
                continue
            following = []
            for step in range(-radius, radius + 1):
                key = node * _KEYS + distance + step
                fits = (distance + step >= 0) & (distance + step < _KEYS)
                place = np.minimum(np.searchsorted(self._edges, key), len(self._edges) - 1)
                found = fits & (self._edges[place] == key)
                following.append((query[found], self._children[place[found]]))
            query, node = (np.concatenate(x) for x in zip(*following))
            if len(query):
                todo.append((query, node))


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; each entry's label is a smaller entry of its group, or itself."""
    while True:
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
