"""Seating in a three-level Pitman-Yor restaurant hierarchy, for many words at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SINGLE_ARRIVALS = 48
SWEEPS, SAMPLES = 5, 3


class Level(NamedTuple):
    """Totals over all words of a kind of restaurant: customers and tables, by context, and the discount."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float
    strength: float = 1.0


class Pairs(NamedTuple):
    """Distinct (word, context) pairs and the (word, parent context) groups that they belong to."""

    counts: np.ndarray
    contexts: np.ndarray
    groups: np.ndarray
    group_words: np.ndarray
    group_contexts: np.ndarray
    n_words: int

    def served(self, tables: np.ndarray) -> np.ndarray:
        """Customers of each group: the tables of its pairs."""
        return np.bincount(self.groups, tables, len(self.group_words)).astype(np.int64)


def seat(counts: np.ndarray, weight: np.ndarray, d: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat ``counts[i]`` customers for dish ``i`` afresh; return their tables and the log weight of each seating.

    ``weight`` is that of a new table. The next customer opens one with the chance that it has
    against the ``n - d * t`` of the dish's ``t`` tables with ``n`` customers. Beyond
    ``SINGLE_ARRIVALS`` customers arrive in growing groups, at the rate that holds when the group comes.
    """
    seated, tables = np.minimum(counts, 1), np.minimum(counts, 1)
    log_weight = np.zeros(len(counts))
    active = np.flatnonzero(counts > 1)
    while len(active):
        n, t = seated[active], tables[active]
        arrive = np.minimum(np.where(n < SINGLE_ARRIVALS, 1, n // 8), counts[active] - n)
        total = weight[active] + n - d * t
        tables[active] = t + random.binomial(arrive, np.clip(weight[active] / total, 0, 1))
        log_weight[active] += arrive * np.log(total)
        seated[active] = n + arrive
        active = active[seated[active] < counts[active]]
    return tables, log_weight


class Seating(NamedTuple):
    """Tables of each pair, which are the customers of its group's restaurant, and of each group, which are those of the root."""

    tables: np.ndarray
    group_tables: np.ndarray


def sample(pairs: Pairs, own: Level, shared: Level, root: Level, seed: int) -> list[Seating]:
    """The seatings after each of the last ``SAMPLES`` sweeps.

    Every sweep takes all customers of a pair out of their restaurant and seats them again,
    given the seating above; the new seating is taken with the chance that corrects for seating them
    one after another. Then the groups are seated again in the same way; one whose customers changed
    always takes its new seating. The root's own dishes come from an unbounded supply, so each word
    has one table there.
    """
    random = np.random.default_rng(seed)
    opening = own.strength + own.discount * own.tables[pairs.contexts]
    group_opening = shared.strength + shared.discount * shared.tables[pairs.group_contexts]

    def taken(proposed: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.log(random.uniform(size=len(last))) < proposed - np.where(np.isinf(last), -np.inf, last)

    tables = np.minimum(pairs.counts, 1)
    many = np.flatnonzero(pairs.counts > 1)  # a single customer has one table, and most pairs have one
    served = pairs.served(tables)
    group_tables = np.minimum(served, 1)
    weight, group_weight = np.full(len(many), np.inf), np.full(len(served), np.inf)
    samples = []
    for sweep in range(SWEEPS):
        above = group_chances(pairs, Seating(tables, group_tables), shared, root)[pairs.groups[many]]
        seated, new_weight = seat(pairs.counts[many], opening[many] * above, own.discount, random)
        take = taken(new_weight, weight)
        tables[many[take]], weight[take] = seated[take], new_weight[take]
        before, served = served, pairs.served(tables)
        seated, new_weight = seat(served, group_opening * root_chances(pairs, group_tables, root), shared.discount, random)
        take = taken(new_weight, group_weight) | (served != before)
        group_tables, group_weight = np.where(take, seated, group_tables), np.where(take, new_weight, group_weight)
        if sweep >= SWEEPS - SAMPLES:
            samples.append(Seating(tables.astype(np.int32), group_tables.astype(np.int32)))
    return samples


def root_chances(pairs: Pairs, group_tables: np.ndarray, root: Level) -> np.ndarray:
    """The root's probability of each group's word. Words never seen share the chance of a new dish."""
    served = np.bincount(pairs.group_words, group_tables, pairs.n_words)
    total = root.strength + root.customers[0]
    unseen = (root.strength + root.discount * root.tables[0]) / total
    return np.where(served > 0, (served - root.discount) / total, unseen)[pairs.group_words]


def group_chances(pairs: Pairs, seating: Seating, shared: Level, root: Level) -> np.ndarray:
    """The probability of each group's word in the group's own context."""
    opening = shared.strength + shared.discount * shared.tables[pairs.group_contexts]
    here = pairs.served(seating.tables) - shared.discount * seating.group_tables
    return (here + opening * root_chances(pairs, seating.group_tables, root)) / (shared.strength + shared.customers[pairs.group_contexts])


def chances(pairs: Pairs, seating: Seating, own: Level, shared: Level, root: Level) -> np.ndarray:
    """The probability of each pair's word in its context.

    Those of all words after one context sum to 1 if the levels hold the totals of this seating.
    """
    opening = own.strength + own.discount * own.tables[pairs.contexts]
    here = pairs.counts - own.discount * seating.tables
    return (here + opening * group_chances(pairs, seating, shared, root)[pairs.groups]) / (own.strength + own.customers[pairs.contexts])
