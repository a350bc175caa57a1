"""Score texts with a hierarchical Pitman-Yor model learned from the corpus.

The context of a word is the whole word before it, and each context has a restaurant. Contexts
that end alike (in their last two bytes) share a parent, which tells languages and word classes
apart where a context was rarely seen; all parents share one root. Words, contexts, counts and
probabilities are unbounded and stay spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import batches, restaurants
from tablesync.llm.store import read, saved, saved_by

END = b"\n"  # no word holds white space
ENDINGS = 1 << 16
HOME_DOCUMENTS = 8192
_PARTS = {"words": np.uint64, "contexts": np.uint64, "pairs": np.int64, "pair_counts": np.uint32}
_DOC_PARTS = {"doc_ids": np.int64, "lengths": np.int64, "places": np.uint32}
_ROOT = -1  # the root's rows among those of the endings
_NO_ID = np.iinfo(np.int64).min
LOG_STEPS = 4096  # log10 probabilities of single tokens are rounded to this fraction
_TOTALS = (
    "home int, context_home int, contexts binary, totals array<binary>, sample int, ending int, customers bigint, tables bigint, "
    "once bigint, twice bigint, learned_tokens bigint, learned_words bigint, seatings array<binary>"
)
_TOTALS_SCHEMA = pa.schema(
    [("home", pa.int32()), ("context_home", pa.int32()), ("contexts", pa.binary()), ("totals", pa.list_(pa.binary())), ("sample", pa.int32()), ("ending", pa.int32())]
    + [(name, pa.int64()) for name in ("customers", "tables", "once", "twice", "learned_tokens", "learned_words")]
    + [("seatings", pa.list_(pa.binary()))]
)


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """``(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns from the rows that ``learns`` selects (null: not). Words are cut at ASCII
    white space and lower-cased in A-Z; every text ends with one more token. ``score`` is the log10
    probability of the text; ``base_score`` is that of a unigram model with one added to each
    count. All words that were not learned count as one event. A null text counts as empty.
    Repeated rows give a row each, and a null ``doc_id`` stays null.

    Texts are read once, in slices. For each slice, every word and the contexts that it has there
    go to the word's home, where all counts of its words meet. They are stored by home, so that each
    of three passes reads them without moving them: the first counts what each restaurant holds, the
    second seats the customers, and the third works out probabilities from the totals of that same
    seating. The words after a context have different homes, so between passes each home sends
    what it has there to the context's own home and gets the totals of all back.
    """
    homes = max(1, docs.count() // HOME_DOCUMENTS)
    schema = "slice bigint, home int, " + ", ".join(f"{name} binary" for name in (*_PARTS, *_DOC_PARTS))
    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce(learns, F.lit(False)).alias("learns"))
    tokens = saved_by(columns.mapInArrow(lambda parts: _slices(parts, homes), schema), "home", homes, "tokens")
    sent = tokens.where("home >= 0").select("slice", "home", *_PARTS)

    counted = saved(sent.groupBy("home").applyInArrow(lambda table: _counted(table, homes), _TOTALS), "counts")
    (shared,), (root,), discount = _levels(counted, 1)
    whole = _whole(counted)
    seated = saved(
        sent.groupBy("home").cogroup(whole.groupBy("home")).applyInArrow(
            lambda table, totals: _seated(table, totals, homes, discount, shared, root), _TOTALS
        ),
        "seatings",
    )
    every_shared, every_root, _ = _levels(seated, restaurants.SAMPLES, (shared.discount, root.discount))
    kept = _whole(seated).unionByName(seated.where("seatings is not null").select("home", "seatings"), allowMissingColumns=True)
    scored = sent.groupBy("home").cogroup(kept.groupBy("home")).applyInArrow(
        lambda table, totals: _probabilities(table, totals, homes, discount, every_shared, every_root), "slice bigint, home int, chances binary, counts binary"
    )
    nothing = [F.lit(None).cast("binary").alias(c) for c in ("chances", "counts")]
    texts = tokens.where("home < 0").select("slice", "home", *nothing, *_DOC_PARTS)
    back = scored.select("slice", "home", "chances", "counts", *(F.lit(None).cast("binary").alias(c) for c in _DOC_PARTS))
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("learned_tokens"), F.lit(0)), F.coalesce(F.sum("learned_words"), F.lit(0))).first()
    summed = texts.union(back).groupBy("slice").applyInArrow(
        lambda table: _sums(table, n_tokens, n_words), "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return summed.withColumn("train_tokens", F.lit(n_tokens).cast("bigint"))


def _slices(parts: Iterator[pa.RecordBatch], homes: int) -> Iterator[pa.RecordBatch]:
    """Rows with a slice's distinct words for each home, and one with its texts as places among them."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches.slices(parts, "text"):
        tokens, lengths = [], np.zeros(batch.num_rows, np.int64)
        for row, text in enumerate(batches.texts(batch, "text").to_pylist()):
            words = text.encode("utf-8").lower().split()
            tokens += words
            tokens.append(END)
            lengths[row] = len(words) + 1
        coded = pa.array(tokens, pa.binary()).dictionary_encode()
        del tokens  # the largest thing in memory
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in words), np.uint64, len(words))
        endings = np.fromiter((int.from_bytes(word[-2:], "little") for word in words), np.uint64, len(words))
        keys = endings << np.uint64(32) | hashes >> np.uint64(32)  # a context's key tells its parent
        home = (hashes % np.uint64(homes)).astype(np.int64)
        order = np.lexsort((hashes, home))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_key = np.argsort(keys)
        rank = np.empty(len(by_key), np.int64)
        rank[by_key] = np.arange(len(by_key))
        context = rank[np.roll(codes, 1)]  # the end of a text comes before the next one, and before the first
        pairs, places = np.unique(place[codes] * len(words) + context, return_inverse=True)
        learned = np.repeat(batch.column("learns").to_numpy(zero_copy_only=False).astype(float), lengths)
        counts = np.bincount(places, learned, len(pairs)).astype(np.uint32)
        pair_words, pair_contexts = np.divmod(pairs, len(words))
        word_edges = np.searchsorted(home[order], np.arange(homes + 1))
        pair_edges = np.searchsorted(pair_words, word_edges)
        sent = []
        for a, b, c, d in zip(word_edges, word_edges[1:], pair_edges, pair_edges[1:]):
            used, own = np.unique(pair_contexts[c:d], return_inverse=True)
            sent.append((hashes[order[a:b]], keys[by_key[used]], (pair_words[c:d] - a) * len(used) + own, counts[c:d]))
        binary = [[batches.squeeze(x.astype(kind)) for x in column] + [None] for kind, column in zip(_PARTS.values(), zip(*sent))]
        learns = np.where(batch.column("learns").to_numpy(zero_copy_only=False).astype(bool), lengths, -lengths)  # the sign tells
        places = places[np.lexsort((places, np.repeat(np.arange(len(lengths)), lengths)))]  # sums need no order
        own = [batch.column("doc_id").fill_null(_NO_ID).to_numpy(), learns, places]
        texts = [[None] * homes + [batches.squeeze(x.astype(kind))] for kind, x in zip(_DOC_PARTS.values(), own)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * (homes + 1), pa.int64()), pa.array([*range(homes), -1 - number % homes], pa.int32())]
            + [pa.array(column, pa.binary()) for column in binary + texts],
            ["slice", "home", *_PARTS, *_DOC_PARTS],
        )
        number += 1


def _gathered(table: pa.Table) -> tuple[restaurants.Pairs, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All distinct pairs of a home, their words and contexts, the place of each row's pairs in them, and the rows' sizes."""
    rows = {name: [batches.expand(x, kind) for x in table[name].to_pylist()] for name, kind in _PARTS.items()}
    words, of_word = np.unique(np.concatenate(rows["words"]), return_inverse=True)
    contexts, of_context = np.unique(np.concatenate(rows["contexts"]), return_inverse=True)
    sizes = np.array(list(map(len, rows["pairs"])))
    starts = [np.cumsum([0, *map(len, rows[name])]) for name in ("words", "contexts")]
    width = max(1, len(contexts))
    for i, own in enumerate(rows["pairs"]):
        word, context = np.divmod(own, max(1, len(rows["contexts"][i])))
        rows["pairs"][i] = of_word[word + starts[0][i]] * width + of_context[context + starts[1][i]]
    pairs, places = np.unique(np.concatenate(rows.pop("pairs")), return_inverse=True)
    places = places.astype(np.int32)
    counts = np.bincount(places, np.concatenate(rows.pop("pair_counts")), len(pairs)).astype(np.int64)
    word, context = (x.astype(np.int32) for x in np.divmod(pairs, width))
    groups, group = np.unique(word * np.int64(ENDINGS) + (contexts >> np.uint64(32)).astype(np.int64)[context], return_inverse=True)
    return restaurants.Pairs(counts, context, group.astype(np.int32), groups // ENDINGS, groups % ENDINGS, len(words)), word, contexts, places, sizes


def _context_order(contexts: np.ndarray, homes: int) -> tuple[np.ndarray, np.ndarray]:
    """The contexts in the order of their own homes, and where each home starts and ends."""
    home = (contexts % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    return order, np.searchsorted(home[order], np.arange(homes + 1))


def _counted(table: pa.Table, homes: int) -> pa.Table:
    """What the restaurants hold if each dish has one table, by context and by ending, and what was learned."""
    pairs, word, contexts, _, _ = _gathered(table)
    tables = np.minimum(pairs.counts, 1)
    seating = restaurants.Seating(tables, np.minimum(pairs.served(tables), 1))
    by_word = np.bincount(word, pairs.counts, pairs.n_words)
    learned = {"learned_tokens": by_word.sum(), "learned_words": (by_word > 0).sum(), "once": (pairs.counts == 1).sum(), "twice": (pairs.counts == 2).sum()}
    return _sent(table, pairs, contexts, homes, [seating], {name: [int(n)] for name, n in learned.items()})


def _seated(table: pa.Table, totals: pa.Table, homes: int, discount: float, shared: restaurants.Level, root: restaurants.Level) -> pa.Table:
    """Seat the customers of a home; return the totals of each sampled seating, and the seatings."""
    pairs, _, contexts, _, _ = _gathered(table)
    customers, (tables,) = _of_contexts(totals, contexts, homes, 1)
    samples = restaurants.sample(pairs, restaurants.Level(customers, tables, discount), shared, root, table["home"][0].as_py())
    blobs = [batches.squeeze(x.astype(np.int32)) for seating in samples for x in seating]
    return _sent(table, pairs, contexts, homes, samples, {"seatings": [blobs]})


def _sent(table: pa.Table, pairs: restaurants.Pairs, contexts: np.ndarray, homes: int, seatings: list[restaurants.Seating], one: dict) -> pa.Table:
    """Rows for the home of each context, one for each ending and sampled seating, and one with the columns ``one``."""
    home = table["home"][0].as_py()
    order, edges = _context_order(contexts, homes)
    sums = [np.bincount(pairs.contexts, pairs.counts, len(contexts))] + [np.bincount(pairs.contexts, s.tables, len(contexts)) for s in seatings]
    cut = [[batches.squeeze(x[order][a:b]) for a, b in zip(edges, edges[1:])] for x in (contexts, *(x.astype(np.int64) for x in sums))]
    to_contexts = {"home": [home] * homes, "context_home": range(homes), "contexts": cut[0], "totals": list(zip(*cut[1:]))}
    found = [_rows(to_contexts), _rows({"home": [home], **one})]
    for sample, seating in enumerate(seatings):
        served = pairs.served(seating.tables)
        top = np.bincount(pairs.group_words, seating.group_tables, pairs.n_words)
        by_ending = [np.bincount(pairs.group_contexts, x, ENDINGS) for x in (served, seating.group_tables, served == 1, served == 2)]
        used = np.flatnonzero(by_ending[0])
        values = [used, *(x[used] for x in by_ending)]
        at_root = [_ROOT, top.sum(), (top > 0).sum(), (top == 1).sum(), (top == 2).sum()]
        names = ("ending", "customers", "tables", "once", "twice")
        found.append(_rows({"sample": np.full(len(used) + 1, sample), **{n: np.append(x, r).astype(np.int64) for n, x, r in zip(names, values, at_root)}}))
    return pa.concat_tables(found)


def _rows(columns: dict) -> pa.Table:
    """A table with the columns of all totals; those not given are null."""
    size = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in _TOTALS_SCHEMA], _TOTALS_SCHEMA)


def _whole(sent: DataFrame) -> DataFrame:
    """For each home, the totals that its contexts have in all homes."""

    def add(table: pa.Table) -> pa.Table:
        asked = [batches.expand(x, np.uint64) for x in table["contexts"].to_pylist()]
        contexts, places = np.unique(np.concatenate(asked), return_inverse=True)
        edges = np.cumsum(list(map(len, asked)))[:-1]
        answers = []
        for parts in zip(*table["totals"].to_pylist()):
            whole = np.bincount(places, np.concatenate([batches.expand(x, np.int64) for x in parts]), len(contexts)).astype(np.int64)
            answers.append([batches.squeeze(x) for x in np.split(whole[places], edges)])
        return pa.table({"home": table["home"], "context_home": table["context_home"], "totals": pa.array(list(zip(*answers)), pa.list_(pa.binary()))})

    rows = sent.where("context_home is not null").select("home", "context_home", "contexts", "totals")
    return rows.groupBy("context_home").applyInArrow(add, "home int, context_home int, totals array<binary>")


def _of_contexts(totals: pa.Table, contexts: np.ndarray, homes: int, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """The customers of each context, and its tables in each sampled seating."""
    order, _ = _context_order(contexts, homes)
    parts = totals.filter(pc.is_valid(totals["context_home"])).sort_by("context_home")["totals"].to_pylist()
    whole = np.empty((samples + 1, len(contexts)))
    for row, blobs in zip(whole, zip(*parts)):
        row[order] = np.concatenate([batches.expand(x, np.int64) for x in blobs])
    return whole[0], whole[1:]


def _levels(sent: DataFrame, samples: int, discounts: tuple[float, float] | None = None) -> tuple[list[restaurants.Level], list[restaurants.Level], float]:
    """The levels above the contexts in each sampled seating, and the discount of the contexts' restaurants.

    At most one row for each two-byte ending and sample reaches the driver.
    """

    def share(a: int, b: int) -> float:
        return min(0.95, max(0.05, a / (a + 2 * b))) if a else 0.5

    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "tables", "once", "twice")]
    rows = sent.where("ending is not null").groupBy("sample", "ending").agg(*totals).collect()
    shared, roots = [], []
    for sample in range(samples):
        customers, tables, once, twice = np.zeros((4, ENDINGS))
        top = (0, 0, 0, 0)
        for row in rows:
            if row["sample"] == sample and row["ending"] == _ROOT:
                top = row[2:]
            elif row["sample"] == sample:
                customers[row["ending"]], tables[row["ending"]], once[row["ending"]], twice[row["ending"]] = row[2:]
        of_shared, of_root = discounts or (share(once.sum(), twice.sum()), share(top[2], top[3]))
        shared.append(restaurants.Level(customers, tables, of_shared))
        roots.append(restaurants.Level(np.array([top[0]]), np.array([top[1]]), of_root))
    pairs = sent.where("ending is null").agg(*totals[2:]).first()
    return shared, roots, share(*pairs)


def _probabilities(
    table: pa.Table, totals: pa.Table, homes: int, discount: float, shared: list[restaurants.Level], roots: list[restaurants.Level]
) -> pa.Table:
    """For each slice, the log10 probability of its pairs and how often each pair's word was learned."""
    pairs, word, contexts, places, sizes = _gathered(table)
    customers, tables = _of_contexts(totals, contexts, homes, len(shared))
    blobs = [batches.expand(x, np.int32) for x in totals["seatings"].drop_null()[0].as_py()]
    total = np.zeros(len(pairs.counts))
    for seating, own, parent, root in zip(zip(blobs[::2], blobs[1::2]), tables, shared, roots):
        total += restaurants.chances(pairs, restaurants.Seating(*seating), restaurants.Level(customers, own, discount), parent, root)
    edges = np.cumsum(sizes)[:-1]
    logs = np.split(np.rint(np.log10(total / len(shared)) * LOG_STEPS).astype(np.int32)[places], edges)
    known = np.split(np.bincount(word, pairs.counts, pairs.n_words).astype(np.int64)[word][places], edges)  # equal for a word's pairs
    return pa.table(
        [table["slice"], pa.array([table["home"][0].as_py()] * len(sizes), pa.int32()), pa.array(list(map(batches.squeeze, logs)), pa.binary()), pa.array(list(map(batches.squeeze, known)), pa.binary())],
        ["slice", "home", "chances", "counts"],
    )


def _sums(table: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda row: row["home"])
    ids, lengths, places = (batches.expand(rows[0][name], kind) for name, kind in _DOC_PARTS.items())
    logs = np.concatenate([batches.expand(row["chances"], np.int32) for row in rows[1:]])[places] / LOG_STEPS
    counts = np.concatenate([batches.expand(row["counts"], np.int64) for row in rows[1:]])[places]
    starts = np.cumsum(np.abs(lengths)) - np.abs(lengths)
    base = np.log10((counts + 1) / (n_tokens + n_words + 1))
    columns = [ids, lengths > 0, np.abs(lengths), np.add.reduceat((counts > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(logs, starts)]
    return pa.table([pa.array(ids, mask=ids == _NO_ID), *(pa.array(c) for c in columns[1:])], ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a seventh of the ids, by checksum, is held out of learning."""
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    found = score_texts(read(spark, sf_dir, "documents"), learns)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
