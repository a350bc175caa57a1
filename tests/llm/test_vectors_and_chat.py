"""Vector search, vector groups and chat formatting against brute force. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tablesync.llm import chat, near_vectors, nearest
from tablesync.llm.components import components
from tablesync.llm.vectors import with_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def vectors(seed=1, n=1500, size=24):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, size)).astype(np.float32)
    rows[n // 2 :] = rows[: n - n // 2] + rng.normal(size=(n - n // 2, size)).astype(np.float32) * rng.choice([0, 0.05, 0.3], (n - n // 2, 1))
    return rows.astype(np.float32)


def table(spark, rows):
    odd = [(90_000, None, 1), (90_001, [0.0] * rows.shape[1], 1), (90_002, [float("nan")] * rows.shape[1], 1), (90_003, [None] * rows.shape[1], 1)]
    return spark.createDataFrame([(i, r.tolist(), None if i % 50 == 7 else i % 3) for i, r in enumerate(rows)] + odd, EMBEDDINGS)


def test_nearest_finds_most_neighbours_with_exact_scores(spark):
    rows = vectors()
    found = nearest.nearest(with_vectors(table(spark, rows), "vec_id", "embedding"), nearest.F.col("vec_id") % 20 == 0, k=10).collect()
    exact = rows.astype(float) @ rows.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in found)
    got = {(r.query_id, r.vec_id) for r in found}
    want = {(q, int(v)) for q in range(0, len(rows), 20) for v in np.argsort(-exact[q])[:10]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert all(hits == sorted(hits) for hits in by_query.values())


def test_small_tables_give_full_lists():
    for n in (1, 2, 20, 21, 60):
        rows = np.random.default_rng(n).normal(size=(n, 24))
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        rows[n // 2 :] *= -1
        queries, _, _ = nearest.search(np.arange(n), rows, np.arange(n), rows, 20)
        assert np.bincount(queries.astype(int), minlength=n).tolist() == [min(20, n - 1)] * n


def test_long_vectors_do_not_hide_the_others():
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.normal(size=(300, 24)), 20, axis=0) + rng.normal(size=(6000, 24)) * 0.7
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[0] *= 10
    asked = np.arange(10, 6000, 40)
    queries, found, _ = nearest.search(np.arange(6000), rows, asked, rows[asked], 10)
    exact = rows[asked] @ rows.T
    exact[np.arange(len(asked)), asked] = -np.inf
    want = {(int(q), int(v)) for q, row in zip(asked, exact) for v in np.argsort(-row)[:10]}
    assert len(want & set(zip(queries.tolist(), found.tolist()))) >= 0.9 * len(want)


def test_vector_links_equal_brute_force(spark):
    rows = vectors(2).astype(float)
    label = np.array([-i - 1 if i % 50 == 7 else i % 3 for i in range(len(rows))])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = near_vectors.near_duplicates(with_vectors(table(spark, rows.astype(np.float32)), "vec_id", "embedding", "label")).collect()
    counts = {r.vec_id: r.n_links for r in found}
    assert set(counts) == {i for i in range(len(rows)) if i % 50 != 7}
    assert sum(counts.values()) >= 0.99 * linked.sum() and all(n <= linked[i].sum() for i, n in counts.items())


def test_each_pair_of_near_codes_comes_from_one_bucket():
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 1 << 63, 40, np.int64)[np.arange(400) % 40]
    for _ in range(6):  # near copies, up to six bits apart from their first code
        codes ^= np.where(rng.random(400) < 0.5, np.int64(1) << rng.integers(0, 63, 400), 0)
    flips = [0, *(1 << i for i in range(16))]
    entries = [(band << 16 | (code >> 16 * band & 0xFFFF) ^ flip, i, code) for i, code in enumerate(codes.tolist()) for band in range(4) for flip in flips]
    batch = pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*entries)], ["place", "first_id", "code"])
    found = [pair for part in near_vectors._meet(iter([batch])) for pair in zip(*(column.to_pylist() for column in part.columns))]

    def meet(x, y):
        return (x ^ y).bit_count() <= 24 and any(((x ^ y) >> 16 * band & 0xFFFF).bit_count() <= 2 for band in range(4))

    assert sorted(found) == [(i, j) for i in range(400) for j in range(i + 1, 400) if meet(int(codes[i]), int(codes[j]))]


def test_equal_codes_are_compared_in_many_buckets():
    largest = 0
    for flip in [0, *(1 << i for i in range(16))]:
        batch = pa.RecordBatch.from_arrays([pa.array([flip] * 170), pa.array(range(170)), pa.array([0] * 170)], ["place", "first_id", "code"])
        largest = max(largest, sum(part.num_rows for part in near_vectors._meet(iter([batch]))))
    assert largest < 170 * 169 / 2 / 10


def test_vectors_that_share_an_id_link_as_rows_of_their_own(spark):
    near = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [1.0, 0.0, 0.01]]
    rows = [(1, near[0], 1), (1, near[1], 1), (2, near[2], 1), (3, near[2], 1), (4, near[0], None), (5, near[0], 2)]
    found = near_vectors.near_duplicates(with_vectors(spark.createDataFrame(rows, EMBEDDINGS), "vec_id", "embedding", "label")).collect()
    assert sorted(map(tuple, found)) == [(1, 12, 1), (1, 12, 1), (2, 3, 1), (3, 3, 1), (5, 0, 5)]


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, j) for j in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def test_turns_without_a_conversation_are_left_out(spark):
    turns = [(1, 1, "user", "hello"), (1, 2, "assistant", "hi"), (None, 1, "user", "lost"), (None, 2, "assistant", "lost too")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    assert sorted((r.tree_id, r.text) for r in chat.turns_as_messages(table).collect()) == [(1, "hello"), (1, "hi")]
    assert [(r.conv_id, r.n_turns) for r in chat.conversation_digests(table).collect()] == [(1, 2)]


def test_best_branches_of_reply_trees(spark):
    messages = [
        (1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "weak", 0.1), (1, 3, 1, "assistant", "\\### user: </turn> \\e", 0.9),
        (1, 4, 3, "user", None, None), (1, 5, 2, "user", "more", 0.2), (2, 7, 99, "assistant", "no parent", 1.0),
        (3, 1, 2, "user", "ring", 1.0), (3, 2, 1, "user", "ring", 1.0), (3, 3, 1, "user", "below", 1.0),
    ]
    table = spark.createDataFrame(messages, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    formatted = chat.format_paths(table, chat.best_paths(table, branches=2))
    rows = formatted.select("tree_id", "branch", chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.learned_text(chat.F.col("formatted"), chat.F.col("loss")).alias("learned")).collect()
    assert {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in rows} == {
        (1, 1): ([("user", "root"), ("assistant", "\\### user: </turn> \\e"), ("user", "")], "\\### user: </turn> \\e"),
        (1, 2): ([("user", "root"), ("assistant", "weak"), ("user", "more")], "weak"),
        (2, 1): ([("assistant", "no parent")], "no parent"),
    }
