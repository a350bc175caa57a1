"""The language model as a probability distribution. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import language_model

DOCS = "doc_id long, text string"
WORDS = ["the", "cat", "mat", "sat", "on", "a", "dog", "ran", "to", "it"]


def made_up_corpus():
    rng = random.Random(2)
    follow = {w: rng.sample(WORDS, 3) for w in WORDS}
    texts = []
    for _ in range(150):
        text = [rng.choice(WORDS)]
        while rng.random() < 0.9:
            text.append(rng.choice(follow[text[-1]] if rng.random() < 0.8 else WORDS))
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("documents_at_home", [8192, 60])
def test_probabilities_after_each_context_sum_to_one(spark, monkeypatch, documents_at_home):
    monkeypatch.setattr(language_model, "HOME_DOCUMENTS", documents_at_home)
    corpus, words = made_up_corpus(), [*WORDS, "neverseen"]
    asked = [""] + words + [f"{a} {b}" for a in words for b in words]
    rows = [(i, text) for i, text in enumerate(corpus + asked)]
    found = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") < len(corpus)).collect()
    score = {rows[r.doc_id][1]: r.score for r in found if r.doc_id >= len(corpus)}
    # Scores give only products along closed paths through the end of a text. The matrix with those
    # products has the largest eigenvalue 1 if, and only if, the chances after each word sum to 1.
    chance = np.zeros((len(words) + 1,) * 2)
    chance[0, 0] = 10 ** score[""]
    for i, a in enumerate(words, 1):
        chance[0, i], chance[i, 0] = 10 ** score[a], 1
        for j, b in enumerate(words, 1):
            chance[i, j] = 10 ** (score[f"{a} {b}"] - score[a])
    assert np.abs(np.linalg.eigvals(chance)).max() == pytest.approx(1, abs=2e-3)


def test_odd_corpora(spark):
    assert language_model.score_texts(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []
    rows = [(None, "a b"), (3, None), (3, None), (4, "a b")]
    found = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.score, 6)) for r in found) == [(0, 3, 0, 0, 0.0), (3, 1, 0, 0, 0.0), (3, 1, 0, 0, 0.0), (4, 3, 0, 0, 0.0)]
