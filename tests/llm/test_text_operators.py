"""Text operators against brute force, exact round trips and held-out accuracy.

All texts below are made up for the tests; the personal data belongs to nobody.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer as Library

import corpus_pipeline
from tablesync.llm import edit_counts, language_model, near_text, packing, pseudonyms, quality, transducer, word_tokens

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "éàç 日本 😀", "a<|endoftext|>b", "it's 'S 've  \n\n x", "word " * 30_000, "x" * 5_000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


def rank_file():
    return f"{os.environ['TOKENIZER_DIR']}/{packing.RANK_FILE}"


def noisy(seed, n, letters="ab st' ''AΣİ\n\t12é!.mdrevl l日😀"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(n)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(200)] for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.004 else "changed" for w in rng.choice(base)) for _ in range(150)] + ODD_TEXTS + ["One TWO"]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_text.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_crowded_shards_are_cut_again_without_losing_links(spark, monkeypatch):
    rng = random.Random(2)
    codes = {7, *(7 ^ 1 << bit for bit in range(64)), *(rng.getrandbits(63) for _ in range(60))}
    rows = spark.createDataFrame([(c - 2**64 if c >> 63 else c, i) for i, c in enumerate(sorted(codes))], "fingerprint long, first_id long")
    whole = near_text.components(near_text.links(rows, 3)).count()
    monkeypatch.setattr(near_text, "SHARD_ROWS", 5)
    assert near_text.components(near_text.links(rows, 3)).count() == whole == 64


def test_packing_places_all_ids_without_gaps(spark):
    texts = ODD_TEXTS + noisy(3, 200)
    library = Library.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces = packing.token_pieces(documents(spark, texts), rank_file(), capacity=64)
    rows = packing.pack(pieces, blocks=2, capacity=64).collect()
    ids = {i: b"" for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(ids[r.doc_id]) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += r.tokens
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(r.length for r in rows) / 64 + 4


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streamed_tokens_equal_the_library(spark, file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    texts = [t or "" for t in ODD_TEXTS] + noisy(4, 800) + ["ererthtiononing" * 200]
    library = Library.from_file(path)
    rows = transducer.decode(transducer.encode(documents(spark, texts), path), path).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_counts_after_edits_equal_full_counts():
    rng, bpe = random.Random(5), word_tokens.encoder(rank_file())
    for text in noisy(5, 300) + ["", "ab  cd " * 300]:
        tree = edit_counts.CountTree(text, *_pieces(text, bpe), rank_file())
        for replacement in noisy(rng.random(), 4):
            start, length = rng.randrange(len(text) + 2), rng.randrange(9)
            text = text[:start] + replacement + text[start + length :]
            tree.edit(start, length, replacement)
            assert tree.text == text and tree.n_tokens == len(bpe.encode_ordinary(text))


def _pieces(text, bpe):
    found = edit_counts._PIECES.findall(text)
    return np.array(list(map(len, found)), np.int64), np.array([len(bpe.encode_ordinary(p)) for p in found], np.int64)


def test_model_counts_and_held_out_gain(spark):
    rng = random.Random(6)
    follows = {f"w{i}x{chr(97 + i % 8)}": [f"w{j}x{chr(97 + (i + 1) % 8)}" for j in range((i + 1) % 8, 80, 8)] for i in range(80)}
    texts = []
    for _ in range(300):
        words = [rng.choice(list(follows))]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    texts += ["New WORDS", "", None]
    rows = language_model.score_texts(documents(spark, texts), language_model.F.col("doc_id") % 5 != 0).collect()
    tokens = {i: (t or "").lower().split() + ["end"] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(tokens[r.doc_id]) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id]) and r.learned == bool(r.doc_id % 5)
    held_out = [r for r in rows if not r.learned and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_model_learns_which_word_follows_which(spark, monkeypatch):
    rng = random.Random(8)
    names = [f"w{i}same" for i in range(60)]
    texts = []
    for _ in range(400):
        at = rng.randrange(60)
        texts.append(" ".join(names[(at + i * 7) % 60] for i in range(30)))
    for documents_at_home in (language_model.HOME_DOCUMENTS, 50):
        monkeypatch.setattr(language_model, "HOME_DOCUMENTS", documents_at_home)
        rows = language_model.score_texts(documents(spark, texts + ["alone"]), language_model.F.col("doc_id") % 5 != 0).collect()
        held_out = [r for r in rows if not r.learned and r.n_tokens > 5]
        assert len(rows) == 401 and sum(r.score for r in held_out) > 0.3 * sum(r.base_score for r in held_out)


def test_quality_is_learned_and_odd_texts_are_scored(spark):
    rng = random.Random(7)
    good = [" ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(80)) + "." for _ in range(200)]
    bad = [" ".join("".join(rng.choices("ETAOIN", k=5)) + "!!" for _ in range(80)) for _ in range(200)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.classify(docs, labels, quality.F.col("doc_id") % 3 != 1).collect()
    assert len(rows) == 400 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.doc_id < 400)
    assert {r.score for r in quality.classify(docs, labels.limit(0), quality.F.lit(True)).collect()} == {1.0}
    assert {r.score for r in quality.classify(docs, labels.where("quality = 0"), quality.F.lit(True)).collect()} == {0.0}


def test_pseudonyms_keep_formats_and_links(spark):
    texts = [
        "ann.lee9@mail.example.org, +1 (988) 555-2485", "call +1 988 555 2485!", "4111111111111111 or 4111-1111-1111-1111",
        "2024-02-29 29.02.2024", "10.0.0.255 and 02/30/2020", "nothing 12345 here\n", None, "",
    ]
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for old, new in zip(texts, found):
        if old:
            assert re.sub("[a-z]", "a", re.sub(r"\d+", "9", old)) == re.sub("[a-z]", "a", re.sub(r"\d+", "9", new))
    digits = [re.sub(r"\D", "", t or "") for t in found]
    assert digits[0].endswith(digits[1]) and digits[1] != "19885552485" and "ann" not in found[0]
    card = [int(d) for d in digits[2][:16]]
    assert digits[2][:16] == digits[2][16:] and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert found[3][:10].split("-") == found[3][11:].split(".")[::-1] and "02/30/2020" in found[4] and "10.0.0.255" not in found[4]
    assert found[5:] == texts[5:]


def test_pseudonyms_replace_all_common_forms(spark):
    # Made up for the test: no number, date or password here is anyone's.
    values = [
        ["+44 20 7946 0958"], ["+33 1 23 45 67 89"], ["+49 30 12345678"], ["+49 (0)30/1234-5678"], ["1-800-555-1234"], ["+4915112345678"],
        ["2024-03-05", "T10:00"], ["2024-03-05", "/", "2024-04-10"], ["2024-03-05", "T10:00/", "2024-04-10", "T11:30"], ["05.03.2024", "-", "10.04.2024"],
        ["API_KEY=", "q8Zr71LmW0"], ["Password: ", "hunter2hunter"], ["token=", "abcdef123456"],
    ]
    kept = {"T10:00", "/", "T10:00/", "T11:30", "-", "API_KEY=", "Password: ", "token="}
    unchanged = ["v1.2-800-55", "5/2024", "a+b", "+1 234", "2024-03-05/index", "T10:00"]
    texts = [f"see {''.join(parts)}, then" for parts in values] + unchanged
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for parts, new in zip(values, found):
        at = len("see ")
        assert new.startswith("see ") and new.endswith(", then")
        for part in parts:
            other = new[at : at + len(part)]
            assert (other == part) == (part in kept), (parts, new)
            assert re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", part))) == re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", other)))
            at += len(part)
    assert found[len(values) :] == unchanged


def test_pseudonyms_are_one_to_one_and_leave_other_numbers(spark):
    # Made up for the test: valid card numbers from a counter, dates, addresses and look-alikes.
    def card(n):
        digits = f"4{n:014d}"
        total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits))
        return digits + str(-total % 10)

    values = [card(n * 7919) for n in range(800)] + [f"user{n}@mail.example" for n in range(800)] + [f"20{n // 28:02d}-03-{n % 28 + 1:02d}" for n in range(800)]
    values += [f"10.{n % 7}.{n // 7}.9" for n in range(800)] + [f"{n + 100}-45-6789" for n in range(500)]
    kept = ["order 1234567890123456", "978-0-306-40615-7", "1700000000000", "4111111111111112", "000-12-3456", "7536784127813050"]
    texts = values + kept + ["Ann.Lee@x.org", "ann.lee@x.org"]
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts).withColumn("found", packing.F.lit(1)), "key").orderBy("doc_id").collect()]
    assert len(set(found[: len(values)])) == len(values)
    assert sum(a == b for a, b in zip(values, found)) < 5
    assert all(card(int(new[1:15]))[:15] == new[:15] and card(int(new[1:15])) == new for new in found[:800] if new[0] == "4")
    assert found[len(values) : -2] == kept and found[-2].lower() == found[-1] != "ann.lee@x.org"


def test_pipeline_judges_rows_that_share_an_id_or_have_none(spark, tmp_path):
    rng = random.Random(9)
    good = [" ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(80)) + "." for _ in range(201)]
    bad = [" ".join("".join(rng.choices("ETAOIN", k=5)) + "!!" for _ in range(80)) for _ in range(201)]
    rows = [(i, t) for i, t in enumerate(t for pair in zip(good[1:], bad[1:]) for t in pair)]
    rows += [(900, good[0]), (900, bad[0]), (None, good[0]), (None, bad[0])]
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(good + good[:1])
    copies = [(7, good[0]), (7, good[0]), (None, good[0]), (9, good[0]), (None, good[1]), (None, good[1]), (3, good[2])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(copies, "doc_id long, text string"), str(tmp_path))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(7, good[0]), (None, good[1]), (3, good[2])} and kept.count() == 3


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    docs = documents(spark, ["same text for two of them"] * 2 + ODD_TEXTS).withColumn("score", packing.F.lit("kept"))
    for table in (docs, docs.limit(0)):
        folder = str(tmp_path / str(table.count()))
        table.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, folder)
            assert kept.columns == docs.columns
        assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == kept.count()
    assert kept.count() == 0
