"""Counts and the history-free score equal a plain count; the model predicts held-out text better."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplake.llm import language_model
from shoplake.llm.common import hashed_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_counts_and_base_score_equal_brute_force(odd_docs, odd_rows):
    counts = Counter(t for r in odd_rows if not held_out(r[0]) for t in tokens(r[1]))
    total = sum(counts.values())
    want = []
    for r in odd_rows:
        own = tokens(r[1])
        score = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        want.append((r[0] is None, r[0] or 0, held_out(r[0]), len(own), sum(t in counts for t in own), total, score))
    got = [(r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
           for r in language_model.score_texts(odd_docs).collect()]
    for a, b in zip(sorted(got), sorted(want), strict=True):
        assert a[:6] == b[:6] and a[6] == pytest.approx(b[6], rel=1e-9)


def test_rare_words_take_the_shuffle(odd_docs, monkeypatch):
    every = {(r.doc_id, r.n_tokens, r.n_known): r.base_score for r in language_model.score_texts(odd_docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    few = {(r.doc_id, r.n_tokens, r.n_known): r.base_score for r in language_model.score_texts(odd_docs).collect()}
    assert few.keys() == every.keys() and all(few[k] == pytest.approx(every[k]) for k in few)


def test_scores_do_not_depend_on_texts_at_a_time(odd_docs, monkeypatch):
    scores = lambda: sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 2)) for r in language_model.score_texts(odd_docs).collect())
    every = scores()
    monkeypatch.setattr(language_model, "TEXTS", 3)
    assert scores() == every


def test_only_a_to_z_are_lowered_before_hashing(spark):
    words = ["Plain", "ÄRGER", "Straße", "İZMİR", "ΣΟΦΟΣ", " X", "KK", "x1"]
    docs = spark.createDataFrame([(" \t" + "\n ".join(words) + "\r",), (" \x0b",), (None,)], "text string")
    plain = spark.createDataFrame([([w.translate(LOWER) for w in words],), ([],), ([],)], "words array<string>")
    want = plain.selectExpr("transform(words, w -> xxhash64(w)) words").collect()
    assert [r.words for r in hashed_words(docs).collect()] == [r.words for r in want]


def test_held_out_documents_score_better_than_without_history(spark, sf001):
    scored = language_model.score_texts(spark.read.parquet(f"{sf001}/documents.parquet")).where("held_out")
    base, model = scored.selectExpr("sum(base_score)", "sum(score)").first()
    assert base < model < 0


def test_chances_of_all_groups_add_up_to_one():
    pick = np.random.default_rng(3)
    bias, weights = language_model.tree_bias(pick.integers(1, 99, language_model.GROUPS).astype(float)), pick.normal(size=(1 << 10, 16)).astype(np.float32)
    total = 0.0
    for group in range(language_model.GROUPS):
        words = np.array([5 << 40, 9 << 40, group << 40], np.uint64)
        total += np.exp(sum(scores[2, branch[2]] for _, _, _, branch, scores in language_model.steps(words, bias, weights)))
    assert total == pytest.approx(1, abs=1e-4)


def test_weights_equal_plain_sums(spark):
    pick = np.random.default_rng(4)
    words = language_model.mixed(pick.integers(1, 20, 300).astype(np.uint64))
    words[49::50] = language_model.END
    training = spark.createDataFrame([(words.view(np.int64).tolist(),)], "words array<bigint>")
    counts = np.bincount(language_model.word_group(words), minlength=language_model.GROUPS).astype(float)
    sizes = counts + 2
    got = language_model.fit_weights(training, sizes, counts)
    want = np.zeros_like(got)
    for kind in range(3):
        seen, expected = np.zeros((2, *got.shape))
        for _, groups, rows, branch, odds, total in language_model.branch_odds(words, np.exp(language_model.tree_bias(sizes)), np.exp(want), kind):
            for group, row, taken, chances in zip(groups, rows[kind], branch, odds / total[:, None], strict=True):
                seen[row, taken] += sizes[group] / counts[group]
                expected[row] += sizes[group] / counts[group] * chances
        want += np.log((seen + language_model.PRIOR) / (expected + language_model.PRIOR)).astype(np.float32)
    assert np.abs(want).max() > 0.1 and np.allclose(got, want, atol=1e-4)


def test_known_word_pairs_gain_most(spark):
    """Made-up texts in which each word decides the next one, while all words are equally frequent."""
    docs = spark.createDataFrame([(i, " ".join(f"w{(i + k) % 50}" for k in range(200))) for i in range(200)], "doc_id bigint, text string")
    base, model, tokens = language_model.score_texts(docs).where("held_out").selectExpr("sum(base_score)", "sum(score)", "sum(n_tokens)").first()
    assert base / tokens < -1.5 and model / tokens > -0.4


def test_empty_table(no_docs):
    assert language_model.score_texts(no_docs).count() == 0
