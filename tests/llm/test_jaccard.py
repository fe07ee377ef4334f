"""Groups of near copies equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from corpus_rows import prose

from shoplake.llm import jaccard

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 90 * len(a | b)


def groups(rows):
    """The smallest id that each row reaches; ids are unique here."""
    sets, low = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def chained(seed, steps, words):
    """Texts that each change a few words of the one before, so ends of the chain do not link."""
    pick, text = random.Random(seed), prose(seed, words).split()
    for _ in range(steps):
        text = list(text)
        text[pick.randrange(len(text))] = f"w{pick.random()}"
        yield " ".join(text)


def test_groups_equal_all_pairs(spark, odd_rows):
    texts = [r[1] for r in odd_rows] + [t for s in range(40, 52) for t in chained(s, 8, 30 + 25 * (s % 5))]
    rows = list(enumerate(texts))
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)


def test_linked_sets_share_a_key_at_any_size():
    pick = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (4, 5, 8, 9, 12, 19, 30, 60, 150, 400):
            for _ in range(200):
                whole = np.unique(pick.integers(0, 1 << 60, size).astype(np.uint64))
                differ = len(whole) * (100 - percent) // 100
                edge = int(pick.integers(0, differ + 1))
                one, other = whole[edge:], whole[:len(whole) - (differ - edge)]
                starts = jaccard.size_classes(len(whole), percent)
                keys = [set(jaccard.part_keys(s, starts, percent).tolist()) for s in (one, other)]
                assert keys[0] & keys[1] or len(one) == len(other) == len(whole)


def test_table_of_very_short_texts(spark):
    rows = list(enumerate(["one", "two words", "Two  words", "now three words", "", "one"]))
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)


def test_occurrence_search_equals_set_comparison():
    pick = np.random.default_rng(3)
    for size in (1, 5, 40, 300):
        query = np.unique(pick.integers(0, 1 << 60, size).astype(np.uint64))
        others = []
        for changes in (0, 1, size // 20, size // 8, size):
            other = query.copy()
            other[:changes] = pick.integers(0, 1 << 60, changes)
            others.append(np.unique(other))
        want = [i for i, o in enumerate(others) if linked(set(query.tolist()), set(o.tolist()))]
        assert jaccard.occurrence_search(query, others) == want


def test_one_row_of_each_group_stays(odd_docs, odd_rows):
    kept = jaccard.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    sets = [shingles(t) for t in texts if shingles(t)]
    assert not any(linked(a, b) for i, a in enumerate(sets) for b in sets[:i])
    assert sum(not shingles(t) for t in texts) == sum(not shingles(r[1]) for r in odd_rows)


def test_empty_table(no_docs):
    assert jaccard.near_duplicates(no_docs).count() == 0
    assert jaccard.keep_one(no_docs).count() == 0


def test_profiles_part_unrelated_sets_but_no_linked_ones():
    pick = np.random.default_rng(8)
    counts = lambda s: np.frombuffer(jaccard.profile(s), np.uint8).astype(np.int16)[None]
    for percent in (80, 90):
        for size in (1, 9, 10, 60, 400, 50_000):
            whole = np.unique(pick.integers(0, 1 << 60, size).astype(np.uint64))
            differ = len(whole) * (100 - percent) // 100
            for edge in {0, differ // 2, differ}:
                one, other = whole[edge:], whole[:len(whole) - (differ - edge)]
                assert jaccard.may_link(counts(one) - counts(other), np.array([len(one) + len(other)]), percent).all()
        one, other = (pick.integers(0, 1 << 60, 400).astype(np.uint64) for _ in range(2))
        assert not jaccard.may_link(counts(one) - counts(other), np.array([800]), percent).any()


def test_sets_of_unrelated_texts_that_share_a_passage_are_not_sent(spark, monkeypatch):
    passage, sent, send = prose(70, 150), [], jaccard._sent_sets

    def counted(docs, texts, rows, size):
        sent.append(rows.count())
        return send(docs, texts, rows, size)

    monkeypatch.setattr(jaccard, "_sent_sets", counted)
    texts = [f"{prose(100 + i, 150)} {passage}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[0]} more"])), "doc_id bigint, text string")
    assert [r.doc_id for r in jaccard.near_duplicates(docs, size=5, percent=80).where("doc_id != component_id").collect()] == [60]
    assert sum(sent) == 2
