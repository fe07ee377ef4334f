"""The quality rules' figures equal a plain count in Python; the ratio tells junk from trusted prose."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from corpus_rows import prose

from shoplake.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_figures_equal_brute_force(spark, odd_docs, odd_rows):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = quality.score_quality(odd_docs, labels).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=key) == sorted(((r[0], *figures(r[1])) for r in odd_rows), key=key)
    assert all(r.kept == (not r.base_failed) for r in got)


def test_junk_is_rejected_and_prose_kept(spark):
    pick = random.Random(5)
    junk = [" ".join("".join(pick.choice("bcdfgx#$%&7") for _ in range(6)) for _ in range(120)) for _ in range(60)]
    rows = [(i, prose(i, 120)) for i in range(240)] + [(1000 + i, t) for i, t in enumerate(junk)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in rows if i % 2 == 0], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert len(kept & set(range(240))) >= 237 and not kept & set(range(1000, 1060))


def test_every_labelled_document_takes_part(spark):
    """Labels of three million other documents do not push out those of the 300 documents at hand."""
    pick = random.Random(6)
    junk = [" ".join("".join(pick.choice("bcdfgx#$%&7") for _ in range(6)) for _ in range(120)) for _ in range(60)]
    rows = [(i, prose(i, 120)) for i in range(240)] + [(1000 + i, t) for i, t in enumerate(junk)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    own = spark.createDataFrame([(i, int(i < 1000)) for i, _ in rows if i % 2 == 0], "doc_id bigint, quality int")
    labels = own.union(spark.range(10_000, 3_010_000).selectExpr("id", "1"))
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert len(kept & set(range(240))) >= 237 and not kept & set(range(1000, 1060))


def test_percentiles_are_exact(spark):
    pick = random.Random(7)
    values = [round(pick.gauss(0, 1), 4) for _ in range(997)] + [0.25] * 300
    rows = spark.createDataFrame([(v,) for v in values], "ratio double")
    for share in (0.0, 0.001, 0.37, 0.6, 0.9, 1.0):
        assert quality.ratio_percentile(rows, share) == pytest.approx(rows.selectExpr(f"percentile(ratio, {share}D)").first()[0], abs=1e-12)
    assert quality.ratio_percentile(rows.where("ratio > 99"), 0.5) is None


def test_empty_table(spark, no_docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert quality.keep_good(no_docs, labels).count() == 0


def test_ngrams_leave_the_disk_once_documents_are_scored(spark, tmp_path, monkeypatch):
    made = []
    monkeypatch.setattr("shoplake.llm.common.scratch_path", lambda spark, label: made.append(f"{tmp_path}/shoplake/{label}") or made[-1])
    docs = spark.createDataFrame([(i, prose(i, 80)) for i in range(9)], "doc_id bigint, text string")
    scored = quality.score_quality(docs, spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int"))
    assert scored.count() == 9
    assert [path.rsplit("/")[-1] for path in made if not os.path.exists(path)] == ["quality-figures"]
