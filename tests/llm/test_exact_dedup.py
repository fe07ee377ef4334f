"""Exact duplicate removal equals grouping by the normalised text in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from shoplake.llm import exact_dedup


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def winners(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[digest(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    return {d: (None if min(g)[1] else min(g)[2], len(g)) for d, g in groups.items()}


def test_marks_equal_brute_force(odd_docs, odd_rows):
    got, want = exact_dedup.mark_duplicates(odd_docs).collect(), winners(odd_rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text_sha256) for r in got) == sorted((i is None, i or 0, digest(t)) for i, t, *_ in odd_rows)
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_rows_that_stay_keep_their_columns(odd_docs, odd_rows):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {digest(r.text): r.doc_id for r in kept.collect()} == {d: w[0] for d, w in winners(odd_rows).items()}
    assert kept.count() == len(winners(odd_rows))


def test_a_text_with_a_third_of_all_rows_is_settled_by_broadcast(spark):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i // 2}") for i in range(3000)]
    got = exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = winners(rows)
    assert len(got) == 3000 and all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)


def test_empty_table(no_docs):
    assert exact_dedup.mark_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_duplicates(no_docs).count() == 0
