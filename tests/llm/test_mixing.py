"""The mix meets each source's target, and reruns agree."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import mixing


def test_targets_share_out_what_full_sources_leave():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 900})
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(3000)
    assert targets[None] == pytest.approx(2 * 900) and targets["b"] == pytest.approx(1000)
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_balancing_keeps_totals_and_settles_all():
    pick = random.Random(1)
    units = [[i, 1, pick.randrange(1, 500), 0.37] for i in range(2000)]
    words = sum(u[2] * u[3] for u in units)
    sizes = {u[0]: u[2] for u in units}
    chosen = dict(mixing.balance([list(u) for u in units], True, "seed"))
    assert set(chosen.values()) <= {0.0, 1.0} and len(chosen) == 2000
    assert abs(sum(sizes[i] * c for i, c in chosen.items()) - words) <= 500
    assert abs(sum(chosen.values()) - 740) <= 2


def test_sources_come_near_their_targets(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randrange(1, 200), f"s{0 if i % 3 == 0 else i % 7}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target = {}, {}
    for r in got:
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size and r.taken % r.size == 0
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    again = mixing.mix_sources(docs.repartition(5))
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in got)


def test_odd_rows(odd_docs, odd_rows):
    got = mixing.mix_sources(odd_docs).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(r.size for r in got) == sorted(size(r[1]) for r in odd_rows)
    mix = mixing.take_mix(odd_docs)
    assert mix.columns == odd_docs.columns
    assert sum(size(r.text) for r in mix.collect()) == sum(r.taken for r in got)


def test_empty_table(no_docs):
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.take_mix(no_docs).count() == 0
