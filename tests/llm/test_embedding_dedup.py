"""Links among vectors equal those of a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from corpus_rows import with_clashing_columns

from shoplake.llm import embedding_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def near(pick, vector, cosine):
    """A vector at the given cosine to another."""
    vector = vector / np.linalg.norm(vector)
    across = pick.normal(size=len(vector))
    across -= across @ vector * vector
    return vector * cosine + across / np.linalg.norm(across) * math.sqrt(1 - cosine**2)


def made_rows():
    """Random vectors, chains and groups around the limit, copies, scaled copies and unusable vectors."""
    pick, vectors = np.random.default_rng(3), []
    for _ in range(300):
        vectors.append(pick.normal(size=12))
    for start in range(20):
        one = vectors[start]
        for cosine in (0.999, 0.985, 0.9801, 0.9799, 0.97):
            vectors.append(near(pick, one, cosine))
            one = vectors[-1] if start % 2 else one
    hot = pick.normal(size=12)
    vectors += [near(pick, hot, 0.992) for _ in range(150)] + [hot] * 40 + [hot * 1000, hot * 1e-30]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2 if i < 400 else 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [math.nan, *[1.0] * 11], [math.inf, *[1.0] * 11]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(1100 + i, rows[-50][1], None) for i in range(2)] + [(1200, rows[0][1][:6], 0), (1201, [*rows[0][1][:6], 0.0], 0)]
    return rows


def brute_force(rows):
    def direction(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array([*v, *[0.0] * (12 - len(v))])
        v = v / np.abs(v).max()
        return v / np.linalg.norm(v)

    known = [(i, d, label) for i, v, label in rows if label is not None and (d := direction(v)) is not None]
    alone = {i: (0, i, True) for i, *_ in rows}
    ids, matrix, labels = np.array([k[0] for k in known]), np.array([k[1] for k in known]), np.array([k[2] for k in known])
    links = (matrix @ matrix.T >= embedding_dedup.SIMILARITY) & (labels[:, None] == labels)
    low = ids
    while ((after := np.where(links, low, 10**6).min(1)) != low).any():
        low = after
    return alone | {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, links.sum(1), low, strict=True)}


@pytest.mark.parametrize("block", [40, 2048])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = made_rows()
    got = embedding_dedup.near_duplicates(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_partners_lie_in_visited_cells():
    pick = np.random.default_rng(8)
    for width in (2, 5, 30):
        cells = embedding_dedup.unit(pick.normal(size=(60, width)))
        ones = embedding_dedup.unit(pick.normal(size=(400, width)))
        others = np.array([near(pick, one, pick.uniform(0.98, 1)) for one in ones])
        visits = [embedding_dedup.visited_cells(rows, cells, 0.98) for rows in (ones, others)]
        assert all(a[0] in b or b[0] in a for a, b in zip(*visits, strict=True))


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (None, [0.0, 1.0], 1), (None, None, None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (None, 0, None, True)], key=repr)


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
