"""Codes and codebooks equal those of plain rounds over all rows in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from corpus_rows import with_clashing_columns

from shoplake.llm import ball_tree, vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain_rounds(rows, parts, entries, rounds):
    """The same codes without trees: every part against every entry."""
    kept = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(1024 * x) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((points[:, :, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if step < rounds else ():
            if (mine := codes[:, part] == entry).any():
                books[part, entry] = points[mine, part].sum(0) // mine.sum()
    return {i: (c.tolist(), int(d.min(1).sum())) for (i, _), c, d in zip(kept, codes, distance, strict=True)}, books


def made_rows(count):
    """Clustered, repeated and unusable vectors; many parts lie equally near to several entries."""
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * (i % 5 > 0) + pick.normal(size=8) * 0.05 * (i % 3)).round(2).tolist(), i % 4 or None) for i in pick.permutation(count).tolist()]
    return [*rows, (count, None, 1), (count + 1, [None] * 8, 1), (count + 2, [math.nan] * 8, 2), (count + 3, [math.inf] * 8, None), (count + 4, [0.0] * 8, 2)]


@pytest.mark.parametrize("count, entries", [(1500, 30), (20, 256)])
def test_codes_equal_plain_rounds(spark, count, entries):
    rows = made_rows(count)
    found, books = vector_codes.compress(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)), 4, entries, 4)
    want, want_books = plain_rounds(rows, 4, entries, 4)
    assert (books == want_books).all()
    got = vector_codes.with_label_error(found).collect()
    assert {r.vec_id: (r.codes, r.error) for r in got} == want and len(got) == len(want)
    labels, sums = {i: label for i, _, label in rows}, {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)


def test_tree_assigns_like_a_full_comparison():
    pick = np.random.default_rng(6)
    for size, spread in ((1, 5), (700, 3), (700, 2000), (700, 2**28), (300, 0)):
        points = pick.integers(-spread, spread + 1, (size, 3)) + pick.integers(0, 4, (size, 1)) * spread
        entries = np.concatenate([points[:9], pick.integers(-spread, spread + 1, (9, 3)), points[:3]])
        tree = ball_tree.BallTree.from_bytes(ball_tree.build(points).to_bytes(), 3)
        distance = ((points[:, None] - entries) ** 2).sum(2)
        code, error = ball_tree.codes(tree, entries)
        assert (code == distance.argmin(1)).all() and (error == distance.min(1)).all()
        found = ball_tree.totals(tree, entries)
        assert (found[:, -1] == np.bincount(code, minlength=len(entries))).all()
        assert all((found[e, :-1] == points[code == e].sum(0)).all() for e in range(len(entries)))


def test_wholly_owned_balls_are_not_opened():
    pick = np.random.default_rng(7)
    entries = pick.integers(-10**6, 10**6, (20, 4))
    points = np.repeat(entries, 500, 0) + pick.integers(-9, 10, (10_000, 4))
    assert all(isinstance(owner, int) for _, owner in ball_tree.owners(ball_tree.build(points), entries))
    assert len(list(ball_tree.owners(ball_tree.build(points), entries))) < 200


def test_empty_table(spark):
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(found).count() == 0 and books.size == 0
