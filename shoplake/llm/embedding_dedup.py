"""Near duplicates among embeddings: vectors of one label whose cosine similarity reaches a limit.

Spherical k-means divides all vectors into cells. Each vector has one home cell and also visits the cells in
which it can have a partner: for a vector x with home h, a linked vector can only live in cell c if
``x.(h - c) <= tan(limit angle) * |part of (h - c) across x|``. Pairs are therefore complete; the fit of the
cells changes the amount of work, not the result. Inside a cell, blocks of vectors are compared by matrix
products in double precision.

Equal vectors are compared once and counted with their copies. A cell or a label with very many vectors is
cut into blocks, and each pair of blocks is a group of its own. Its task returns one row per linked vector,
never the pairs. Comparisons within a cell of mutually close but different vectors grow with the square of
their number.

A vector that is missing, zero or holds missing or non-finite components links with nothing, and neither does
one without a label. Shorter vectors count as filled up with zeros. Rows that repeat an id are vectors of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import finite_vector, sized_broadcast, stored, vector_rows
from shoplake.llm.components import connected_components

#: Least cosine similarity of linked vectors.
SIMILARITY = 0.98
#: Vectors of the sample per cell, and rounds in which the cells are fitted to it.
SAMPLE_PER_CELL, ROUNDS = 64, 6
#: Cells at most; beyond it cells grow and are compared in more blocks.
MOST_CELLS = 16_384
#: Vectors in a block; a task compares two blocks at once.
BLOCK = 2048
#: Products of vectors and cells that a task holds at once.
PRODUCTS = 4_000_000
#: Added to what a vector may visit, far above rounding errors.
SLACK = 1e-6


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no missing or non-finite component, and one that is not zero."""
    return finite_vector(vector) & F.exists(vector, lambda x: x != 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; a zero row stays zero."""
    rows = rows / np.maximum(np.abs(rows).max(1, initial=0, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)


def _cell_sums(cells: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(vector_rows(batch.column("embedding"), cells.shape[1]))
            home = (rows @ cells.T).argmax(1)
            used = np.unique(home)
            sums = [rows[home == cell].sum(0) for cell in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums, pa.list_(pa.float64()))], ["cell", "total"])

    return run


def fit_cells(nodes: DataFrame, count: int, width: int) -> np.ndarray:
    """Directions of the cells, by spherical k-means on a sample of ``SAMPLE_PER_CELL`` vectors for each.

    The number of cells grows with the square root of the number of vectors, and the sample with it.
    """
    wanted = min(MOST_CELLS, 1 + int(math.sqrt(count) / 4))
    part = max(1, count // (wanted * SAMPLE_PER_CELL))
    sample = stored(nodes.where(F.pmod(F.xxhash64("node"), F.lit(part)) == 0).select("node", "embedding"), "vector-sample")
    first = sample.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(wanted).select("embedding").toArrow()
    if not first.num_rows:
        return np.zeros((1, width))
    cells = unit(vector_rows(first.column("embedding").combine_chunks(), width))
    for _ in range(ROUNDS):
        found = sample.select("embedding").mapInArrow(_cell_sums(cells), "cell int, total array<double>").toArrow()
        totals = np.zeros_like(cells)
        np.add.at(totals, found.column("cell").to_numpy(), vector_rows(found.column("total").combine_chunks(), width))
        cells = np.where(np.abs(totals).sum(1, keepdims=True) > SLACK, unit(totals), cells)
    return cells


def visited_cells(rows: np.ndarray, cells: np.ndarray, similarity: float) -> list[np.ndarray]:
    """For each unit vector its home cell, then the cells before it in which it can have a partner."""
    products = rows @ cells.T
    home = products.argmax(1)
    lead = products[np.arange(len(rows)), home][:, None] - products
    apart = np.maximum(2 - 2 * cells[home] @ cells.T, 0)
    reach = math.sqrt(1 - similarity**2) / similarity
    possible = lead <= reach * np.sqrt(np.maximum(apart - lead**2, 0)) + SLACK
    possible &= np.arange(len(cells)) < home[:, None]
    return [np.concatenate([[own], np.flatnonzero(others)]) for own, others in zip(home, possible, strict=True)]


def _placed(cells, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, PRODUCTS // len(cells.value))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                places = visited_cells(unit(vector_rows(some.column("embedding"), cells.value.shape[1])), cells.value, similarity)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(places, pa.list_(pa.int32()))], [*some.schema.names, "cells"])

    return run


def linked_rows(rows: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows link, as a symmetric matrix, where one of the two is in ``left`` and the other in ``right``."""
    links = (rows @ rows.T >= similarity) & (left[:, None] & right | right[:, None] & left)
    np.fill_diagonal(links, False)
    return links


def lowest_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that its links lead to."""
    low = np.arange(len(links))
    while True:
        next_low = np.minimum(low, np.where(links, low, len(links)).min(1, initial=len(links)))
        next_low = next_low[next_low]
        if (next_low == low).all():
            return low
        low = next_low


def _compare(key: tuple, group: pa.Table, width: int, similarity: float) -> pa.Table:
    """Per linked vector of two blocks: the copies it links with, and a vector that stands for its component here."""
    first, second = key[2].as_py(), key[3].as_py()
    rows = unit(vector_rows(group.column("embedding").combine_chunks(), width))
    block, home = group.column("own").to_numpy(), group.column("home").to_numpy(zero_copy_only=False)
    links = linked_rows(rows, block == first, block == second, similarity) & (home[:, None] | home)
    some = np.flatnonzero(links.any(1))
    links, nodes = links[np.ix_(some, some)], group.column("node").to_numpy()[some]
    return pa.table({
        "u": pa.array(nodes, pa.int64()),
        "v": pa.array(nodes[lowest_reached(links)], pa.int64()),
        "links": pa.array(links @ group.column("copies").to_numpy()[some], pa.int64()),
    })


def _links(nodes: DataFrame, similarity: float) -> DataFrame:
    """(u, v, links) of all linked vectors: partial counts, and edges that join what is linked."""
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    cells = nodes.sparkSession.sparkContext.broadcast(fit_cells(nodes, count, width))
    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    placed = stored(nodes.mapInArrow(_placed(cells, similarity), f"{schema}, cells array<int>"), "placed-vectors")
    visits = placed.select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells")
    blocks = stored(visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "cell-blocks")
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = visits.join(sized_broadcast(blocks), ["label", "cell"]).select("*", own.alias("own"), other.alias("other"))
    pairs = rows.select(
        "label", "cell", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        "own", (F.col("visit") == 0).alias("home"), "node", "copies", "embedding",
    )
    compare = lambda key, group: _compare(key, group, width, similarity)
    return stored(pairs.groupBy("label", "cell", "a", "b").applyInArrow(compare, "u bigint, v bigint, links bigint"), "vector-links")


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable by
    links, and ``kept`` marks the vector that stands for its component.
    """
    node = F.when(comparable(F.col("embedding")) & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(
            F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        ),
        "distinct-vectors",
    )
    found = _links(nodes, similarity)
    roots = connected_components(found.select("u", "v")).withColumnRenamed("root", "top")
    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    joined = nodes.select("node", "copies", "first_id").join(counts, "node", "left").join(roots, "node", "left")
    joined = stored(joined.withColumn("top", F.coalesce("top", "node")), "linked-vectors")
    lowest = joined.groupBy("top").agg(F.min("first_id").alias("component_id"))
    known = joined.join(lowest, "top").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
