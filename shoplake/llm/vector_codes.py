"""Product codes of vectors: each vector is cut into parts, and each part becomes the number of its nearest codebook entry.

Components count in whole steps of 1/1024, so every figure is exact and does not depend on how rows are
distributed. The codebook of each part starts with the vectors of the smallest ids and is refined in rounds of
assigning all parts and averaging. Each task keeps its vectors in metric trees, built once and stored; a round
reads the trees and returns one partial sum per entry and task, which Spark adds up. Only codebooks reach the
driver.

Vectors that are missing or hold missing or non-finite components are left out. Shorter vectors count as filled
up with zeros. Components beyond 262,143 in size count as that. Of rows that repeat an id, those with the smaller
vector come first where codebooks start; missing ids come last. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import ball_tree
from shoplake.llm.common import finite_vector, sized_broadcast, stored, vector_rows

#: Parts of a vector, entries of a codebook, and rounds in which the codebooks are refined.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Steps per unit, and the largest number of steps.
STEPS, LARGEST = 1024, 2**28 - 1
TREE_FIELDS = "points binary, order binary, balls binary, sums binary, radii binary"

Batches = Iterator[pa.RecordBatch]


def whole_parts(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as whole numbers, by row, part and place in the part."""
    steps = np.clip(np.floor(vector_rows(vectors, width * parts) * STEPS), -LARGEST, LARGEST)
    return steps.astype(np.int64).reshape(len(vectors), parts, width)


def _trees(width: int, parts: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = whole_parts(batch.column("embedding"), width, parts)
            trees = [ball_tree.build(points[:, part]).to_bytes() for part in range(parts)]
            members = pa.StructArray.from_arrays([batch.column("vec_id"), batch.column("label")], ["vec_id", "label"])
            kind = pa.list_(pa.struct([(name, pa.binary()) for name in trees[0]]))
            whole = pa.ListArray.from_arrays([0, batch.num_rows], members)
            yield pa.RecordBatch.from_arrays([whole, pa.array([trees], kind)], ["members", "trees"])

    return run


def _totals(codebooks: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        parts, entries, width = codebooks.shape
        found = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, tree in enumerate(trees):
                    found[part] += ball_tree.totals(ball_tree.BallTree.from_bytes(tree, width), codebooks[part])
        used = np.argwhere(found[:, :, -1] > 0)
        sums = pa.array([found[part, entry] for part, entry in used], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*(pa.array(used[:, i], pa.int32()) for i in (0, 1)), sums], ["part", "entry", "sums"])

    return run


def refine(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of its parts, rounded down; an entry without parts stays."""
    partial = trees.select("trees").mapInArrow(_totals(codebooks), "part int, entry int, sums array<bigint>")
    summed = partial.select("part", "entry", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum("col").alias("total")).toArrow()
    part, entry, place, total = (summed.column(name).to_numpy() for name in ("part", "entry", "pos", "total"))
    found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    found[part, entry, place] = total
    count = found[:, :, -1:]
    return np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), codebooks)


def _codes(codebooks: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                trees = batch.column("trees")[row].as_py()
                found = [ball_tree.codes(ball_tree.BallTree.from_bytes(t, codebooks.shape[2]), c) for t, c in zip(trees, codebooks, strict=True)]
                members = batch.column("members")[row].values
                codes = pa.array(np.stack([code for code, _ in found], 1).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*members.flatten(), codes, pa.array(sum(e for _, e in found))], ["vec_id", "label", "codes", "error"])

    return run


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``vectors`` (vec_id, embedding, label), and the codebooks.

    The table has vec_id, label, codes (an entry number per part) and error (squared distances in steps,
    summed over parts). The codebooks are whole numbers by part, entry and place in the part.
    """
    kept = vectors.select("vec_id", "label", "embedding").where(finite_vector(F.col("embedding")))
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts)
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = whole_parts(start.column("embedding").combine_chunks(), width, parts).transpose(1, 0, 2)
    kinds = dict(kept.dtypes)
    members = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    trees = stored(kept.mapInArrow(_trees(width, parts), f"members array<struct<{members}>>, trees array<struct<{TREE_FIELDS}>>"), "vector-trees")
    for _ in range(rounds if start.num_rows else 0):
        codebooks = refine(trees, codebooks)
    return stored(trees.mapInArrow(_codes(codebooks), f"{members}, codes array<int>, error bigint"), "vector-codes"), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over the rows of the same label; missing labels are one group."""
    sums = stored(codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sized_broadcast(sums), F.col("label").eqNullSafe(F.col("group"))).drop("group")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
