"""A manifest of a dataset as a Merkle tree: one root digest for all rows, and a proof for each row.

The rows of a group (a source) are the leaves of its tree, in the order of their ids; the trees' roots, in the
order of the group names, are the leaves of the whole dataset's tree. At every level runs of ``RUN`` neighbours
become the digest of their digests, until one node is left.

Rows are never sorted to find their places. Each group's ids are merged into a sparse bitmap of 64-bit words
with a directory of running popcounts, and the rank of an id in it is the row's place. Nodes are then gathered
into slot arrays of ``BLOCK`` neighbours by place; each array is reduced by several levels at once. On the way
back the arrays pass the neighbours' digests down to the rows.

Missing values differ from empty ones. A missing id comes before all others, a missing group too. Rows of one
group that repeat an id share a place: equal rows count once, and different ones are joined there, in the order
of their digests, before the tree begins. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import BROADCAST_ROWS, sized_broadcast, stored

#: Neighbours that become one node, levels that a task reduces at once, and the places that these take.
RUN, LEVELS = 3, 6
BLOCK = RUN**LEVELS
#: Bits of a word's number by which each directory level is finer than the one above it.
DIRECTORY_STEPS = (10, 16, 16)
PATH = "subroot string, before array<string>, after array<string>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes; a missing one is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _counted_before(counts: DataFrame, steps: tuple[int, ...] = DIRECTORY_STEPS) -> DataFrame:
    """Add ``before``, the sum of ``n`` over all smaller keys of a tree.

    Sums run inside short stretches of keys; the stretches' own sums are run in the same way.
    """
    stretch = F.shiftright("key", steps[0]) if steps else F.lit(0).cast("long")
    ahead = Window.partitionBy("tree", "stretch").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("stretch", stretch).withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    if not steps:
        return inside.drop("stretch")
    stretches = counts.groupBy("tree", stretch.alias("key")).agg(F.sum("n").alias("n"))
    above = _counted_before(stretches, steps[1:]).select("tree", F.col("key").alias("stretch"), F.col("before").alias("base"))
    return inside.join(above, ["tree", "stretch"]).withColumn("before", F.col("before") + F.col("base")).drop("stretch", "base")


def rank_directory(ids: DataFrame) -> DataFrame:
    """The bitmap of each tree's ids (tree, id) as (tree, key, bits, n, before, total), one row per used word of 64 ids."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = ids.groupBy("tree", F.shiftright("id", 6).alias("key")).agg(F.bit_or(bit).alias("bits"))
    words = stored(words.withColumn("n", F.bit_count("bits").cast("long")), "id-bitmaps")
    totals = words.groupBy("tree").agg(F.sum("n").alias("total"))
    return stored(_counted_before(words).join(totals, "tree"), "id-ranks")


def placed(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``place``, the rank of the row's id in its tree, and ``total``, the tree's number of places."""
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    found = rows.withColumn("key", F.shiftright("id", 6)).join(sized_broadcast(directory.drop("n"), BROADCAST_ROWS // 8), ["tree", "key"])
    return found.withColumn("place", F.col("before") + smaller).drop("id", "key", "bits", "before")


def name_places(names: DataFrame) -> DataFrame:
    """Add ``id``, the place of each distinct name in byte order, without one task that sees all names."""
    ranged = stored(names.repartitionByRange("tree").withColumn("part", F.spark_partition_id()), "ordered-names")
    parts = ranged.groupBy("part").count()
    offsets = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("offset"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("tree")) - 1
    return ranged.withColumn("own", own).join(F.broadcast(offsets), "part").select("tree", (F.col("own") + F.col("offset")).alias("place"))


@dataclass
class SlotArray:
    """Neighbouring nodes by place; ``levels`` holds the digests of each level, from the nodes up."""

    shared: dict[int, list[str]]
    levels: list[list[str]]

    @staticmethod
    def of(group: pa.Table) -> SlotArray:
        slots: dict[int, set[str]] = {}
        for place, leaf in zip(group.column("place").to_pylist(), group.column("digest").to_pylist(), strict=True):
            slots.setdefault(place, set()).add(leaf)
        shared = {place % BLOCK: sorted(slots[place]) for place in sorted(slots)}
        levels = [[one[0] if len(one) == 1 else digest(*one) for one in shared.values()]]
        whole = group.column("total")[0].as_py() <= BLOCK
        while len(levels) <= LEVELS and not (whole and len(levels[-1]) == 1):
            last = levels[-1]
            levels.append([digest(*last[i:i + RUN]) for i in range(0, len(last), RUN)])
        return SlotArray(shared, levels)

    def path(self, place: int, leaf: str) -> tuple[list[str], list[str]]:
        """What stands before and after a node at each level, up to the top of the array."""
        slot = place % BLOCK
        own = self.shared[slot]
        at = own.index(leaf)
        before, after = (["".join(own[:at])], ["".join(own[at + 1:])]) if len(own) > 1 else ([], [])
        for level in self.levels[:-1]:
            start = slot - slot % RUN
            before.append("".join(level[start:slot]))
            after.append("".join(level[slot + 1:start + RUN]))
            slot //= RUN
        return before, after


def _top(key: tuple, group: pa.Table) -> pa.Table:
    total = -(-group.column("total")[0].as_py() // BLOCK)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [total], "digest": [SlotArray.of(group).levels[-1][0]]})


def in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))


def node_levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, total, digest), then those that stand for whole blocks, up to one node per tree."""
    levels, most = [nodes], nodes.agg(F.max("total")).first()[0] or 1
    while most > 1 or len(levels) == 1:
        levels.append(stored(in_blocks(levels[-1].select("tree", "place", "total", "digest")).applyInArrow(
            _top, "tree string, place bigint, total bigint, digest string"), "tree-nodes"))
        most = -(-most // BLOCK)
    return levels


def _paths(group: pa.Table, above: pa.Table) -> pa.Table:
    array, top = SlotArray.of(group), above.to_pylist()[0]
    nodes = [(place, *array.path(place, leaf)) for place, leaf in zip(group["place"].to_pylist(), group["digest"].to_pylist(), strict=True)]
    return pa.table({
        "tree": group["tree"], "place": group["place"], "subroot": [top["subroot"]] * len(nodes),
        "before": pa.array([b + top["before"] for _, b, _ in nodes], pa.list_(pa.string())),
        "after": pa.array([a + top["after"] for _, _, a in nodes], pa.list_(pa.string())),
    })


def _checked(group: pa.Table, above: pa.Table) -> pa.Table:
    array, top, proofs, folded = SlotArray.of(group), above.to_pylist()[0], [], []
    for place, leaf, claim in zip(*(group[name].to_pylist() for name in ("place", "digest", "claimed")), strict=True):
        before, after = array.path(place, leaf)
        path = list(zip(before + top["before"], after + top["after"], strict=True))
        proofs.append(digest(*(side for sides in path for side in sides)))
        for left, right in path:
            claim = digest(left, claim, right)
        folded.append(claim)
    return pa.table({
        "doc_id": group["doc_id"], "leaf": group["digest"], "subroot": pa.array([top["subroot"]] * len(group), pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def _paths_below(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the paths of the top nodes down to the nodes of the second level."""
    for nodes in reversed(levels[1:-1]):
        above = stored(in_blocks(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(_paths, f"tree string, place bigint, {PATH}"), "tree-paths")
    return above


def prove(rows: DataFrame) -> DataFrame:
    """Build the tree over ``rows`` (doc_id, source, leaf, claimed) and check each row's claimed digest against it.

    ``leaf`` is the digest that the manifest records, ``claimed`` the digest of the row as it is found later.
    Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (digest of the row's proof) and
    folded_root, the root that follows from the claimed digest and the proof.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    first = F.lit(-(2**63)).cast("long")
    leaves = rows.select("doc_id", tree.alias("tree"), F.coalesce(F.col("doc_id").cast("long"), first).alias("id"), F.col("leaf").alias("digest"), "claimed")
    leaves = stored(placed(leaves, rank_directory(leaves.select("tree", "id"))), "placed-leaves")
    levels = node_levels(leaves)

    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    names = stored(name_places(subroots.select("tree")).join(subroots, "tree"), "sources")
    whole = names.select(F.lit("").alias("tree"), "place", F.lit(names.count()).cast("long").alias("total"), F.col("subroot").alias("digest"))
    source_levels = node_levels(whole)
    top = source_levels[-1].select("tree", "place", F.lit("").alias("subroot"), *[F.array().cast("array<string>").alias(side) for side in ("before", "after")])
    root = (source_levels[-1].first() or {"digest": None})["digest"]
    source_paths = _paths_below([whole, *source_levels], top).select("place", "before", "after")
    above = names.join(source_paths, "place").select("tree", F.lit(0).cast("long").alias("place"), "subroot", "before", "after")

    below = _paths_below(levels, above)
    kind = dict(rows.dtypes)["doc_id"]
    result = in_blocks(leaves).cogroup(below.groupBy("tree", "place")).applyInArrow(
        _checked, f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return result.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root")
