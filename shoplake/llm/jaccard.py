"""Similarity join on word shingles: groups of documents linked by a high Jaccard similarity.

A document's set holds its distinct shingles of ``size`` words (A to Z in lower case). With fewer words
the whole sequence is one shingle; a text without words has an empty set and links with nothing. Two
documents link when 100 * intersection >= percent * union. For 80 percent and more the result is exact up
to chances like those of colliding 64-bit hashes; no list, group or partner is capped.

How links are found without comparing all pairs:

1. Documents with equal sets become one node.
2. Each set is cut into parts by hash. The number of parts exceeds the most shingles in which two
   linked sets can differ, so linked sets have a part in common. The parts key short inverted lists. Empty parts would key long ones,
   so a set with several of them is cut again in another way instead.
3. Each set also has a short profile: how many of its shingles fall in each of BINS bins. Two sets differ in at
   least as many shingles as their profiles do, so most unrelated texts of a list part before their sets are sent.
4. The best-connected node of each list is searched against the list's other nodes by T-occurrence search
   (DivideSkip): the query's inverted lists over a block of candidates are split into short ones,
   merged with a heap, and long ones, probed by binary search. Blocks are bounded.
5. Links join nodes into components. Lists with the same best-connected node are then taken together. Where
   their nodes lie in several components, each node outside that of the best-connected one is a query
   against all others. This happens inside the tasks, on blocks of bounded size, and a task returns only
   links that join two components. So many similar texts that just miss the limit never become a
   table of pairs, and a long text is sent once, not with each of its parts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import (
    BROADCAST_ROWS, hash_arrays, hashed_words, mixed, sized_broadcast, stored, stored_meanwhile, whole_text,
)
from shoplake.llm.components import connected_components

#: Words of a shingle, and the least similarity of linked documents in percent, unless others are given.
SHINGLE_WORDS, SIMILARITY = 3, 90
#: Shingles that are dealt to parts before empty parts in common cannot hide a link any more: a set of n
#: shingles is cut in PLACED / n ways at most.
PLACED = 320
#: Candidates of one query that a task takes at once.
BLOCK = 256
#: Shingles (8 bytes each) in a block of lists that are searched whole; a task takes two blocks at once.
BLOCK_SHINGLES = 1_000_000
#: Weight of the long lists' cost in DivideSkip's choice of their number.
PROBE_COST = 0.0085
#: Documents whose part keys meet in one bucket, on average.
BUCKET_DOCUMENTS = 2_000
#: Documents of a batch, and the mark of a key that several of them hold.
SHARED = 1 << 15
#: Bins of a profile, one byte each.
BINS = 128
#: Rows of a block up to which profiles are compared; beyond it the sets are short and are searched at once.
PROFILED_ROWS = 10_000
DESCRIBED = ["doc_id", "text_hash", "n_shingles", "node", "profile"]
SHARED_KEYS = "part bigint, batch bigint, holder int"
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a document's shingles of ``size`` words, from its word hashes."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for place in range(size):
        total += mixed(words[place:place + count] + np.uint64(place)) * factors[place]
    return np.unique(mixed(total))


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each bin, 255 at most."""
    return np.minimum(np.bincount((shingles % np.uint64(BINS)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def profiles_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)


def may_link(differences: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can link, from the differences of their profiles and the sizes of both sets together."""
    return (100 + percent) * np.abs(differences).sum(1, dtype=np.int64) <= (100 - percent) * sizes


def size_classes(most: int, percent: int = SIMILARITY) -> list[int]:
    """Starts of size classes, such that linked sets lie in the same or in neighbouring classes.

    Two classes start beyond the size ``most``: the next one, and the one that ends it.
    """
    starts = [1]
    while len(starts) < 3 or starts[-2] <= most:
        starts.append(-(-starts[-1] * 100 // percent) + 1)
    return starts


def part_keys(shingles: np.ndarray, starts: list[int], percent: int = SIMILARITY) -> np.ndarray:
    """Keys of the set's parts, for its own size class and the next one.

    There are two parts more than linked sets can differ in, so two parts are equal. If one of them is not
    empty, its key is common. Both can be empty only where each set has two empty parts; such sets are
    cut again by another hash, until the chance that this happens every time is negligible.
    """
    own = int(np.searchsorted(starts, len(shingles), side="right")) - 1
    keys = []
    for level in (own, own + 1):
        largest = starts[level + 1] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if not differ:
            continue
        parts = differ + 2
        for cut in range(-(-PLACED // starts[max(0, level - 1)])):
            scrambled = mixed(shingles ^ np.uint64(FACTORS[1] + cut))
            high, low = (scrambled >> np.uint64(32)).astype(float), (scrambled & np.uint64(0xFFFFFFFF)).astype(float)
            where = (scrambled % np.uint64(parts)).astype(np.int64)
            filled = np.bincount(where, minlength=parts) > 0
            total = np.bincount(where, high, parts).astype(np.uint64) * np.uint64(FACTORS[0])
            total += np.bincount(where, low, parts).astype(np.uint64)
            key = mixed(total + np.arange(parts, dtype=np.uint64) * np.uint64(FACTORS[2]) + np.uint64(level))
            keys.append(key[filled])
            if parts - filled.sum() < 2:
                break
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def _described(size: int, percent: int, bucket_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch one row with its documents, and one row with the part keys of each bucket.

    ``keys`` has each key of the batch once, with a document that holds it and a mark if others of the batch do
    too; ``more_keys`` has those others. So a part that very many documents hold is one entry per batch where
    batches meet. Copies of a set send their keys once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for whole in batches:
            for start in range(0, whole.num_rows, SHARED):
                batch = whole.slice(start, SHARED)
                sets = [shingle_set(w, size) for w in hash_arrays(batch.column("words"))]
                classes = size_classes(max(map(len, sets), default=1), percent)
                nodes = np.array([set_key(s) for s in sets])
                firsts = [i for i in np.unique(nodes, return_index=True)[1] if len(sets[i])]
                parts = [part_keys(sets[i], classes, percent).view(np.uint64) for i in firsts]
                described = pa.StructArray.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes), pa.array(map(profile, sets), pa.binary())],
                    DESCRIBED,
                )
                yield _rows([number], [-1], pa.ListArray.from_arrays([0, len(sets)], described))
                keys = np.concatenate([*parts, np.empty(0, np.uint64)])
                order = np.argsort(keys, kind="stable")
                holders = np.repeat(np.array(firsts, np.uint16), [len(p) for p in parts])[order]
                keys = keys[order]
                again = np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]
                marked = np.where(np.append(again[1:], False)[:len(keys)], holders | SHARED, holders)
                packed = [_by_bucket(keys[rows], held[rows], bucket_bits) for rows, held in ((~again, marked), (again, holders))]
                buckets = sorted({*packed[0], *packed[1]})
                none = (b"", b"")
                columns = [[which.get(b, none)[i] for b in buckets] for which in packed for i in (0, 1)]
                yield _rows([number] * len(buckets), buckets, pa.nulls(len(buckets), pa.list_(described.type)), *columns)
                number += 1

    return run


def _rows(numbers: list[int], buckets: list[int], documents: pa.Array, *packed: list[bytes]) -> pa.RecordBatch:
    columns = packed or [[b""] * len(buckets)] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array(buckets, pa.int64()), documents, *(pa.array(c, pa.binary()) for c in columns)],
        ["batch", "bucket", "documents", "keys", "holders", "more_keys", "more_holders"],
    )


def _by_bucket(keys: np.ndarray, holders: np.ndarray, bucket_bits: int) -> dict[int, tuple[bytes, bytes]]:
    """Sorted keys and their holders per bucket (the first bits of a key), with 32 more bits of each key.

    Keys that agree in these bits only make a list longer; links are found from the sets themselves.
    """
    buckets, short = keys >> np.uint64(64 - bucket_bits), (keys >> np.uint64(32 - bucket_bits)).astype(np.uint32)
    edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])) if len(keys) else np.zeros(1, int)
    return {int(buckets[a]): (short[a:b].tobytes(), holders[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)}


def _shared_keys(bucket: int, batches: np.ndarray, keys: np.ndarray, holders: np.ndarray) -> pa.Table:
    return pa.table({"part": (np.int64(bucket) << 32) | keys.astype(np.int64), "batch": batches, "holder": (holders & (SHARED - 1)).astype(np.int32)})


def _meet(key: tuple, group: pa.Table) -> pa.Table:
    """The keys of one bucket that several batches hold, or several documents of one batch."""
    found = [np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in (("keys", np.uint32), ("holders", np.uint16))]
    batches = np.repeat(group.column("batch").to_numpy(), [len(k) // 4 for k in group.column("keys").to_pylist()])
    order = np.argsort(found[0], kind="stable")
    keys, holders, batches = found[0][order], found[1][order], batches[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    shared = same[1:] | same[:-1] | (holders >= SHARED) if len(keys) else np.zeros(0, bool)
    return _shared_keys(key[0].as_py(), batches[shared], keys[shared], holders[shared])


def _others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys, holders = np.frombuffer(row["more_keys"], np.uint32), np.frombuffer(row["more_holders"], np.uint16)
            yield from _shared_keys(row["bucket"], np.full(len(keys), row["batch"]), keys, holders).to_batches()


def _with_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each place that a text's set is sent to; few rows at a time, because sets can be large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in enumerate(hash_arrays(batch.column("words"))):
                places, shingles = batch.column("places")[row].values, shingle_set(words, size).tobytes()
                yield pa.RecordBatch.from_arrays([*places.flatten(), pa.array([shingles] * len(places), pa.binary())], [*places.type.names, "shingles"])

    return run


class InvertedLists:
    """For each shingle, which of the candidate sets contain it."""

    def __init__(self, candidates: list[np.ndarray], percent: int = SIMILARITY) -> None:
        self.percent = percent
        self.sizes = np.array([len(c) for c in candidates])
        shingles, owner = np.concatenate(candidates), np.repeat(np.arange(len(candidates)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners, shingles = owner[order], shingles[order]
        edges = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1], [True]]))
        self.shingles, self.starts, self.ends = shingles[edges[:-1]], edges[:-1], edges[1:]
        # List number and owner in one sorted column, so that many probes are one binary search.
        self.postings = np.repeat(np.arange(len(self.shingles)), np.diff(edges)) * len(candidates) + self.owners

    def search(self, query: np.ndarray, itself: bool = False) -> list[int]:
        """Indexes of the candidate sets that link with the query set, by DivideSkip.

        If the query is one of the candidates (``itself``), lists that hold nothing else are left out. Where
        the others are too few for a link, the search ends there; the query's own index may be missing.
        """
        needed = -(-self.percent * (len(query) + self.sizes) // (100 + self.percent))
        near = needed[100 * self.sizes >= self.percent * len(query)]  # smaller sets cannot link
        if not len(near):
            return []
        least = int(near.min())
        place = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        place = place[self.shingles[place] == query]
        length = self.ends[place] - self.starts[place]
        if itself:
            place, length = place[length > 1], length[length > 1]
        if len(place) < least:
            return []
        long_lists = min(least - 1, int(least / (PROBE_COST * math.log2(max(2, length.max())) + 1)))
        order = np.argsort(length, kind="stable")
        short, probed = place[order[:len(place) - long_lists]], place[order[len(place) - long_lists:]]
        counts = np.zeros(len(self.sizes), np.int64)
        for one in heapq.merge(*(self.owners[self.starts[i]:self.ends[i]].tolist() for i in short)):
            counts[one] += 1
        kept = np.flatnonzero(counts >= least - long_lists)
        if len(kept) and len(probed):
            wanted = (np.sort(probed)[:, None] * len(self.sizes) + kept[None, :]).ravel()
            found = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            counts[kept] += (self.postings[found] == wanted).reshape(len(probed), len(kept)).sum(0)
        return [int(i) for i in kept if counts[i] >= needed[i]]


def occurrence_search(query: np.ndarray, candidates: list[np.ndarray], percent: int = SIMILARITY) -> list[int]:
    """Indexes of the candidate sets that link with the query set."""
    return InvertedLists(candidates, percent).search(query)


def _search(key: tuple, rows: pa.Table, percent: int) -> pa.Table:
    query, nodes = key[0].as_py(), rows.column("node").to_pylist()
    sets = [np.frombuffer(b, np.uint64) for b in rows.column("shingles").to_pylist()]
    own = nodes.index(query)
    others = [i for i in range(len(nodes)) if i != own]
    linked = occurrence_search(sets[own], [sets[i] for i in others], percent) if others else []
    return pa.table({"u": pa.array([query] * len(linked), pa.int64()), "v": pa.array([nodes[others[i]] for i in linked], pa.int64())})


def _search_list(key: tuple, rows: pa.Table, percent: int) -> pa.Table:
    """Links between components of some lists (or of two blocks of them), one for each two that they join."""
    nodes, roots = rows.column("node").to_pylist(), rows.column("root").to_pylist()
    lists = InvertedLists([np.frombuffer(b, np.uint64) for b in rows.column("shingles").to_pylist()], percent)
    above = {root: root for root in roots}

    def top(root: int) -> int:
        while above[root] != root:
            above[root] = root = above[above[root]]
        return root

    links = []
    for own, outside in enumerate(rows.column("outside").to_pylist()):
        if not outside:
            continue
        for other in lists.search(np.frombuffer(rows.column("shingles")[own].as_py(), np.uint64), itself=True):
            a, b = top(roots[own]), top(roots[other])
            if a != b:
                above[a] = b
                links.append((nodes[own], nodes[other]))
    return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("uv")})


def _sent_sets(docs: DataFrame, texts: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (node and other columns) with the node's ``shingles``, built from one of its texts (node, row_hash).

    The texts meet a small table of the places that need them, so each set is sent straight to its places.
    """
    places = stored(rows.join(texts, "node").groupBy("row_hash").agg(F.collect_list(F.struct(*rows.columns)).alias("places")), "set-places")
    row_hash = F.xxhash64("doc_id", F.xxhash64(whole_text())).alias("row_hash")
    chosen = docs.select("text", row_hash).join(sized_broadcast(places, BROADCAST_ROWS // 16), "row_hash")
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return hashed_words(chosen, "places").mapInArrow(_with_sets(size), f"{schema}, shingles binary")


def _possible_pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_shingles").to_numpy() + batch.column("query_shingles").to_numpy()
            near = may_link(profiles_of(batch.column("profile")) - profiles_of(batch.column("query_profile")), sizes, percent)
            yield batch.select(["query", "node"]).filter(pa.array(near))

    return run


def _possible_rows(rows: pa.Table, percent: int) -> pa.Table:
    """The rows of a block without the nodes that can link with none of another component."""
    if rows.num_rows <= PROFILED_ROWS:
        profiles, sizes, roots = profiles_of(rows.column("profile")), rows.column("n_shingles").to_numpy(), rows.column("root").to_numpy()
        kept = np.zeros(len(roots), bool)
        for own in np.flatnonzero(rows.column("outside").to_numpy()):
            others = np.flatnonzero((roots != roots[own]) & (100 * np.minimum(sizes, sizes[own]) >= percent * np.maximum(sizes, sizes[own])))
            near = others[may_link(profiles[others] - profiles[own], sizes[others] + sizes[own], percent)]
            kept[near] = True
            kept[own] |= len(near) > 0
        rows = rows.filter(pa.array(kept))
    return rows.drop_columns(["n_shingles", "profile"])


def _star_links(members: DataFrame, texts: DataFrame, with_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (u, v) of each best-connected node with the other nodes of its lists."""
    profiles = texts.select("node", "n_shingles", "profile")
    of_query = profiles.toDF("query", "query_shingles", "query_profile")
    listed = members.where("first != node").select(F.col("first").alias("query"), "node")
    pairs = stored(listed.join(profiles, "node").join(of_query, "query").mapInArrow(_possible_pairs(percent), "query bigint, node bigint"), "possible-links")
    blocks = pairs.groupBy("query").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = pairs.join(blocks, "query").select("query", "node", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    queries = blocks.select("query", F.col("query").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return with_sets(placed.unionByName(queries)).groupBy("query", "block").applyInArrow(lambda key, rows: _search(key, rows, percent), "u bigint, v bigint")


def _remaining_links(
    members: DataFrame, texts: DataFrame, with_sets: Callable[[DataFrame], DataFrame], roots: DataFrame, percent: int
) -> DataFrame:
    """Links (u, v) that join components which share a list."""
    rooted = stored(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-lists")
    open_lists = (
        rooted.groupBy("first")
        .agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
            F.max(F.when(F.col("node") == F.col("first"), F.col("root"))).alias("home"),
        )
        .where("low != high")
    )
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = rooted.join(open_lists, "first").select(
        "first", "node", "root", (F.col("root") != F.col("home")).alias("outside"), own.alias("own"), other.alias("other")
    )
    rows = placed.select("first", "node", "root", "outside", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    profiled = rows.join(texts.select("node", "n_shingles", "profile"), "node")
    possible = profiled.groupBy("first", "a", "b").applyInArrow(
        lambda rows: _possible_rows(rows, percent), "first bigint, node bigint, root bigint, outside boolean, a bigint, b bigint"
    )
    return with_sets(stored(possible, "possible-links")).groupBy("first", "a", "b").applyInArrow(lambda key, rows: _search_list(key, rows, percent), "u bigint, v bigint")


def _inverted_lists(listed: DataFrame) -> DataFrame:
    """(first, node, n_shingles): the nodes of all lists of two or more whose best-connected node is ``first``, itself included.

    The original of many altered copies keeps all its parts, so it meets more nodes in its lists than any
    copy does. It links with copies that do not link with each other.
    """
    lists = listed.groupBy("part").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("rows"))
    shared = stored(listed.join(lists.where("low != high").select("part", "rows"), "part").distinct(), "shared-parts")
    ranked = shared.join(shared.groupBy("node").agg(F.sum("rows").alias("met")), "node")
    first = ranked.groupBy("part").agg(F.max(F.struct("met", "node")).alias("best")).select("part", F.col("best.node").alias("first"))
    return shared.join(first, "part").select("first", "node", "n_shingles").distinct()


def link_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """One row per input row: doc_id, text_hash, n_shingles, group (equal for linked documents).

    A missing text counts as empty. Rows that repeat a doc_id are rows of their own. A document without
    shingles has a NULL group.
    """
    words = hashed_words(docs, "doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    bucket_bits = max(1, (docs.count() // BUCKET_DOCUMENTS).bit_length())
    schema = f"batch bigint, bucket bigint, documents array<struct<doc_id {kind}, text_hash bigint, n_shingles bigint, node bigint, profile binary>>, keys binary, holders binary, more_keys binary, more_holders binary"
    with stored_meanwhile(words.mapInArrow(_described(size, percent, bucket_bits), schema), "shingle-parts") as packed:
        placed = packed.where("bucket = -1").select("batch", F.posexplode("documents").alias("holder", "document")).select("batch", "holder", "document.*")
        placed = stored(placed, "described")
        keys = packed.where("bucket >= 0")
        found = keys.select("bucket", "batch", "keys", "holders").groupBy("bucket").applyInArrow(_meet, SHARED_KEYS)
        others = keys.where("length(more_keys) > 0").select("bucket", "batch", "more_keys", "more_holders").mapInArrow(_others, SHARED_KEYS)
        listed = stored(found.unionByName(others).join(placed, ["batch", "holder"]).select("part", "node", "n_shingles"), "shared-keys")
    described = placed.select(*DESCRIBED)
    members = stored(_inverted_lists(listed), "inverted-lists")
    texts = described.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min(F.xxhash64("doc_id", "text_hash")).alias("row_hash"), F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile")
    )
    texts = stored(texts, "node-texts")
    sets = lambda rows: _sent_sets(docs, texts.select("node", "row_hash"), rows, size)
    edges = stored(_star_links(members, texts, sets, percent), "links")
    roots = connected_components(edges)
    more = stored(_remaining_links(members, texts, sets, roots, percent), "links")
    if not more.isEmpty():
        roots = connected_components(edges.unionByName(more))

    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    return described.join(roots, "node", "left").select("doc_id", "text_hash", "n_shingles", group.alias("group"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the smallest doc_id of its group)."""
    grouped = stored(link_groups(docs, size, percent), "groups")
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """One row of each group of ``docs`` and all rows outside groups; all columns stay.

    A group holds all rows that links connect, so a row can go that links with the kept one only through others.
    Of each group the row with the smallest doc_id stays (a missing id comes last, then the smallest
    text hash decides). Rows without words all stay.
    """
    grouped = stored(link_groups(docs, size, percent), "groups")
    row = F.struct(F.col("doc_id").isNull().alias("m"), F.col("doc_id").alias("d"), F.col("text_hash").alias("t"))
    winners = grouped.where("group is not null").groupBy("group").agg(F.min(row).alias("winner"))
    marked = grouped.join(winners, "group").withColumn("row", row)
    dropped = stored(
        marked.where("row != winner").select(F.xxhash64("row.m", "row.d", "row.t").alias("row_hash")).distinct(), "dropped-rows"
    )
    repeated = stored(marked.where("row = winner").groupBy("winner").count().where("count > 1").select(
        F.xxhash64("winner.m", "winner.d", "winner.t").alias("row_hash")), "repeated-rows")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.xxhash64(whole_text())).alias("row_hash"),
    ).join(sized_broadcast(dropped), "row_hash", "left_anti")
    if not repeated.isEmpty():
        again = sized_broadcast(repeated)
        order = Window.partitionBy("row_hash").orderBy("row_hash")
        once = rows.join(again, "row_hash", "left_semi").withColumn("n", F.row_number().over(order)).where("n = 1").drop("n")
        rows = rows.join(again, "row_hash", "left_anti").unionByName(once)
    return rows.select("row.*")
