"""Mix sources to target weights with balanced sampling (the cube method).

Sources, in code-point order with a missing one last, weigh WEIGHTS in turn and share SHARE times all
words. No source gives more than MOST_REPEATS times its words; what it cannot give is shared again by
weight. A source that gives r times its words takes each document floor(r) times, and once more for a
balanced sample of its documents with inclusion probability r - floor(r).

The cube method moves these probabilities through the null space of two constraints, the number of
documents and the number of words, until all but two are 0 or 1. It runs in blocks of a source, then over
what the blocks leave, and last rounds the few documents that remain so that the word total errs least.
Random choices are seeded from the rows, so reruns agree.

Rows that repeat a doc_id with the same source and text are taken together. A missing text has no words
and is never taken; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import itertools
import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import sized_broadcast, stored, whole_text, words_of

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
#: Rows that one task balances at once.
BLOCK = 20_000
UNIT = "source string, row_hash bigint, rows bigint, words bigint, chance double"


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source, given its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    left, free, target = SHARE * sum(sizes.values()), set(order), {}
    while free:
        per_weight = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * per_weight > MOST_REPEATS * sizes[s]}
        if not full:
            return target | {s: weight[s] * per_weight for s in free}
        target |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def _direction(units: list[list]) -> list[float]:
    """A move that keeps the number of rows and words of two or three units; all zero if none exists."""
    if len(units) == 3:
        (a, x), (b, y), (c, z) = ((u[1], u[2]) for u in units)
        move = [float(b * z - c * y), float(c * x - a * z), float(a * y - b * x)]
        if any(move):
            return move
    (a, x), (b, y) = ((u[1], u[2]) for u in units[:2])
    return [float(b), -float(a), 0.0][:len(units)] if a * y == b * x else [0.0] * len(units)


def balance(units: list[list], land: bool, seed: str) -> list[tuple[int, float]]:
    """Move the chances of [row_hash, rows, words, chance] to 0 or 1; at most two stay between.

    With ``land`` these are rounded too, in the way that changes the number of words least.
    """
    pick, settled, open_units = random.Random(seed), [], []
    for unit in units:
        open_units.append(unit)
        while len(open_units) > 1:
            move = _direction(open_units)
            if not any(move):
                break
            up = min((1 - u[3]) / m if m > 0 else u[3] / -m for u, m in zip(open_units, move, strict=True) if m)
            down = min(u[3] / m if m > 0 else (1 - u[3]) / -m for u, m in zip(open_units, move, strict=True) if m)
            step = up if pick.random() * (up + down) < down else -down
            for u, m in zip(open_units, move, strict=True):
                u[3] += step * m
                if m and min(u[3], 1 - u[3]) < 1e-9:
                    u[3] = float(round(u[3]))
            settled += [(u[0], u[3]) for u in open_units if u[3] in (0.0, 1.0)]
            open_units = [u for u in open_units if u[3] not in (0.0, 1.0)]
    if land and len(open_units) == 2:
        # Give up the constraint on rows: words move from one unit to the other until one is settled.
        first, second = sorted(open_units, key=lambda u: u[2])
        step = min(1 - second[3], first[3] * first[2] / second[2]) if pick.random() < 0.5 else -min(
            second[3], (1 - first[3]) * first[2] / second[2])
        second[3] += step
        first[3] -= step * second[2] / first[2]
    if land and open_units:
        error = lambda taken: abs(sum(u[2] * (t - u[3]) for u, t in zip(open_units, taken, strict=True)))
        best = min(itertools.product((0.0, 1.0), repeat=len(open_units)), key=error)
        return settled + [(u[0], t) for u, t in zip(open_units, best, strict=True)]
    return settled + [(u[0], u[3]) for u in open_units]


def _block_balancer(land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: those that stay open until the end are short.
        block = block.sort_values(["words", "row_hash"], ascending=[False, True])
        units = [list(u) for u in zip(block.row_hash.tolist(), block.rows.tolist(), block.words.tolist(), block.chance.tolist(), strict=True)]
        chance = dict(balance(units, land, str(units[0][0])))
        return block.assign(chance=block.row_hash.map(chance))[["source", "row_hash", "rows", "words", "chance"]]

    return run


def _balanced(units: DataFrame) -> DataFrame:
    """(row_hash, chosen) for every unit."""
    done = []
    while True:
        blocks = units.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        last = (blocks.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = units.join(blocks, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.pmod(F.xxhash64("row_hash"), "blocks"))
        moved = stored(dealt.groupBy("source", "block").applyInPandas(_block_balancer(last), UNIT), "balanced")
        done.append(moved.where("chance in (0, 1)").select("row_hash", F.col("chance").cast("long").alias("chosen")))
        if last:
            return functools.reduce(DataFrame.unionByName, done)
        units = moved.where("chance not in (0, 1)")


def row_hash() -> Column:
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", F.xxhash64(whole_text()))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, size, source_size, target, taken, copies, row_hash.

    ``taken`` is the document's size times its ``copies`` in the mix. One row per source reaches the
    Spark driver.
    """
    source = F.col("source").cast("string")
    rows = docs.select("doc_id", source.alias("source"), F.size(words_of(whole_text())).cast("long").alias("size"), row_hash().alias("row_hash"))
    rows = stored(rows, "document-sizes")
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    plan = docs.sparkSession.createDataFrame(
        [(s, n, targets[s], targets[s] / n if n else 0.0) for s, n in sizes.items()],
        "of string, source_size bigint, target double, repeats double",
    )
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    chance = F.col("repeats") - F.floor("repeats")
    units = planned.where((F.col("size") > 0) & (chance > 0)).groupBy("row_hash").agg(
        F.first("source").alias("source"), F.count("*").alias("rows"), F.sum("size").alias("words"), F.first(chance).alias("chance")
    )
    chosen = _balanced(stored(units.select("source", "row_hash", "rows", "words", "chance"), "fractional"))
    copies = F.when(F.col("size") > 0, F.floor("repeats") + F.coalesce("chosen", F.lit(0))).otherwise(0)
    return planned.join(chosen, "row_hash", "left").withColumn("copies", copies.cast("long")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "row_hash"
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    mixed = mix_sources(docs).where("copies > 0").groupBy("row_hash").agg(F.first("copies").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_hash().alias("row_hash"))
    repeated = rows.join(sized_broadcast(stored(mixed, "mix")), "row_hash")
    return repeated.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
