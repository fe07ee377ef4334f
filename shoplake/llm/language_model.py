"""Score texts with a hashed maximum-entropy language model over word classes.

A token's probability is factored: its class given the words before it, its subclass, its group within the
subclass, then the token within its group. Each of the first three steps is a softmax over 16 branches with
hashed features of the history: the previous word (bigram), the two previous words (trigram), and the word two
places back (skip). Each feature has weights of its own at every node of the class tree. Within a group, tokens
share the probability by their counts plus one, with one share left for unseen words. There are 4,096 groups, so
a frequent word has most of its group to itself.

All training documents take part in every count and every update. An update learns one kind of feature on top of
those before it: tasks add up how often each feature saw each branch, and how often the model so far expects it;
Spark sums these by feature, and the difference on the log scale sets the weights.
The number of weight rows grows with the training tokens, up to MOST_SLOTS, which bounds what each task holds
(64 bytes a row). Beyond that, features share rows more often; raise it where Python workers have more memory.

Scoring reads the words again in numpy batches. The counts of frequent words are sent to every task; other
words take a shuffle, so the vocabulary may grow without bound.

Tokens are the text's words (A to Z in lower case) and one end token. Documents whose CRC-32 of the id's
text, modulo FOLDS, equals HELD_OUT are scored but not learned from. A missing text counts as empty and
has just the end token. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import hashed_words, mixed, stored

FOLDS, HELD_OUT = 7, 2
#: The class tree: three steps of 16 branches lead to a group. NODES holds the number of each step's first node.
BRANCHES, GROUPS, NODES = 16, 4096, (0, 1, 17)
NODE_KEYS = mixed(np.arange(1, 274, dtype=np.uint64))
#: Rows of weights: one for TOKENS_PER_SLOT training tokens, within these limits (powers of two).
TOKENS_PER_SLOT, LEAST_SLOTS, MOST_SLOTS = 1024, 1 << 16, 1 << 19
#: Tokens without evidence that each weight starts with.
PRIOR = 30.0
#: Tokens that are worked on at a time.
BLOCK = 1 << 15
#: Texts that are scored at a time, which bounds the memory of a task.
TEXTS = 2000
#: Words whose counts every task holds, at most (16 bytes each).
FREQUENT_WORDS = 500_000
END = 0x51ED270B9F2A6D37


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def word_group(words: np.ndarray) -> np.ndarray:
    return ((words >> np.uint64(40)) & np.uint64(GROUPS - 1)).astype(np.int64)


def histories(words: np.ndarray, start: int, kinds: int) -> list[np.ndarray]:
    """The first ``kinds`` of bigram, trigram and skip features of the tokens in the block at ``start``.

    ``words`` holds whole documents that each end in END.
    """
    before = np.concatenate([np.full(2, END, np.uint64), words[max(start - 2, 0):start + BLOCK]])[-len(words[start:start + BLOCK]) - 2:]
    last, back = before[1:-1], before[:-2].copy()
    back[last == END] = END
    features = [lambda: mixed(last), lambda: mixed(last + mixed(back + np.uint64(2))), lambda: mixed(back + np.uint64(1))]
    return [feature() for feature in features[:kinds]]


def tree_bias(sizes: np.ndarray) -> np.ndarray:
    """Log share of every branch in its node, from the sizes of the groups."""
    levels = [sizes.reshape(-1, BRANCHES, GROUPS // BRANCHES ** (step + 1)).sum(2) for step in range(len(NODES))]
    nodes = np.concatenate(levels)
    return np.log(nodes / nodes.sum(1, keepdims=True)).astype(np.float32)


def branch_odds(words: np.ndarray, shares: np.ndarray, factors: np.ndarray, learned: int) -> Iterator[tuple]:
    """Each step down the class tree, by blocks: (block, groups, weight rows by feature, branch taken, odds, their sums).

    ``shares`` and ``factors`` are the exponentials of bias and weights, so that no token needs its own. Only the first
    ``learned`` kinds of features have a say; the weight rows of the next kind are there to be learned.
    """
    shift, ones = np.uint64(65 - len(factors).bit_length()), np.ones(BRANCHES, np.float32)
    for start in range(0, len(words), BLOCK):
        block, features = slice(start, start + BLOCK), histories(words, start, learned + 1)
        groups = word_group(words[block])
        for step, first in enumerate(NODES):
            node, branch = first + (groups >> (12 - 4 * step)), (groups >> (8 - 4 * step)) & (BRANCHES - 1)
            place = NODE_KEYS.take(node)
            slots = [(mixed(f ^ place) >> shift).astype(np.int64) for f in features]
            odds = shares.take(node, 0)
            for rows in slots[:learned]:
                odds *= factors.take(rows, 0)
            yield block, groups, slots, branch, odds, odds @ ones


def steps(words: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
    """Each step down the class tree, by blocks: (block, groups, weight rows by feature, branch taken, log probabilities)."""
    for *step, odds, total in branch_odds(words, np.exp(bias), np.exp(weights), 3):
        yield *step, np.log(odds / total[:, None])


def flat_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch in a row, and where each document starts."""
    column = batch.column("words")
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = np.unique(flat_words(batch)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def fit_weights(training: DataFrame, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of every hashed feature for the 16 branches of a node, by distributed gradient updates.

    ``sizes`` holds each group's tokens (``counts``), plus one for each of its words and one for unseen words.
    Tokens weigh as much more as their group was enlarged, so that it keeps room for words not met yet.
    """
    context = training.sparkSession.sparkContext
    slots = min(max(LEAST_SLOTS, 1 << (int(counts.sum()) // TOKENS_PER_SLOT).bit_length()), MOST_SLOTS)
    weights, shares, raised = np.zeros((slots, BRANCHES), np.float32), np.exp(tree_bias(sizes)), (sizes / np.maximum(counts, 1)).astype(np.float32)
    pairs = np.tile(np.arange(BRANCHES // 2), BLOCK)
    seen, expected = [f"seen{b}" for b in range(BRANCHES)], [f"expected{b}" for b in range(BRANCHES)]

    def gradients(shared, kind: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factors = shared.value
            found, guessed = np.zeros((2, slots * BRANCHES), np.float32)
            for batch in batches:
                # Summed by batch, because small shares added to a large 32-bit total would be lost.
                new_found, new_guessed = np.zeros((2, slots * BRANCHES), np.float32)
                for _, groups, rows, branch, odds, total in branch_odds(flat_words(batch)[0], shares, factors, kind):
                    weight = raised.take(groups)
                    np.add.at(new_found, rows[kind] * BRANCHES + branch, weight)
                    # Read as complex numbers, the chances of two branches are added at once.
                    chances, places = odds.reshape(-1) * np.repeat(weight / total, BRANCHES), np.repeat(rows[kind] * (BRANCHES // 2), BRANCHES // 2)
                    np.add.at(new_guessed.view(np.complex64), places + pairs[:len(places)], chances.view(np.complex64))
                found += new_found
                guessed += new_guessed
            found, guessed = found.reshape(slots, BRANCHES), guessed.reshape(slots, BRANCHES)
            used = np.flatnonzero(found.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in (*found.T, *guessed.T))], ["slot", *seen, *expected])

        return run

    moves = F.array(*[F.ln((F.col(s) + PRIOR) / (F.col(e) + PRIOR)).cast("float") for s, e in zip(seen, expected, strict=True)])
    # One task for each core, because each sends sums for nearly all rows of weights.
    training = training.coalesce(context.defaultParallelism)
    for kind in range(3):
        shared = context.broadcast(np.exp(weights))
        parts = training.mapInArrow(gradients(shared, kind), "slot bigint, " + ", ".join(f"{c} float" for c in seen + expected))
        moved = parts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in seen + expected]).select("slot", moves.alias("move")).toArrow()
        weights[moved["slot"].to_numpy()] += moved["move"].combine_chunks().flatten().to_numpy().reshape(-1, BRANCHES)
        shared.destroy()
    return weights


def frequent_words(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words from the lowest power of two that leaves at most FREQUENT_WORDS."""
    sizes = tokens.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("words")).orderBy(F.desc("power")).collect()
    total, least = 0, None
    for row in sizes:
        total += row.words
        if total > FREQUENT_WORDS:
            break
        least = 2 ** row.power
    if least is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    table = tokens.where(F.col("n") >= least).select("key", "n").toArrow()
    return table["key"].to_numpy(), table["n"].to_numpy()


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``base_score`` is the log-10 probability under counts plus one without any history, ``score`` that of
    the model.
    """
    with_end = F.concat("words", F.array(F.lit(END)))
    words = stored(hashed_words(docs, "doc_id", held_out().alias("held_out")).withColumn("words", with_end), "hashed-words")
    training = words.where("NOT held_out").select("words")
    tokens = stored(training.mapInArrow(_counted, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "token-counts")
    of_group = F.pmod(F.shiftrightunsigned("key", 40), F.lit(GROUPS)).alias("group")
    sizes, counts, vocabulary = np.ones(GROUPS), np.zeros(GROUPS), 0
    for row in tokens.groupBy(of_group).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row.group] += row.n + row.words
        counts[row.group], vocabulary = row.n, vocabulary + row.words
    train_tokens = int(counts.sum())
    model = (*frequent_words(tokens), np.exp(fit_weights(training, sizes, counts)), np.exp(tree_bias(sizes)), np.log10(sizes))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, factors, shares, group_size = shared.value
        # Words that are not among the frequent ones take the last place.
        log_times, number = np.append(np.log10(times + 1.0), 0.0), TaskContext.get().partitionId() << 40
        for batch in (whole.slice(first, TEXTS) for whole in batches for first in range(0, whole.num_rows, TEXTS)):
            flat, starts = flat_words(batch)
            chance = -group_size[word_group(flat)]
            for block, _, _, branch, odds, total in branch_odds(flat, shares, factors, 3):
                chance[block] += np.log(odds[np.arange(len(branch)), branch] / total) / np.log(10)
            place = pc.index_in(pa.array(flat.view(np.int64)), value_set=pa.array(known)).fill_null(len(known)).to_numpy()
            hit, frequent = place < len(known), log_times.take(place)
            lengths = np.diff(np.append(starts, len(flat)))
            rare = [np.unique(flat[a:a + n][~hit[a:a + n]], return_counts=True) for a, n in zip(starts, lengths, strict=True)]
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"), pa.array(number + np.arange(len(starts))), pa.array(lengths.astype(np.int64)),
                    pa.array(np.add.reduceat(hit.astype(np.int64), starts)), pa.array(np.add.reduceat(frequent, starts)), pa.array(np.add.reduceat(chance, starts)),
                    pa.array([r[0].view(np.int64) for r in rare], lists), pa.array([r[1] for r in rare], lists),
                ],
                ["doc_id", "held_out", "row_no", "n_tokens", "n_frequent", "frequent_score", "model", "rare", "times"],
            )
            number += len(starts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(words.mapInArrow(
        run, f"doc_id {kind}, held_out boolean, row_no bigint, n_tokens bigint, n_frequent bigint, frequent_score double, "
        "model double, rare array<bigint>, times array<bigint>"), "text-scores")
    rare = scored.select("row_no", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row_no", F.col("x.rare").alias("key"), "x.times")
    rest = rare.join(tokens, "key").groupBy("row_no").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score")
    )
    seen = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare", "times").join(rest, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + vocabulary + 1)))).alias("base_score"),
        (seen + F.col("model")).alias("score"),
    )
