"""Quality filter: fixed rules plus a log-likelihood ratio between trusted and raw text.

Rules count words, symbols, repeated lines and repeated three-word windows. The statistical verdict
hashes word and punctuation n-grams (one and two tokens) into buckets, counts the buckets over trusted
documents and over the whole corpus, and scores a document by the mean log ratio of the two smoothed
multinomials over its n-grams. Documents under a fixed threshold are rejected, so the same corpus
always gives the same verdicts. All labelled documents take part: four fifths of the trusted ones fit the
target, the rest of them and the poor ones set the threshold.

All work is column expressions. A missing text counts as empty; an empty text has no words and fails
the rules. Without any trusted document only the rules decide. Windows are compared by the
high bits of 64-bit hashes, 45 or more in texts of up to 500,000 words.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import WHITE_SPACE, sized_broadcast, stored, stored_meanwhile, whole_text, words_of

BUCKETS = 16384
#: Added to each bucket's count, as a share of the mean count.
SMOOTHING = 0.1
#: The share of trusted documents that may score under the threshold.
TRUSTED_LOSS = 0.001
#: The share of poor documents that may score over the poor end when the threshold is placed.
POOR_LOSS = 0.1
#: Bins that a difference of 1 between ratios is cut into when a percentile is looked up.
RATIO_BINS = 1000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _repeated_words(windows: str) -> Column:
    """Words covered by windows whose hash occurs twice or more, from their sorted start positions."""
    starts = F.col(windows)
    return F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1), p + 3) - p)),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )


def text_rules(docs: DataFrame) -> DataFrame:
    """doc_id with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the text's n-grams."""
    text = F.col("whole")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    sized = docs.select("doc_id", whole_text().alias("whole")).select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        words_of(text).alias("words"),
        lines.alias("lines"),
        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_extract_all(text, F.lit(TOKEN), 0).alias("tokens"),
    )
    words, tokens = F.col("words"), F.col("tokens")
    none = F.array().cast("array<bigint>")
    windows = F.when(
        F.size(words) > 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(none)
    pairs = F.when(
        F.size(tokens) > 1,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - 1), lambda i: F.xxhash64(F.get(tokens, i - 1), F.get(tokens, i))),
    ).otherwise(none)
    grams = F.concat(F.transform(tokens, lambda t: F.xxhash64(t)), pairs)
    hashed = sized.select(
        "doc_id", "text_hash", F.size(words).cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        F.transform(grams, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")).alias("grams"),
    )
    seen = F.col("windows")
    # One number holds a window's hash and, in as many low bits as the text needs, its place.
    places = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(seen) + F.lit(1.0)))).cast("long")
    numbered = F.transform(seen, lambda h, i: F.coalesce(h.bitwiseAND(-F.col("places")).bitwiseOR(i.cast("long")), F.lit(0).cast("long")))
    ordered = hashed.withColumn("places", places).withColumn(
        "ordered", F.when(F.size(F.array_distinct(seen)) < F.size(seen), F.sort_array(numbered))
    )
    by_hash = F.col("ordered")
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, F.col("places") - 1), F.lit(False))
    twice = F.filter(by_hash, lambda x, i: same(x, F.get(by_hash, i + 1)) | same(x, F.get(by_hash, i - 1)))
    starts = ordered.withColumn(
        "starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("places") - 1).cast("int")))
    )
    return starts.withColumn("n_repeat_words", F.coalesce(_repeated_words("starts"), F.lit(0).cast("long"))).drop(
        "windows", "places", "ordered", "starts"
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def fit_ratio(ruled: DataFrame, trusted_ids: DataFrame) -> list[float] | None:
    """log(trusted share / raw share) per bucket, or None if no trusted document has an n-gram.

    The raw counts cover every document. One row per bucket reaches the Spark driver.
    """
    marked = ruled.join(sized_broadcast(trusted_ids), "doc_id", "left")
    counts = (
        marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode("grams").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
        .collect()
    )
    raw_total, trusted_total = sum(r.raw for r in counts), sum(r.trusted for r in counts)
    if not trusted_total:
        return None
    by_bucket = {r.bucket: r for r in counts}

    def log_share(count: int, total: int) -> float:
        extra = SMOOTHING * total / BUCKETS
        return math.log((count + extra) / (total * (1 + SMOOTHING)))

    return [
        log_share(by_bucket[b].trusted, trusted_total) - log_share(by_bucket[b].raw, raw_total) if b in by_bucket else 0.0
        for b in range(BUCKETS)
    ]


def mean_ratio(ratios: list[float]) -> Column:
    """The mean log ratio over a document's n-grams; 0 if it has none."""
    table = F.lit(np.array(ratios))
    total = F.aggregate("grams", F.lit(0.0), lambda score, b: score + F.get(table, b))
    return total / F.greatest(F.size("grams"), F.lit(1))


def labelled_documents(labels: DataFrame) -> DataFrame:
    """Every labelled id once, with its quality and a fold from 0 to 4."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)))


def _counted(values: Column, rows: DataFrame) -> list[tuple]:
    return sorted((r.value, r.n) for r in rows.groupBy(values.alias("value")).agg(F.count("*").alias("n")).collect())


def _value_at(place: int, counted: list[tuple]) -> tuple:
    """The value at a place in the order of all values, and how many values are smaller."""
    before = 0
    for value, n in counted:
        if place < before + n:
            break
        before += n
    return value, before


def ratio_percentile(rows: DataFrame, share: float) -> float | None:
    """The exact percentile of ``ratio``, between two values in proportion; None without rows.

    Counts by narrow bins come first, so that only the distinct values of one or two bins are put in order.
    """
    of_bin = F.floor(F.col("ratio") * RATIO_BINS)
    bins = _counted(of_bin, rows)
    if not bins:
        return None
    place = (sum(n for _, n in bins) - 1) * share
    low, high = math.floor(place), math.ceil(place)
    first, before = _value_at(low, bins)
    near = _counted(F.col("ratio"), rows.where(of_bin.isin(first, _value_at(high, bins)[0])))
    under, over = _value_at(low - before, near)[0], _value_at(high - before, near)[0]
    return under if under == over else (high - place) * under + (place - low) * over


def fit_threshold(scored: DataFrame, labelled: DataFrame) -> float | None:
    """The lowest ratio to keep, from labelled documents that pass the rules and did not fit the target.

    It lies halfway between the lowest trusted ratios and the highest poor ones where these are
    apart; otherwise it gives up TRUSTED_LOSS of the trusted documents. None without trusted ones.
    """
    setting = sized_broadcast(labelled.where("quality = 0 or fold = 0"))
    judged = stored(scored.where(~F.col("base_failed")).join(setting, "doc_id").select("quality", "ratio"), "judged-ratios")
    good = ratio_percentile(judged.where("quality = 1"), TRUSTED_LOSS)
    poor = ratio_percentile(judged.where("quality = 0"), 1 - POOR_LOSS)
    return good if good is None or poor is None or poor > good else (good + poor) / 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: the rules' figures, base_failed, ratio (the mean log ratio) and kept."""
    labelled = stored(labelled_documents(labels), "labelled-documents")
    # The n-grams take about as much disk as the texts, so they go as soon as every document has its ratio.
    with stored_meanwhile(text_rules(docs), "quality-figures") as ruled:
        ratios = fit_ratio(ruled, labelled.where("quality = 1 and fold > 0").select("doc_id", F.lit(1).alias("trusted")))
        ratio = mean_ratio(ratios) if ratios else F.lit(0.0)
        scored = stored(ruled.withColumns({"base_failed": base_failed(), "ratio": ratio}).drop("grams"), "quality-scores")
    least = fit_threshold(scored, labelled)
    passes = F.lit(True) if least is None else F.col("ratio") >= F.lit(least)
    return scored.withColumn("kept", ~F.col("base_failed") & passes)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    # The verdict depends on the text alone, so equal texts share one row here.
    dropped = stored(score_quality(docs, labels).where("not kept").select("text_hash").distinct(), "rejected-texts")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(whole_text()).alias("text_hash"))
    return rows.join(sized_broadcast(dropped), "text_hash", "left_anti").select("row.*")
