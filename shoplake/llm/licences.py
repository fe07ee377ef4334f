"""Find licence notices in texts and name their families.

A logistic regression over sparse word n-grams (one and two words) classifies every paragraph (line) as
one of the families of ``licence_texts`` or as unknown. It is trained on the notices, on parts of them,
and on a bounded sample of the corpus's own paragraphs as the unknown class, those that mention licences
without wording of a notice included. The probability that a family needs is calibrated on further such
paragraphs, so that almost none of them is accepted. A prediction counts only if the paragraph also shares
most of its n-grams with a notice of the family, one that no other family has among them, or if it is a line
with little more than a licence's title or SPDX tag; for the latter, any family more likely than unknown will
do. Reserved rights mean a proprietary text only where no licence is granted beside them.

Copies of a text are scored each for itself, so their number does not change the verdict.

Scoring is column expressions and one broadcast join with the model's non-zero weights, which number
FEATURES at most. A missing or empty text has no paragraphs and no licence; an empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import lower_ascii, sized_broadcast, stored, whole_text
from shoplake.llm.licence_texts import MENTIONS, NOTICES, TITLES

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
FEATURES = 20_000
#: Paragraphs of the corpus, from the documents with the lowest text hashes, that stand for the unknown
#: class; half of them train the model and half calibrate it.
UNKNOWN_PARAGRAPHS = 2000
#: The share of calibration paragraphs that may pass for a licence.
FALSE_ALARMS = 0.001
#: Words of each training excerpt of a notice, and the words between the starts of two excerpts.
EXCERPT, STRIDE = 12, 4
#: The share of the shorter side's n-grams that a paragraph and a notice must have in common.
COMMON = 0.6
#: The same where the notice is the shorter side, as it is a small part of the paragraph.
CONTAINED = 0.8
#: N-grams that they share at least: those of three words in a row.
LEAST_COMMON = 5
#: N-grams that a line may hold beside those of a title: two more words, as in "GPL-2.0-or-later".
BESIDE_TITLE = 4


def word_grams(text: Column) -> Column:
    """The distinct word n-grams of a text (one and two words, A to Z in lower case)."""
    return F.array_distinct(_grams(F.regexp_extract_all(lower_ascii(text), F.lit(r"[\p{L}\p{N}]+"), 0)))


def _grams(words: Column) -> Column:
    """Words and pairs of neighbours; the pair's first word comes from the array moved by one place."""
    moved = F.concat(F.array(F.lit("")), words)
    pairs = F.zip_with(moved, words, lambda a, b: F.when(b.isNotNull() & (a != ""), F.concat_ws(" ", a, b)))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """row_no (one for each row), text_hash, place (from 0) and paragraph of every line with a character in it."""
    text = docs.select(whole_text().alias("whole")).select(
        F.monotonically_increasing_id().alias("row_no"), F.xxhash64("whole").alias("text_hash"), F.split("whole", "\n").alias("lines")
    )
    return text.select("row_no", "text_hash", F.posexplode_outer("lines").alias("place", "paragraph"))


def _worded(paragraphs: DataFrame) -> DataFrame:
    """The paragraphs (text_hash, place) that may be notices: they speak of licences and share most n-grams with a notice."""
    lines = [(text,) for kind in (NOTICES, TITLES) for texts in kind.values() for text in texts]
    known = paragraphs.sparkSession.createDataFrame(lines, "notice string").withColumn("grams", word_grams(F.col("notice")))
    named = paragraphs.where(F.regexp_like("paragraph", F.lit("(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut")))
    split = lambda rows, *columns: rows.select(*columns, F.size("grams").alias(f"{columns[0]}_size"), F.explode("grams").alias("gram"))
    met = split(named.withColumn("grams", word_grams(F.col("paragraph"))), "place", "text_hash").join(F.broadcast(split(known, "notice")), "gram")
    shared = met.groupBy("text_hash", "place", "notice", "place_size", "notice_size").count()
    return shared.where((F.col("count") >= LEAST_COMMON) & (F.col("count") >= COMMON * F.least("place_size", "notice_size"))).select("text_hash", "place")


def _examples(docs: DataFrame) -> DataFrame:
    """Labelled training rows (family index, grams) and calibration rows (NULL index)."""
    rows = []
    for index, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            words = notice.split()
            parts = [words[i:i + EXCERPT] for i in range(0, max(1, len(words) - EXCERPT // 2), STRIDE)] if len(words) > EXCERPT else []
            rows += [(float(index), notice)] * 5 + [(float(index), " ".join(p)) for p in parts]
        rows += [(float(index), title) for title in TITLES[family]] * 20
    rows += [(0.0, mention) for mention in MENTIONS] * 5
    known = docs.sparkSession.createDataFrame(rows, "label double, paragraph string")
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).where("length(text) > 0")
    lowest = stored(texts.select("text_hash").distinct().orderBy("text_hash").limit(UNKNOWN_PARAGRAPHS // 4), "ordinary-texts")
    first = texts.join(F.broadcast(lowest), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    ordinary = stored(_paragraphs(first), "ordinary-paragraphs")
    ordinary = ordinary.join(_worded(ordinary), ["text_hash", "place"], "left_anti").orderBy(F.xxhash64("text_hash", "place")).limit(UNKNOWN_PARAGRAPHS)
    split = F.when(F.pmod(F.xxhash64("place", "text_hash"), F.lit(2)) == 0, 0.0)
    return known.unionByName(ordinary.select(split.alias("label"), "paragraph")).select("label", word_grams(F.col("paragraph")).alias("grams"))


def train(docs: DataFrame) -> tuple[DataFrame, list[float], float]:
    """The model: weights (gram_hash, weights) of its non-zero features, intercepts, least probability."""
    examples = stored(_examples(docs), "licence-examples")
    labelled = examples.where("label is not null").coalesce(2)
    vectors = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=FEATURES, minDF=2, binary=True).fit(labelled)
    regression = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.9, maxIter=25, tol=1e-4)
    model = regression.fit(vectors.transform(labelled))
    matrix = np.zeros((len(FAMILIES), len(vectors.vocabulary)))
    matrix[:model.coefficientMatrix.numRows] = model.coefficientMatrix.toArray()
    bias = [*model.interceptVector.toArray().tolist(), *[-50.0] * len(FAMILIES)][:len(FAMILIES)]
    used = np.flatnonzero(np.abs(matrix).max(0) > 1e-6)
    weights = docs.sparkSession.createDataFrame(
        [(vectors.vocabulary[i], matrix[:, i].tolist()) for i in used], "gram string, weights array<double>"
    ).select(F.xxhash64("gram").alias("gram_hash"), "weights")
    others = model.transform(vectors.transform(examples.where("label is null")))
    sure = 1 - vector_to_array(F.col("probability"))[0]
    false = others.agg(F.percentile(sure, F.lit(1 - FALSE_ALARMS))).first()[0]
    return weights, bias, max(0.5, false or 0.0)


def _classified(paragraphs: DataFrame, model: tuple[DataFrame, list[float], float]) -> DataFrame:
    """Paragraphs (text_hash, place) predicted as a licence, with family, probability and whether it is sure.

    A paragraph without any of the model's features has the intercepts' class, unknown.
    """
    weights, bias, least = model
    grams = paragraphs.select("row_no", "text_hash", "place", word_grams(F.coalesce("paragraph", F.lit(""))).alias("grams"))
    hashed = grams.select("row_no", "text_hash", "place", F.explode_outer(F.transform("grams", lambda g: F.xxhash64(g))).alias("gram_hash"))
    met = hashed.join(F.broadcast(weights), "gram_hash")
    sums = [F.sum(F.get("weights", F.lit(i))).alias(f"s{i}") for i in range(len(FAMILIES))]
    scores = met.groupBy("row_no", "text_hash", "place").agg(*sums)
    scores = scores.select("text_hash", "place", F.array(*[F.col(f"s{i}") + F.lit(b) for i, b in enumerate(bias)]).alias("scores"))
    odds = scores.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    best = odds.select(
        "text_hash", "place",
        (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("index"),
        (1 - F.get("odds", F.lit(0)) / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
    )
    names = F.array(*[F.lit(f) for f in FAMILIES])
    return best.where("index > 0").select(
        "text_hash", "place", F.get(names, F.col("index")).alias("family"), "probability", (F.col("probability") > least).alias("sure")
    ).dropDuplicates(["text_hash", "place"])


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, licences (sorted families), notices (place, family, probability, match)."""
    predicted = stored(_classified(_paragraphs(docs), train(docs)), "licence-paragraphs")
    known = [(f, n, kind is TITLES) for kind in (NOTICES, TITLES) for f, texts in kind.items() for n in texts]
    notices = docs.sparkSession.createDataFrame(known, "family string, notice string, title boolean")
    notices = notices.select("family", word_grams(F.col("notice")).alias("notice"), "title")
    families = F.size(F.collect_set("family").over(Window.partitionBy("gram")))
    own = notices.select("family", F.explode("notice").alias("gram")).withColumn("families", families).where("families = 1")
    notices = notices.join(own.groupBy("family").agg(F.collect_set("gram").alias("own")), "family")
    hashes = stored(predicted.select("text_hash").distinct(), "licensed-texts")
    texts = docs.withColumn("text_hash", F.xxhash64(whole_text())).select("text", "text_hash")
    texts = texts.join(sized_broadcast(hashes), "text_hash", "left_semi")
    paragraphs = _paragraphs(texts).dropDuplicates(["text_hash", "place"]).join(predicted, ["text_hash", "place"])
    compared = paragraphs.withColumn("grams", word_grams(F.col("paragraph"))).join(F.broadcast(notices), "family")
    shared = F.size(F.array_intersect("grams", "notice"))
    size, whole = F.size("grams"), F.size("notice")
    titled = (shared == whole) & (size <= whole + BESIDE_TITLE)
    share = shared / F.least(size, whole)
    worded = F.col("sure") & (shared >= LEAST_COMMON) & F.arrays_overlap("grams", "own") & ((size <= whole) | (share >= CONTAINED))
    match = F.when(F.col("title"), titled.cast("double")).when(worded, share).otherwise(0.0)
    confirmed = (
        compared.groupBy("text_hash", "place", "family", "probability").agg(F.max(match).alias("match")).where(F.col("match") >= COMMON)
        .withColumn("granted", F.max(F.col("family") != "proprietary").over(Window.partitionBy("text_hash")))
        .where("family != 'proprietary' or not granted")
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_set("family")).alias("licences"), F.sort_array(F.collect_list(F.struct("place", "family", "probability", "match"))).alias("notices"))
    )
    ids = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    return ids.join(stored(confirmed, "licences"), "text_hash", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "notices"
    )
