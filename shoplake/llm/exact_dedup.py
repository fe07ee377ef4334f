"""Exact duplicate removal that keeps very large groups of copies out of the shuffle.

Texts are equal when they are identical after white space is deleted. A frequent-items sketch (the
Misra-Gries family) lists the digests that may have very many copies. Their winning rows are found
exactly with partial aggregation and broadcast, so each task settles copies of these texts by itself.
All other digests have few copies each and take an ordinary shuffle.

Of equal texts the row with the most code points stays, then the smallest ``doc_id`` (a missing id
comes last). A missing text counts as empty. Rows that repeat a ``doc_id`` are rows of their own: one
of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import WHITE_SPACE, stored, whole_text

#: Digests that the sketch reports, and the counters it keeps. A digest with more than about
#: 3.5 / SKETCH_COUNTERS of all rows is always among the reported ones.
FREQUENT_DIGESTS = 1000
SKETCH_COUNTERS = 16384


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without white space."""
    return F.sha2(F.translate(text, WHITE_SPACE, ""), 256)


def _rank() -> Column:
    """Orders rows of one digest: the smallest value stays."""
    return F.struct((-F.col("n_points")).alias("p"), F.col("doc_id").isNull().alias("m"), F.col("doc_id").alias("d"))


def _digests(docs: DataFrame) -> DataFrame:
    text = whole_text()
    return docs.select(
        "doc_id",
        text_digest(text).alias("text_sha256"),
        F.char_length(text).alias("n_points"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def frequent_winners(digests: DataFrame) -> DataFrame:
    """The winning row and exact size of each frequent digest; at most FREQUENT_DIGESTS rows."""
    listed = digests.selectExpr(
        f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS}) AS top"
    )
    frequent = listed.select(F.explode("top.item").alias("text_sha256"))
    return (
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(F.struct(_rank().alias("r"), "row_no")).alias("winner"), F.count("*").alias("group_size"))
    )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = stored(_digests(docs), "digests")
    winners = F.broadcast(stored(frequent_winners(digests), "frequent-digests"))
    hot = digests.join(winners, "text_sha256").select(
        "doc_id",
        F.col("winner.r.d").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        "text_sha256",
    )
    same = Window.partitionBy("text_sha256")
    best = F.min(F.struct(_rank().alias("r"), "row_no")).over(same)
    rest = (
        digests.join(winners, "text_sha256", "left_anti")
        .withColumns({"winner": best, "group_size": F.count("*").over(same)})
        .select(
            "doc_id",
            F.col("winner.r.d").alias("keep_id"),
            "group_size",
            (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
            "text_sha256",
        )
    )
    return hot.unionByName(rest)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Copies of frequent texts are dropped before the shuffle, so it carries one row of each.
    """
    winners = stored(frequent_winners(stored(_digests(docs), "digests")), "frequent-digests")
    text = whole_text()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        "doc_id",
        text_digest(text).alias("text_sha256"),
        F.char_length(text).alias("n_points"),
    )
    settled = rows.join(F.broadcast(winners), "text_sha256", "left").where(
        F.col("winner").isNull() | (_rank() == F.col("winner.r"))
        | (F.col("doc_id").isNull() & F.col("winner.r.m") & (F.col("n_points") == -F.col("winner.r.p")))
    )
    order = Window.partitionBy("text_sha256").orderBy(_rank())
    return settled.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
