"""Prepare a corpus for training: five stages from raw documents to tokens.

Each stage takes the session, the rows that the stage before it kept and the folder of the tables. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import exact_dedup, jaccard, mixing, quality
from shoplake.llm.common import copies_removed, read_table
from shoplake.llm.queries import encode_and_decode
from shoplake.session import remove_scratch, scratch_path


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike trusted text."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of documents that share four fifths of their five-word shingles."""
    return jaccard.keep_one(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row to tokens and check the way back: the ids, with digests of them and of the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", reject_poor_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``: one row of token ids for each time that the mix takes a document.

    Each stage's result is stored as Parquet and read by the next one, then removed with the stage's scratch data.
    The last result stays under the shared checkpoint folder.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        with copies_removed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if last:
            remove_scratch(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
