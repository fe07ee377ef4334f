"""The operators applied to whole tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe, embedding_dedup, exact_dedup, html_text, jaccard, language_model, licences, merkle, mixing, quality, token_store, vector_codes,
)
from shoplake.llm import secret_scan as secrets
from shoplake.llm.common import read_table, stored
from shoplake.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the row that stays of all equal texts."""
    return exact_dedup.mark_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the quality rules' figures and whether it is kept."""
    scored = quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *figures, "base_failed", "kept", "ratio")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the smallest id of the group that shares nearly all its word shingles."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"), size=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the words that a mix of sources by target weights takes from it."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """For every document, its token ids, with digests of them and of the text decoded from them.

    The ids are stored in between, so that one Python process per task holds either the encoder or the decoder at work.
    """
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(stored(encoded, "token-ids"), path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to byte-pair tokens and decode it again."""
    return encode_and_decode(read_table(spark, root, "documents")).drop("ids")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the licence families that its notices name."""
    return licences.find_licences(read_table(spark, root, "documents"))


def token_store_contents(spark: SparkSession, root: str) -> DataFrame:
    """Store every document's tokens in directly addressable blocks and read them back as checksums."""
    path = scratch_path(spark, "token-store")
    token_store.write(read_table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID, path)
    return token_store.checksums(token_store.read(spark, path))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the places of credentials and random-looking strings."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its log probability under a model learned from the training documents."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every page, the text of its article."""
    return html_text.extract_texts(read_table(spark, root, "pages"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every vector, its close neighbours of the same label and whether it stands for its group."""
    return embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digest every document into one root, then check documents of which half have lost their line breaks."""
    docs = read_table(spark, root, "documents")
    row = lambda text: merkle.row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    proofs = merkle.prove(docs.select("doc_id", "source", row(F.col("text")).alias("leaf"), row(found).alias("claimed")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """For every usable vector, one byte of code for each quarter and what the codes lose."""
    codes, codebooks = vector_codes.compress(read_table(spark, root, "embeddings"))
    text = F.concat_ws("", F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))))
    return vector_codes.with_label_error(codes).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )
