"""Awkward documents, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that operators might use for their own work.
CLASHING = ("row", "words", "whole", "winner", "kept", "size", "node", "text_hash", "row_hash", "root", "ids", "copies", "n", "text_sha256")


def prose(seed: int, words: int) -> str:
    """Invented sentences over a vocabulary of 900 words, in lines of 12 words."""
    pick = random.Random(seed)
    chosen = [f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.choice('lmnrst')}{pick.choice('aeiou')}" for _ in range(words)]
    return "\n".join(" ".join(chosen[i:i + 12]).capitalize() + "." for i in range(0, words, 12))


def odd_texts() -> list[str | None]:
    base = prose(1, 200)
    return [
        base, base.replace(" ", "  "), base.replace(" ", "\n"), base, base[:-4] + "end.", base + " extra",
        None, "", " \t\r\n", "one", "two words", "Two Words", "ab a b a b a b a b", "x" * 70_000, prose(2, 30_000),
        "naïve café   　 tea \U0001f375 é   end", "<|endoftext|> a<|endoftext|>b <|startoftext|>", "\x00 \x1f \x85 \x0b",
        "# * $ % & | < >\n\n# * $ % & | < >\nsame line\nsame line \nsame line", *(prose(s, 90) for s in range(10, 30)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.lit("extra") for c in CLASHING})
