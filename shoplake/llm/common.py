"""Shared helpers: word splitting, stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import remove_scratch, scratch_path

#: The characters that separate words: the space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Sets of ids up to this many rows (16 bytes each) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where the driver found it.

    On a cluster the package must be installed or sent with ``--py-files``; this covers local sessions.
    """
    folder = str(Path(__file__).resolve().parents[2])
    spark.sparkContext.environment.setdefault("PYTHONPATH", folder)


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty if it has none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Copies written since each ``copies_removed`` that has not ended.
_OPEN: list[list[str]] = []


@contextmanager
def copies_removed(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what ``stored`` wrote inside; results must have been written elsewhere by then."""
    copies: list[str] = []
    _OPEN.append(copies)
    try:
        yield
    finally:
        _OPEN.remove(copies)
        for path in copies:
            remove_scratch(spark, path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read from there.

    The copy survives lost executors and cuts the lineage. It stays until the folder's own clean-up, because the
    returned DataFrame reads it lazily, or until the end of ``copies_removed``.
    """
    path = scratch_path(df.sparkSession, label)
    for copies in _OPEN:
        copies.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as read from a copy like that of ``stored``, which is removed at the end."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    remove_scratch(df.sparkSession, path)


def sized_broadcast(ids: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of ids for broadcasting if it has at most ``limit`` rows.

    A larger one is returned unmarked, so that joins with it shuffle both sides.
    """
    return F.broadcast(ids) if ids.count() <= limit else ids


def hashed_words(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` and ``words``: the 64-bit hashes of each text's words, A to Z in lower case."""
    # Most words are plain ASCII, for which the much faster ``lower`` does the same.
    lowered = lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(lower_ascii(w))
    return docs.select(*columns, words_of(whole_text()).alias("words")).withColumn("words", F.transform("words", lambda w: F.xxhash64(lowered(w))))


def hash_arrays(column) -> list:
    """The rows of an Arrow list column of 64-bit hashes as unsigned numpy arrays."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False).view("uint64"), column.offsets.to_numpy()
    return [flat[a - ends[0]:b - ends[0]] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def vector_rows(column, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as numpy rows of ``width`` components, filled up with zeros."""
    lengths, rows = np.diff(column.offsets.to_numpy()), np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def mixed(x):
    """Scramble unsigned 64-bit numpy values (a bijection), so that their sums and parts are random."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)
