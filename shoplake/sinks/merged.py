"""Tables that hold each key once, in its latest known state.

``merge_latest`` merges an extract into a stored table. Of all rows of a key, stored or new, one whole row
stays: the greatest by the given order. The result depends neither on the order of rows nor on repeated rows,
and merging an extract again changes nothing.

The table is partitioned by ranges of its numeric key. Keys grow with time, so an extract of recent rows touches
the last ranges only, and the others are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import path_exists
from shoplake.sinks.files import finish_replacements, read_partitioned, replace_partitions

#: Keys per partition of a merged table.
KEYS_PER_PART = 10_000_000
KEY_RANGE = "key_range"
KEY_RANGES = T.StructType([T.StructField(KEY_RANGE, T.LongType(), True)])


def latest_rows(df: DataFrame, key: str, newest: Column, ties: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the one with the greatest ``newest``, then the greatest ``ties`` in turn.

    NULL is smaller than any value and text compares by code point. Columns outside ``ties`` decide last.
    Each task sends at most one row per key.
    """
    others = [c for c in df.columns if c != key and c not in ties]
    state = F.struct(newest.alias("_newest"), *[F.col(f"`{c}`") for c in (*ties, *others)])
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(state).alias("_state"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_state.`{c}`") for c in df.columns])


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, one row per key."""
    return read_partitioned(spark, path, schema, KEY_RANGES).drop(KEY_RANGE)


def merge_latest(
    spark: SparkSession, path: str, extract: DataFrame, key: str, newest: Column, ties: Sequence[str],
    keys_per_part: int = KEYS_PER_PART,
) -> None:
    """Merge ``extract`` into the table at ``path``, which is created when missing. One writer at a time.

    A merge that stopped halfway is completed before the next one begins. Only the numbers of the key ranges
    that the extract touches reach the Spark driver.
    """
    if path_exists(spark, path):
        finish_replacements(spark, path, extract.schema, KEY_RANGES)
    key_range = F.expr(f"`{key}` div {keys_per_part}")
    rows = extract.where(F.col(key).isNotNull())
    if path_exists(spark, path):
        touched = [r[0] for r in rows.select(key_range).distinct().collect()]
        stored = read_partitioned(spark, path, extract.schema, KEY_RANGES).where(F.col(KEY_RANGE).isin(touched))
        rows = rows.unionByName(stored.drop(KEY_RANGE))
    replace_partitions(spark, path, latest_rows(rows, key, newest, ties).withColumn(KEY_RANGE, key_range), KEY_RANGES)
