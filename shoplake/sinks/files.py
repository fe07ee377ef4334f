"""File sinks: CSV, Parquet, month-partitioned Parquet and time-window replacement.

- ``write_csv``: a header line, embedded quotes doubled, blanks kept, NULL written as ``\\N`` so
  that it differs from the empty string (written ``""``). Backslashes in text are doubled, so a
  text value ``\\N`` is written ``\\\\N`` and never reads back as NULL. Struct columns travel as
  JSON text.
  Timestamps are written to the microsecond with their UTC offset, and doubles in full precision,
  so ``read_csv`` with the same schema returns the same rows.
- ``write_parquet``: each table replaces ``{root}/{table}.parquet``.
- ``write_partitioned``: adds ``year`` and ``month`` of the UTC time and replaces only the months
  present in the batch (dynamic partition overwrite); ZSTD compression and row groups of at most
  a million rows. A ``rebalance`` hint on the partition columns lets adaptive execution split a
  heavy month across tasks instead of writing it from one.
- ``replace_range``: replace one time window of a month-partitioned store with a batch.

Every write replaces its target (or, for partitions, the targeted months); reruns give the same
content.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans.concurrent import run_all
from shoplake.session import path_exists, remove_scratch, scratch_path
from shoplake.sources.downloads import in_window, parse_instant

log = logging.getLogger(__name__)

CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
}

#: Text with line breaks cannot be split by readers, so one task reads a whole file.
CSV_FILE_ROWS = 1_000_000
PARTITION_COLUMNS = ("year", "month")
MONTHS = T.StructType([T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS])
ROW_GROUP_ROWS = 1_000_000


def structs_as_json(df: DataFrame) -> DataFrame:
    """Struct columns replaced by their JSON text (NULL stays NULL)."""
    return df.select(
        *[
            (F.to_json(f"`{f.name}`") if isinstance(f.dataType, T.StructType) else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields
        ]
    )


def escape_text(c: Column) -> Column:
    """Double every backslash, so no text value can equal the NULL marker."""
    return F.regexp_replace(c, r"\\", r"\\\\")


def unescape_text(c: Column) -> Column:
    """Undo ``escape_text``: each doubled backslash becomes one."""
    return F.regexp_replace(c, r"\\\\", r"\\")


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV text with a header; structs are written as JSON."""
    text = structs_as_json(df)
    escaped = text.select(
        *[
            (escape_text(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(
                f.name
            )
            for f in text.schema.fields
        ]
    )
    escaped.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with ``schema``; struct columns are parsed from JSON.

    A cell that does not fit its declared type is an error (``FAILFAST``).
    """
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.StructType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.StructType)):
            c = unescape_text(c)
        if isinstance(f.dataType, T.StructType):
            c = F.from_json(c, f.dataType, {"mode": "FAILFAST"})
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_parquet(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Replace ``{root}/{table}.parquet`` with each table, concurrently; returns the paths written."""
    paths = {name: f"{root.rstrip('/')}/{name}.parquet" for name in tables}

    def write(name: str) -> str:
        tables[name].write.mode("overwrite").parquet(paths[name])
        return paths[name]

    return run_all({name: (lambda name=name: write(name)) for name in tables})


def with_partitions(df: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """Add ``year`` and ``month`` of the UTC time (NULL when the time is NULL)."""
    t = F.col(time_column)
    return df.withColumns({"year": F.year(t), "month": F.month(t)})


def partitioned_writer(df: DataFrame, partitions: T.StructType = MONTHS) -> DataFrameWriter:
    """A writer that replaces exactly the partitions present in ``df``."""
    return (
        df.hint("rebalance", *partitions.names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS))
        .partitionBy(*partitions.names)
    )


def write_partitioned(df: DataFrame, path: str, time_column: str = "timestamp") -> None:
    """Write ``df`` under ``path/year=Y/month=M``, replacing exactly the months present in it."""
    partitioned_writer(with_partitions(df, time_column)).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partitions: T.StructType = MONTHS) -> DataFrame:
    """Read a partitioned store; ``schema`` lists the data columns, the partition columns follow.

    Finer partitions, such as those of a stream's batches, do not show.
    """
    data = T.StructType([f for f in schema.fields if f.name not in partitions.names] + partitions.fields)
    return spark.read.schema(data).parquet(path).select(*[f"`{name}`" for name in data.names])


def months_in_window(start: dt.datetime, end: dt.datetime, inclusive_end: bool = False) -> list[tuple[int, int]]:
    """UTC (year, month) pairs that the window touches, in order."""
    last = end if inclusive_end else end - dt.timedelta(microseconds=1)
    if last < start:
        return []
    months, y, m = [], start.year, start.month
    while (y, m) <= (last.year, last.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def month_filter(months: list[tuple[int, int]]) -> Column:
    """Whether a stored row's month is one of consecutive ``months``; prunes partitions."""
    if not months:
        return F.lit(False)
    (first_year, first_month), (last_year, last_month) = months[0], months[-1]
    return (F.col("year") * 12 + F.col("month")).between(first_year * 12 + first_month, last_year * 12 + last_month)


#: Progress of window replacements, kept beside the store's months: a row when the staged copy is
#: complete and another when the store has taken it over.
REPLACEMENTS = "_replacements"
REPLACEMENT_SCHEMA = "staged string, emptied string, finished boolean, at timestamp"


def _record_replacement(spark: SparkSession, path: str, staged: str, emptied: str, finished: bool) -> None:
    row = spark.createDataFrame([(staged, emptied, finished, None)], REPLACEMENT_SCHEMA)
    row.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/{REPLACEMENTS}")


def _take_over(
    spark: SparkSession, path: str, staged: str, emptied: str, data_schema, partitions: T.StructType = MONTHS
) -> None:
    """Overwrite the store's partitions from a staged copy; ``emptied`` lists those left without rows."""
    rows = read_partitioned(spark, staged, data_schema, partitions)
    partitioned_writer(rows, partitions).parquet(path)
    for month in filter(None, emptied.split(",")):
        if path_exists(spark, f"{path}/{month}"):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{month}")
    _record_replacement(spark, path, staged, emptied, True)


def finish_replacements(spark: SparkSession, path: str, data_schema, partitions: T.StructType = MONTHS) -> None:
    """Complete a replacement that stopped after staging, so that no kept row is lost."""
    if not path_exists(spark, f"{path}/{REPLACEMENTS}"):
        return
    records = spark.read.schema(REPLACEMENT_SCHEMA).parquet(f"{path}/{REPLACEMENTS}")
    states = records.groupBy("staged", "emptied").agg(F.bool_or("finished").alias("finished"), F.min("at").alias("at"))
    for r in states.where("not finished").orderBy("at").collect():
        log.info("Finishing an interrupted replacement in %s", path)
        _take_over(spark, path, r.staged, r.emptied, data_schema, partitions)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partitions: T.StructType) -> None:
    """Replace the partitions present in ``rows``, which may be computed from the store at ``path`` itself.

    The rows are staged first, so a replacement that stops halfway is completed by ``finish_replacements``.
    """
    staged = scratch_path(spark, "replace-partitions")
    rows.write.parquet(staged)
    _record_replacement(spark, path, staged, "", False)
    _take_over(spark, path, staged, "", rows.schema, partitions)
    remove_scratch(spark, staged)


def replace_range(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    start,
    end,
    time_column: str = "timestamp",
    inclusive_end: bool = False,
    batch_in_window: bool = False,
) -> None:
    """Replace the rows of ``[start, end)`` in the month-partitioned store at ``path`` with ``batch``.

    The store keeps every row whose time is NULL or outside the window, whatever its other values,
    and gains the batch. With ``inclusive_end`` stored rows at exactly ``end`` are deleted too. A
    batch row outside the window is an error and nothing changes; an empty batch empties the
    window. The store is created when missing. A caller whose batch was selected by this very
    window passes ``batch_in_window`` to skip that check.

    Only the months the window touches are rewritten: their kept rows and the batch are staged in
    a scratch folder under the checkpoint folder, then those months are overwritten from the staged
    copy (never from the files being replaced), and months left without rows are replaced by an
    empty file. The months present in the staged copy are collected while writing it; there are at
    most as many as the window touches. The staged copy is removed once the replacement succeeded.
    A replacement that stopped halfway is completed from its staged copy first. One writer at a time.
    """
    lo, hi = parse_instant(start), parse_instant(end)
    window = in_window(time_column, lo, hi, inclusive_end)
    outside = ~F.coalesce(in_window(time_column, lo, hi, False), F.lit(False))
    if not batch_in_window and batch.where(outside).limit(1).count():
        raise ValueError(f"Batch has rows outside [{lo}, {hi})")
    data_schema = batch.schema
    months = months_in_window(lo, hi, inclusive_end)
    if not path_exists(spark, path):
        spark.createDataFrame([], with_partitions(batch, time_column).schema).write.partitionBy(
            *PARTITION_COLUMNS
        ).parquet(path)
    finish_replacements(spark, path, data_schema)
    store = read_partitioned(spark, path, data_schema)
    kept = store.where(month_filter(months)).where(~F.coalesce(window, F.lit(False)))
    staged_path = scratch_path(spark, "replace-range")
    months_seen = Observation()
    kept.unionByName(with_partitions(batch, time_column)).observe(
        months_seen, F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("months")
    ).write.parquet(staged_path)
    present = {(m["year"], m["month"]) for m in months_seen.get["months"]}
    emptied = ",".join(f"year={y}/month={m}" for y, m in months if (y, m) not in present)
    _record_replacement(spark, path, staged_path, emptied, False)
    _take_over(spark, path, staged_path, emptied, data_schema)
    remove_scratch(spark, staged_path)
    log.info("Replaced %s months of %s", len(months), path)
