"""Ingestion jobs: full snapshots of the shop tables and time-window loads of the download log.

``ingest_snapshot`` extracts named shop tables in full, validates every row against its contract
(warn and continue: a failing table is still written in full), and writes each table to any mix
of destinations:

- ``local``: CSV under ``csv_root/{table}.csv``,
- ``s3``: Parquet under ``parquet_root/{table}.parquet`` (any Hadoop file system URI),
- ``md``: appended to the catalog table ``database.{table}``.

``ingest_range`` loads one project's downloads for a half-open window ``[start, end)``: it
validates the nested rows (any failure stops the job before anything is written), then writes CSV,
year/month partitions, and a range-replaced table.

``backfill_range`` runs ``ingest_range`` window by window over a long span, recording each finished
window in a ledger so that a restart skips finished windows and redoes the unfinished one; window
loads replace their rows, so nothing is lost or doubled.

``merge_download_logs`` adds another log, whose columns may have drifted, to the main one and sets aside the
rows that break the contract.

Validation, counts and writes are Spark jobs over the whole tables; only counts, a bounded
sample of failures and the ledger's few rows reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.flatten import flatten_structs
from shoplake.operators.validation import failing_row_count, split_by_contract, validation_gate
from shoplake.plans.concurrent import run_all
from shoplake.schemas import DOWNLOAD_SCHEMA, FILE_DOWNLOADS, shop_contract
from shoplake.session import configure, path_exists, remove_scratch, scratch_path
from shoplake.sinks.catalog import append_table, ensure_database
from shoplake.sinks.files import (
    PARTITION_COLUMNS,
    month_filter,
    months_in_window,
    read_partitioned,
    replace_range,
    write_csv,
    write_partitioned,
)
from shoplake.sources.downloads import (
    conform_to_schema,
    extract_range,
    in_window,
    parse_instant,
    with_declared_columns,
)
from shoplake.sources.tables import clean_names, extract_tables

log = logging.getLogger(__name__)

DESTINATIONS = ("local", "s3", "md")


@dataclass(frozen=True)
class Destinations:
    """Where ingested tables go; a folder or database is needed only for its destination."""

    csv_root: "str | None" = None
    parquet_root: "str | None" = None
    database: "str | None" = None
    database_location: "str | None" = None
    range_table_root: "str | None" = None
    partitioned_root: "str | None" = None


def _check_destinations(destinations) -> list[str]:
    chosen = [destinations] if isinstance(destinations, str) else list(destinations)
    unknown = [d for d in chosen if d not in DESTINATIONS]
    if unknown or not chosen:
        raise ValueError(f"Unknown destinations {unknown}; choose from {DESTINATIONS}")
    return chosen


def _observed_write(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def ingest_snapshot(
    spark: SparkSession,
    table_names,
    source_root: str,
    outputs: Destinations,
    destinations=("local",),
    fmt: str = "parquet",
    options: "dict | None" = None,
    sample_size: int = 10,
) -> DataFrame:
    """Extract, validate and write shop tables: ``table_name, rows_read, rows_failing, rows_written``.

    Unknown table or destination names are rejected before any work. Each source table is read once:
    it is written as Parquet, and other destinations are written from that copy, so all outputs hold
    the same rows even if the source changes meanwhile. Validation only warns, so it needs no pass of
    its own: rows and contract failures are counted during the first write. Failures are logged with
    a bounded sample afterwards.
    """
    configure(spark)
    chosen = _check_destinations(destinations)
    names = clean_names(table_names)
    contracts = {name: shop_contract(name) for name in names}
    tables = extract_tables(spark, names, root=source_root, fmt=fmt, options=options)
    if "md" in chosen:
        ensure_database(spark, outputs.database, outputs.database_location)

    validated = {name: Observation() for name in names}

    def write(name: str, destination: str, df: DataFrame) -> int:
        if destination == "local":
            return _observed_write(df, lambda d: write_csv(d, f"{outputs.csv_root}/{name}.csv"))
        return _observed_write(df, lambda d: append_table(spark, d, outputs.database, name, outputs.database_location))

    def ingest(name: str) -> list[int]:
        """Write one table to every destination; returns the rows written to each."""
        failing = failing_row_count(tables[name], contracts[name]).alias("failing")
        source = tables[name].observe(validated[name], F.count(F.lit(1)).alias("rows"), failing)
        others = [d for d in chosen if d != "s3"]
        if len(chosen) == len(others) == 1:
            return [write(name, others[0], source)]
        keeps_copy = "s3" in chosen
        copy = f"{outputs.parquet_root.rstrip('/')}/{name}.parquet" if keeps_copy else scratch_path(spark, "snapshot-copy")
        written = [_observed_write(source, lambda d: d.write.mode("overwrite").parquet(copy))]
        stored = spark.read.schema(tables[name].schema).parquet(copy)
        written += run_all({d: (lambda d=d: write(name, d, stored)) for d in others}).values()
        if not keeps_copy:
            remove_scratch(spark, copy)
        return written

    done = run_all({n: (lambda n=n: ingest(n)) for n in names})
    measured = {n: (int(validated[n].get["rows"]), int(validated[n].get["failing"])) for n in names}
    gate = validation_gate(
        {n: (tables[n], contracts[n]) for n in names}, mode="warn", sample_size=sample_size, measured=measured
    )
    results = []
    for name in names:
        log.info("Ingested %s: %s rows read, written %s", name, gate.rows[name], done[name])
        results.append((name, gate.rows[name], gate.counts[name], min(done[name])))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_failing bigint, rows_written bigint"
    )


def ingest_range(
    spark: SparkSession,
    downloads: DataFrame,
    project: str,
    start,
    end,
    outputs: Destinations,
    time_column: str = "timestamp",
    destinations=("local", "s3", "md"),
    table_name: str = "file_downloads",
    sample_size: int = 10,
    keep_rest_of_month: bool = False,
) -> DataFrame:
    """Load one project's downloads in ``[start, end)``; returns the batch, structs flattened.

    The batch is read from the source once and staged as Parquet in the shared checkpoint folder, so
    validation and all three writes see the same rows and a lost executor recomputes nothing
    upstream. Contract failures are counted on the rows as extracted; any failure raises before the
    batch takes the declared schema and before a write. Absent columns are loaded as NULL. The three
    writes are independent and run concurrently.
    ``local`` replaces ``csv_root/{table}.csv``, ``s3`` replaces the batch's months under
    ``partitioned_root`` (with ``keep_rest_of_month`` only the window's rows in them), and ``md`` replaces the window's rows in the store at
    ``range_table_root``. Rerunning the same window leaves every output unchanged. Conforming
    renames columns by position, so the writes use the declared name of the time column. With ``md``
    the returned batch is read from that store and the staged copy is removed.
    """
    configure(spark)
    chosen = _check_destinations(destinations)
    selected = extract_range(downloads, project, start, end, time_column)
    counted = Observation()
    observed = selected.observe(
        counted, F.count(F.lit(1)).alias("rows"), failing_row_count(selected, FILE_DOWNLOADS).alias("failing")
    )
    staged_path = scratch_path(spark, "range-batch")
    observed.write.parquet(staged_path)
    staged = spark.read.schema(selected.schema).parquet(staged_path)
    measured = {table_name: (int(counted.get["rows"]), int(counted.get["failing"]))}
    validation_gate({table_name: (staged, FILE_DOWNLOADS)}, mode="fail", sample_size=sample_size,
                    key_columns={table_name: "url"}, measured=measured)
    declared = with_declared_columns(staged)
    batch = conform_to_schema(declared, DOWNLOAD_SCHEMA)
    time_column = DOWNLOAD_SCHEMA.names[declared.columns.index(time_column)]

    def replace_window(path: str) -> None:
        replace_range(spark, path, batch, start, end, time_column, batch_in_window=True)

    def write_months() -> None:
        if keep_rest_of_month:
            replace_window(outputs.partitioned_root)
        else:
            write_partitioned(batch, outputs.partitioned_root, time_column)

    writes = {
        "local": lambda: write_csv(batch, f"{outputs.csv_root}/{table_name}.csv"),
        "s3": write_months,
        "md": lambda: replace_window(outputs.range_table_root),
    }
    run_all({d: writes[d] for d in chosen})
    if "md" not in chosen:
        return flatten_structs(batch)
    remove_scratch(spark, staged_path)
    store = read_range_table(spark, outputs.range_table_root)
    return store.where(in_window(time_column, start, end))


def month_windows(start, end) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive UTC windows ``[a, b)`` from ``start`` to ``end``, split at month starts."""
    lo, hi = parse_instant(start), parse_instant(end)
    windows = []
    while lo < hi:
        nxt = dt.datetime(lo.year + (lo.month == 12), lo.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        windows.append((lo, min(nxt, hi)))
        lo = min(nxt, hi)
    return windows


def fixed_windows(start, end, length: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive windows ``[a, b)`` of ``length`` from ``start``; the last one ends at ``end``."""
    if length <= dt.timedelta(0):
        raise ValueError(f"Window length {length} is not positive")
    lo, hi = parse_instant(start), parse_instant(end)
    windows = []
    while lo < hi:
        windows.append((lo, min(lo + length, hi)))
        lo += length
    return windows


# One row per finished window of a project; bounds are ISO-8601 UTC text, so reading them needs
# no time zone.
LEDGER_SCHEMA = "project string, window_start string, window_end string, finished_at string"


def finished_windows(spark: SparkSession, ledger_path: str, project: str) -> set[tuple[dt.datetime, dt.datetime]]:
    """Windows of ``project`` recorded as finished in the ledger (none when there is no ledger yet)."""
    if not path_exists(spark, ledger_path):
        return set()
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    rows = ledger.where(F.col("project") == F.lit(project)).select("window_start", "window_end").collect()
    return {(parse_instant(r[0]), parse_instant(r[1])) for r in rows}


def backfill_range(
    spark: SparkSession,
    downloads: DataFrame,
    project: str,
    start,
    end,
    outputs: Destinations,
    ledger_path: str,
    time_column: str = "timestamp",
    destinations=("s3", "md"),
    on_window_done=None,
    window_length: "dt.timedelta | None" = None,
) -> DataFrame:
    """Backfill ``[start, end)`` window by window, resuming after a stop; returns the stored table.

    Windows are calendar months (UTC), or ``window_length`` long. The rows of all unfinished windows are
    read from the source once, into a scratch copy with a partition per month that is removed at the end.
    Each window runs ``ingest_range``; when it has finished, a row naming the project and window is
    appended to the ledger at ``ledger_path``. A restart skips the project's windows in the ledger
    and redoes any other, whose load replaces its own rows. ``on_window_done(window)`` is called after each finished window.
    The result is the range-replaced store read back, structs flattened.
    """
    configure(spark)
    done = finished_windows(spark, ledger_path, project)
    windows = fixed_windows(start, end, window_length) if window_length else month_windows(start, end)
    open_windows = [w for w in windows if w not in done]
    log.info("%s of %s windows already loaded", len(windows) - len(open_windows), len(windows))
    if not open_windows:
        return read_range_table(spark, outputs.range_table_root)
    span = extract_range(downloads, project, open_windows[0][0], open_windows[-1][1], time_column)
    copy = scratch_path(spark, "backfill-span")
    write_partitioned(span, copy, time_column)
    months = read_partitioned(spark, copy, span.schema)
    for window in open_windows:
        rows = months.where(month_filter(months_in_window(*window))).drop(*PARTITION_COLUMNS)
        ingest_range(spark, rows, project, window[0], window[1], outputs, time_column, destinations,
                     keep_rest_of_month=window_length is not None)
        finished = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame(
            [(project, window[0].isoformat(), window[1].isoformat(), finished.isoformat())], LEDGER_SCHEMA
        ).write.mode("append").parquet(ledger_path)
        if on_window_done is not None:
            on_window_done(window)
    remove_scratch(spark, copy)
    return read_range_table(spark, outputs.range_table_root)


def read_range_table(spark: SparkSession, path: str) -> DataFrame:
    """A range-replaced download store, read back with structs flattened (no partition columns)."""
    store = read_partitioned(spark, path, DOWNLOAD_SCHEMA).drop("year", "month")
    return flatten_structs(store)


def merge_download_logs(downloads: DataFrame, others: DataFrame, merged_path: str, aside_path: str) -> None:
    """Store all ``downloads`` and the valid rows of ``others`` as one log in the declared columns and types.

    Rows of ``others`` that break the contract are stored under ``aside_path`` as delivered, with
    ``failing_paths`` and ``errors``. Together the two outputs have the rows of both inputs.
    """
    valid, failing = split_by_contract(others, FILE_DOWNLOADS)
    merged = with_declared_columns(downloads).unionByName(with_declared_columns(valid))
    run_all({
        "merged": lambda: merged.write.mode("overwrite").parquet(merged_path),
        "aside": lambda: failing.write.mode("overwrite").parquet(aside_path),
    })
