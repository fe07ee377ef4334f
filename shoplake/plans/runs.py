"""Runs of the writing jobs over a folder of raw tables, returning what they stored.

Each function takes a session and the raw folder, runs one job with its outputs in a new folder
under the shared checkpoint location (and, for catalog outputs, new databases located there), and
returns the stored result read back. They are the jobs a scheduler would run, with outputs that
never collide with an earlier run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.flatten import flatten_structs
from shoplake.operators.staging import stg_orders, stg_products
from shoplake.plans import ingest, refresh, warehouse
from shoplake.operators.reports import REVENUE_OVER_TIME_SQL
from shoplake.operators.staging import STG_EVENTS_SQL, STG_ORDERS_SQL
from shoplake.plans.queries import DEFAULT_WINDOW, EXTRACT_TABLES_SQL, SHOP_ORDERS_SQL, busiest_project
from shoplake.schemas import DOWNLOAD_SCHEMA, SHOP_TABLES
from shoplake.session import configure, scratch_path, unique_name
from shoplake.sinks import files
from shoplake.sinks.catalog import materialize_table
from shoplake.sources.tables import read_model, read_parquet_source, register_tables, table_counts
from shoplake.streaming import jobs as streaming


def _target(spark: SparkSession, label: str) -> warehouse.Target:
    return warehouse.Target(unique_name(label), scratch_path(spark, label))


def write_users_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the users table as CSV and read it back with the table's own schema."""
    configure(spark)
    users = read_parquet_source(spark, root, "shop_users")
    path = f"{scratch_path(spark, 'csv')}/shop_users.csv"
    files.write_csv(users, path)
    return files.read_csv(spark, path, users.schema)


def write_shop_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven shop tables as Parquet and read the orders back from their new path."""
    configure(spark)
    out = scratch_path(spark, "parquet")
    files.write_parquet({n: read_parquet_source(spark, root, n) for n in SHOP_TABLES}, out)
    return read_parquet_source(spark, out, "shop_orders")


def materialize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store ``stg_orders`` as a catalog table and read it back."""
    configure(spark)
    target = _target(spark, "materialize")
    target.create(spark)
    name = materialize_table(stg_orders(read_parquet_source(spark, root, "shop_orders")), target.table("stg_orders"))
    return spark.table(name)


def _revenue_view(spark: SparkSession, root: str) -> str:
    target = _target(spark, "warehouse")
    warehouse.build_warehouse(spark, root, target, ["revenue_over_time"], include_upstream=True)
    return target.table("revenue_over_time")


def materialize_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily revenue report as a view over stored tables and read it once."""
    configure(spark)
    return spark.table(_revenue_view(spark, root))


def read_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Read the published daily revenue report by name."""
    configure(spark)
    return read_model(spark, _revenue_view(spark, root))


def register_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the seven shop tables by name in a new session and count rows through the names.

    A new session of the same application has its own session views, so names registered by an
    earlier run do not collide.
    """
    configure(spark)
    session = spark.newSession()
    configure(session)
    register_tables(session, {n: read_parquet_source(session, root, n) for n in SHOP_TABLES})
    return table_counts({n: session.table(n) for n in SHOP_TABLES})


def build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Build all twenty warehouse models into a new target."""
    return warehouse.build_warehouse(spark, root, _target(spark, "warehouse"))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, build and check; returns the stored quality report."""
    return refresh.end_to_end_refresh(
        spark, root, f"{scratch_path(spark, 'landing')}", _target(spark, "nightly")
    )


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and refresh every dashboard output over the whole history."""
    return refresh.dashboard_refresh(spark, root, _target(spark, "dashboard"))


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the seven shop tables to CSV, Parquet and appended catalog tables."""
    base = scratch_path(spark, "snapshot")
    outputs = ingest.Destinations(
        csv_root=f"{base}/csv", parquet_root=f"{base}/parquet", database=unique_name("shop_raw"),
        database_location=f"{base}/catalog",
    )
    return ingest.ingest_snapshot(spark, SHOP_TABLES, root, outputs, destinations=("local", "s3", "md"))


def _range_outputs(base: str) -> ingest.Destinations:
    return ingest.Destinations(
        csv_root=f"{base}/csv", partitioned_root=f"{base}/partitioned", range_table_root=f"{base}/table",
    )


def range_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the busiest project's downloads of the first half of 2024 to all three destinations."""
    configure(spark)
    downloads = read_parquet_source(spark, root, "file_downloads")
    project = busiest_project(downloads)
    base = scratch_path(spark, "range")
    return ingest.ingest_range(spark, downloads, project, DEFAULT_WINDOW[0], DEFAULT_WINDOW[1], _range_outputs(base))


def project_span(downloads: DataFrame, project: str) -> tuple[dt.datetime, dt.datetime]:
    """From the first month start to the month after the last download of ``project`` (UTC)."""
    row = downloads.where(F.col("project") == project).agg(F.min("timestamp"), F.max("timestamp")).first()
    if row[0] is None:
        raise ValueError(f"No timed downloads of {project!r}")
    lo, hi = row[0].astimezone(dt.timezone.utc), row[1].astimezone(dt.timezone.utc)
    start = dt.datetime(lo.year, lo.month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(hi.year + (hi.month == 12), hi.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def range_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the busiest project's whole download history month by month into a new store."""
    configure(spark)
    downloads = read_parquet_source(spark, root, "file_downloads")
    project = busiest_project(downloads)
    start, end = project_span(downloads, project)
    base = scratch_path(spark, "backfill")
    return ingest.backfill_range(spark, downloads, project, start, end, _range_outputs(base), f"{base}/ledger")


def stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the web events into a staged table and read the table back."""
    configure(spark)
    base = scratch_path(spark, "stream-events")
    streaming.stream_ingest_events(spark, root, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def stream_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Stream the download log through validation into a month-partitioned store; read it back."""
    configure(spark)
    base = scratch_path(spark, "stream-downloads")
    streaming.stream_ingest_downloads(spark, root, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint")
    return flatten_structs(files.read_partitioned(spark, f"{base}/store", DOWNLOAD_SCHEMA))


def stream_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Stream the mirror's download log through validation; read back the rows that failed, with their paths."""
    configure(spark)
    base = scratch_path(spark, "stream-quarantine")
    streaming.stream_ingest_downloads(
        spark, root, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint", "mirror_downloads*.parquet"
    )
    unchecked = read_parquet_source(spark, root, "mirror_downloads").limit(0)
    none = unchecked.withColumns({c: F.array().cast("array<string>") for c in ("failing_paths", "errors")})
    failing = reduce(DataFrame.unionByName, streaming.quarantined(spark, f"{base}/quarantine") or [none])
    paths = F.concat_ws(",", F.array_sort("failing_paths")).alias("failing_paths")
    return flatten_structs(failing.withColumn("failing_paths", paths).drop("errors"))


def merged_download_logs(spark: SparkSession, root: str) -> DataFrame:
    """Merge the mirror's download log into the main one, setting failing rows aside; read the merged log."""
    configure(spark)
    base = scratch_path(spark, "merged-downloads")
    logs = [read_parquet_source(spark, root, name) for name in ("file_downloads", "mirror_downloads")]
    ingest.merge_download_logs(*logs, f"{base}/merged", f"{base}/set-aside")
    return flatten_structs(spark.read.schema(DOWNLOAD_SCHEMA).parquet(f"{base}/merged"))


def stream_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines into running per-day revenue and read the published totals."""
    configure(spark)
    base = scratch_path(spark, "stream-revenue")
    streaming.stream_revenue_over_time(
        spark, root,
        stg_orders(read_parquet_source(spark, root, "shop_orders")),
        stg_products(read_parquet_source(spark, root, "products")),
        f"{base}/table", f"{base}/checkpoint",
    )
    return streaming.streamed_revenue(spark, f"{base}/table").orderBy("date")


# Check SQL (DuckDB dialect): what each run returns, stated over the raw tables.
WRITTEN_ORDERS_SQL = SHOP_ORDERS_SQL
REGISTERED_TABLES_SQL = EXTRACT_TABLES_SQL
MATERIALIZED_ORDERS_SQL = STG_ORDERS_SQL
PUBLISHED_REVENUE_SQL = REVENUE_OVER_TIME_SQL
STREAMED_EVENTS_SQL = STG_EVENTS_SQL
STREAMED_REVENUE_SQL = REVENUE_OVER_TIME_SQL
