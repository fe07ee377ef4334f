"""End-to-end jobs: snapshot ingest, warehouse build, range loads, resumable backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import compare, duck_connection
from shoplake.functions.flatten import flatten_structs
from shoplake.operators import reports
from shoplake.plans import ingest, refresh, warehouse
from shoplake.plans.queries import busiest_project
from shoplake.schemas import DOWNLOAD_SCHEMA, SHOP_TABLES
from shoplake.session import scratch_path, unique_name
from shoplake.sinks import files
from shoplake.sources.downloads import extract_range
from shoplake.sources.tables import read_parquet_source


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_then_build_reproduces_reports(spark, sf001):
    base = scratch_path(spark, "test-snapshot")
    outputs = ingest.Destinations(csv_root=f"{base}/csv", parquet_root=f"{base}/parquet",
                                  database=unique_name("raw"), database_location=f"{base}/db")
    result = {r.table_name: r for r in ingest.ingest_snapshot(
        spark, ["  ", *SHOP_TABLES, ""], sf001, outputs, destinations=("local", "s3", "md")).collect()}
    assert sorted(result) == sorted(SHOP_TABLES)
    for name, r in result.items():
        assert r.rows_read == r.rows_written == read_parquet_source(spark, sf001, name).count()
        assert r.rows_failing == 0
    target = warehouse.Target(unique_name("wh"), f"{base}/wh")
    built = {r.model: r for r in warehouse.build_warehouse(spark, f"{base}/parquet", target).collect()}
    assert len(built) == 20
    assert built["revenue_over_time"].materialized == "view" and built["dim_users"].materialized == "table"
    con = duck_connection(sf001)
    for model, sql in [("revenue_over_time", reports.REVENUE_OVER_TIME_SQL),
                       ("sales_by_category", reports.SALES_BY_CATEGORY_SQL),
                       ("top_customers", reports.TOP_CUSTOMERS_SQL),
                       ("average_time_to_ship", reports.AVERAGE_TIME_TO_SHIP_SQL),
                       ("customer_demographics", reports.CUSTOMER_DEMOGRAPHICS_SQL)]:
        assert compare(spark.table(target.table(model)), con, sql) is None, model


def test_unknown_names_are_rejected(spark, sf001):
    with pytest.raises(ValueError):
        ingest.ingest_snapshot(spark, ["nope"], sf001, ingest.Destinations())
    with pytest.raises(ValueError):
        ingest.ingest_snapshot(spark, ["products"], sf001, ingest.Destinations(), destinations=("ftp",))


def test_named_models_build_only_those(spark, sf001):
    target = warehouse.Target(unique_name("wh"), scratch_path(spark, "test-named"))
    built = warehouse.build_warehouse(spark, sf001, target, ["top_customers"], include_upstream=True).collect()
    assert [r.model for r in built] == [
        "stg_order_items", "stg_orders", "stg_products", "dim_products", "dim_orders", "fact_order_items",
        "top_customers",
    ]
    again = warehouse.build_warehouse(spark, sf001, target, ["top_customers"]).collect()
    assert [r.model for r in again] == ["top_customers"]


def test_end_to_end_equals_checks_on_raw(spark, sf001):
    from shoplake.plans.queries import quality_report

    target = warehouse.Target(unique_name("nightly"), scratch_path(spark, "test-e2e"))
    got = refresh.end_to_end_refresh(spark, sf001, scratch_path(spark, "test-landing"), target)
    assert multiset(got) == multiset(quality_report(spark, sf001))


def downloads(spark, root):
    return read_parquet_source(spark, root, "file_downloads")


def test_range_ingest_is_idempotent(spark, sf001):
    logs = downloads(spark, sf001)
    project = busiest_project(logs)
    base = scratch_path(spark, "test-range")
    outputs = ingest.Destinations(csv_root=f"{base}/csv", partitioned_root=f"{base}/parts", range_table_root=f"{base}/t")
    start, end = utc(2024, 3, 1), utc(2024, 5, 1)
    first = multiset(ingest.ingest_range(spark, logs, project, start, end, outputs))
    stored = multiset(ingest.read_range_table(spark, f"{base}/t"))
    again = multiset(ingest.ingest_range(spark, logs, project, start, end, outputs))
    assert first == again == stored
    assert first == multiset(flatten_structs(extract_range(logs, project, start, end)))


def test_backfill_resumes_without_loss_or_doubling(spark, sf001):
    logs = downloads(spark, sf001)
    project = busiest_project(logs)
    start, end = utc(2023, 11, 15), utc(2024, 3, 10)
    base = scratch_path(spark, "test-backfill")
    outputs = ingest.Destinations(partitioned_root=f"{base}/parts", range_table_root=f"{base}/t")

    class Stop(Exception):
        pass

    seen = []

    def stop_after_two(window):
        seen.append(window)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        ingest.backfill_range(spark, logs, project, start, end, outputs, f"{base}/ledger", on_window_done=stop_after_two)
    redone = []
    result = ingest.backfill_range(spark, logs, project, start, end, outputs, f"{base}/ledger",
                                   on_window_done=redone.append)
    assert len(redone) == len(ingest.month_windows(start, end)) - 2
    expected = multiset(flatten_structs(extract_range(logs, project, start, end)))
    assert multiset(result) == expected


def test_month_windows_split_at_month_starts():
    assert ingest.month_windows("2023-11-15", "2024-01-10") == [
        (utc(2023, 11, 15), utc(2023, 12, 1)), (utc(2023, 12, 1), utc(2024, 1, 1)), (utc(2024, 1, 1), utc(2024, 1, 10)),
    ]


def test_dashboard_refresh_outputs(spark, sf001):
    target = warehouse.Target(unique_name("dash"), scratch_path(spark, "test-dash"))
    got = {r.output: r.row_count for r in refresh.dashboard_refresh(spark, sf001, target).collect()}
    assert got["kpi_summary"] == 1 and got["ship_time_band"] == 1
    assert got["revenue_in_range"] == got["revenue_over_time"]
    shares = spark.table(f"{target.gold}.dashboard_category_share").agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_range_ingest_stops_before_any_write_on_failures(spark, sf001):
    from shoplake.operators.validation import ValidationFailed
    from shoplake.session import path_exists

    logs = downloads(spark, sf001)
    project = busiest_project(logs)
    bad = logs.withColumn("country_code", F.lit(1).cast("bigint"))
    base = scratch_path(spark, "test-range-bad")
    outputs = ingest.Destinations(csv_root=f"{base}/csv", partitioned_root=f"{base}/parts", range_table_root=f"{base}/t")
    with pytest.raises(ValidationFailed) as err:
        ingest.ingest_range(spark, bad, project, utc(2024, 3, 1), utc(2024, 5, 1), outputs)
    assert err.value.counts["file_downloads"] > 0
    assert 0 < len(err.value.sample) <= 10
    assert not any(path_exists(spark, p) for p in (f"{base}/csv", f"{base}/parts", f"{base}/t"))


def test_report_views_follow_rebuilt_tables(spark, data_dir):
    from shoplake.plans.queries import revenue_over_time

    small, larger = f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"
    target = warehouse.Target(unique_name("views"), scratch_path(spark, "test-views"))
    warehouse.build_warehouse(spark, small, target, ["revenue_over_time"], include_upstream=True)
    view = target.table("revenue_over_time")
    assert multiset(spark.table(view)) == multiset(revenue_over_time(spark, small))
    models = ["stg_order_items", "stg_orders", "stg_products", "dim_products", "dim_orders", "dim_date",
              "fact_order_items"]
    warehouse.build_warehouse(spark, larger, target, models)
    got = {r.date: r.total_revenue for r in spark.table(view).collect()}
    want = {r.date: r.total_revenue for r in revenue_over_time(spark, larger).collect()}
    assert got.keys() == want.keys()
    assert all((got[d] is None and v is None) or abs(got[d] - v) <= 1e-6 * max(1.0, abs(v)) for d, v in want.items())


def test_snapshot_counts_failures_and_still_writes_everything(spark, sf001):
    # A made-up dirty extract: one warehouse's latitude arrives as text that is not a number.
    base = scratch_path(spark, "test-dirty")
    centers = read_parquet_source(spark, sf001, "distribution_centers")
    dirty = centers.withColumn(
        "latitude", F.when(F.col("id") == 1, F.lit("north")).otherwise(F.col("latitude").cast("string"))
    )
    dirty.write.parquet(f"{base}/extract/distribution_centers.parquet")
    bad = dirty.where(F.col("id") == 1).count()
    outputs = ingest.Destinations(csv_root=f"{base}/csv", parquet_root=f"{base}/parquet")
    row = ingest.ingest_snapshot(spark, ["distribution_centers"], f"{base}/extract", outputs,
                                 destinations=("s3", "local")).first()
    assert bad > 0
    assert (row.rows_read, row.rows_failing, row.rows_written) == (centers.count(), bad, centers.count())
    assert read_parquet_source(spark, f"{base}/parquet", "distribution_centers").count() == centers.count()


def test_range_ingest_with_a_differently_named_time_column(spark, sf001):
    logs = downloads(spark, sf001)
    project = busiest_project(logs)
    renamed = logs.withColumnRenamed("timestamp", "ts")
    base = scratch_path(spark, "test-range-ts")
    outputs = ingest.Destinations(csv_root=f"{base}/csv", partitioned_root=f"{base}/parts", range_table_root=f"{base}/t")
    start, end = utc(2024, 3, 1), utc(2024, 4, 1)
    got = multiset(ingest.ingest_range(spark, renamed, project, start, end, outputs, time_column="ts"))
    assert got == multiset(flatten_structs(extract_range(logs, project, start, end)))
    assert multiset(ingest.read_range_table(spark, f"{base}/t")) == got


def test_weekly_and_monthly_backfills_store_the_same_rows(spark, sf001):
    logs = read_parquet_source(spark, sf001, "file_downloads")
    project = busiest_project(logs)
    stores = []
    for length in (None, dt.timedelta(days=7)):
        base = scratch_path(spark, "test-windows")
        out = ingest.Destinations(partitioned_root=f"{base}/months", range_table_root=f"{base}/table")
        run = lambda **more: ingest.backfill_range(
            spark, logs, project, "2024-01-10", "2024-02-12", out, f"{base}/ledger", window_length=length, **more
        )

        def stop(window):
            raise InterruptedError

        with pytest.raises(InterruptedError):
            run(on_window_done=stop)
        table = run()
        months = files.read_partitioned(spark, out.partitioned_root, DOWNLOAD_SCHEMA)
        stores.append(sorted(map(repr, table.collect())))
        if length:
            assert months.count() == table.count() > 0
    assert stores[0] == stores[1]
