"""Streaming jobs equal their batch counterparts, and restarts neither lose nor double rows."""

from __future__ import annotations

import os
import shutil

from shoplake.operators.staging import stg_events, stg_orders, stg_products
from shoplake.plans.queries import revenue_over_time
from shoplake.schemas import DOWNLOAD_SCHEMA
from shoplake.session import scratch_path
from shoplake.sinks import files
from shoplake.sources.tables import read_parquet_source
from shoplake.streaming import jobs


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_files(spark, src_root, name, parts):
    """A new landing folder and ``parts`` Parquet files of ``name`` waiting to be delivered to it."""
    folder = scratch_path(spark, f"test-landing-{name}")
    staged = scratch_path(spark, f"test-parts-{name}")
    df = read_parquet_source(spark, src_root, name)
    df.repartition(parts).write.parquet(staged)
    files_written = sorted(f for f in spark.read.parquet(staged).inputFiles())
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    return folder, df, [f.replace("file:", "") for f in files_written]


def deliver(folder, name, paths):
    for path in paths:
        shutil.copy(path, f"{folder}/{name}-{path.rsplit('/', 1)[-1]}")


def test_events_stream_equals_staging_across_a_restart(spark, sf001):
    folder, df, parts = split_files(spark, sf001, "web_events", 4)
    out_root = scratch_path(spark, "test-events-out")
    out, ckpt = f"{out_root}/table", f"{out_root}/checkpoint"
    deliver(folder, "web_events", parts[:2])
    jobs.stream_ingest_events(spark, folder, out, ckpt)
    deliver(folder, "web_events", parts[2:])
    jobs.stream_ingest_events(spark, folder, out, ckpt)
    jobs.stream_ingest_events(spark, folder, out, ckpt)
    assert multiset(spark.read.parquet(out)) == multiset(stg_events(df))


def test_download_stream_keeps_late_rows_and_partitions_by_month(spark, sf001):
    folder, df, parts = split_files(spark, sf001, "file_downloads", 3)
    out = scratch_path(spark, "test-downloads-out")
    deliver(folder, "file_downloads", parts[:1])
    jobs.stream_ingest_downloads(spark, folder, f"{out}/store", f"{out}/quarantine", f"{out}/ckpt")
    deliver(folder, "file_downloads", parts[1:])
    jobs.stream_ingest_downloads(spark, folder, f"{out}/store", f"{out}/quarantine", f"{out}/ckpt")
    back = files.read_partitioned(spark, f"{out}/store", DOWNLOAD_SCHEMA)
    assert multiset(back) == multiset(files.with_partitions(df))


def test_revenue_stream_equals_batch_across_a_restart(spark, sf001):
    folder, df, parts = split_files(spark, sf001, "order_items", 4)
    orders = stg_orders(read_parquet_source(spark, sf001, "shop_orders"))
    products = stg_products(read_parquet_source(spark, sf001, "products"))
    out_root = scratch_path(spark, "test-revenue-out")
    out, ckpt = f"{out_root}/table", f"{out_root}/checkpoint"
    deliver(folder, "order_items", parts[:3])
    jobs.stream_revenue_over_time(spark, folder, orders, products, out, ckpt)
    deliver(folder, "order_items", parts[3:])
    jobs.stream_revenue_over_time(spark, folder, orders, products, out, ckpt)
    got = {r.date: r.total_revenue for r in jobs.streamed_revenue(spark, out).collect()}
    want = {r.date: r.total_revenue for r in revenue_over_time(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for d, v in want.items():
        if v is None:
            assert got[d] is None
        else:
            assert abs(got[d] - v) <= 1e-6 * max(1.0, abs(v))


def test_continuous_run_processes_arrivals(spark, sf001):
    folder, df, parts = split_files(spark, sf001, "web_events", 2)
    out_root = scratch_path(spark, "test-events-continuous")
    deliver(folder, "web_events", parts)
    events = jobs.read_stream(spark, folder, "web_events*.parquet", jobs.EVENTS.spark_schema())
    query = jobs.run_continuously(jobs.events_writer(events, f"{out_root}/table", f"{out_root}/checkpoint"), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert multiset(spark.read.parquet(f"{out_root}/table")) == multiset(stg_events(df))
