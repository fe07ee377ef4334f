"""Loads that stop halfway, logs with drifted columns, and tables stored as folders."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from shoplake.operators.quality import quality_report
from shoplake.operators.validation import ValidationFailed, accepts
from shoplake.plans import ingest
from shoplake.plans.queries import revenue_over_time
from shoplake.sinks import files
from shoplake.sources.tables import read_parquet_source
from shoplake.streaming import jobs


def times(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "timestamp string").select(F.col("timestamp").cast("timestamp"))


def stored_days(spark, path, schema):
    return sorted(r.timestamp.day for r in files.read_partitioned(spark, path, schema).collect())


def test_an_interrupted_replacement_is_finished_before_the_next(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/store"
    first = times(spark, "2024-03-01", "2024-03-10", "2024-03-20")
    files.replace_range(spark, path, first, "2024-03-01", "2024-04-01")
    writer = files.partitioned_writer

    def stop(*_):
        shutil.rmtree(f"{path}/year=2024/month=3")
        raise RuntimeError("stopped")

    monkeypatch.setattr(files, "partitioned_writer", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        files.replace_range(spark, path, times(spark, "2024-03-11"), "2024-03-10", "2024-03-12")
    monkeypatch.setattr(files, "partitioned_writer", writer)
    for _ in range(2):
        files.replace_range(spark, path, times(spark, "2024-03-11"), "2024-03-10", "2024-03-12")
        assert stored_days(spark, path, first.schema) == [1, 11, 20]


@pytest.fixture
def drifted(spark, odd):
    """The download log with its flag as text and without one optional column; the flags are made up."""
    logs = read_parquet_source(spark, odd, "file_downloads").where("timestamp is not null and details is not null")

    def build(flag: str):
        return logs.drop("tls_cipher").withColumn("project", F.lit("p")).withColumn(
            "details", F.col("details").withField("ci", F.lit(flag)))

    return build


def test_range_load_takes_what_validation_accepts(spark, tmp_path, drifted):
    out = ingest.Destinations(range_table_root=f"{tmp_path}/store")
    loaded = ingest.ingest_range(spark, drifted("on"), "p", "2020-01-01", "2030-01-01", out, destinations="md")
    flags = {(r.details_ci, r.tls_cipher) for r in loaded.select("details_ci", "tls_cipher").collect()}
    assert flags == {(True, None)} and loaded.count() == drifted("on").count()


def test_range_load_names_failures_before_it_writes(spark, tmp_path, drifted):
    out = ingest.Destinations(range_table_root=f"{tmp_path}/store")
    with pytest.raises(ValidationFailed):
        ingest.ingest_range(spark, drifted("maybe"), "p", "2020-01-01", "2030-01-01", out, destinations="md")
    assert not (tmp_path / "store").exists()


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    events = read_parquet_source(spark, odd, "web_events")
    events.repartition(3).write.parquet(f"{tmp_path}/in/web_events.parquet")
    jobs.stream_ingest_events(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    jobs.stream_ingest_events(spark, odd, f"{tmp_path}/single", f"{tmp_path}/checkpoint-single")
    assert spark.read.parquet(f"{tmp_path}/table").count() == events.count() == spark.read.parquet(f"{tmp_path}/single").count()


def test_a_missing_raw_column_is_an_error(spark, odd, tmp_path):
    for name in ("shop_orders", "products", "order_items"):
        table = read_parquet_source(spark, odd, name)
        table.drop("sale_price").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="sale_price"):
        revenue_over_time(spark, str(tmp_path))


def test_an_empty_model_passes_its_checks(spark):
    columns = {
        "dim_users": "user_id", "dim_products": "product_id", "dim_orders": "order_id", "dim_date": "date_key",
        "fact_order_items": "order_item_id",
    }
    from shoplake.operators.quality import NOT_NULL_CHECKS, RELATIONSHIP_CHECKS

    needed = {m: {columns[m], *c} for m, c in NOT_NULL_CHECKS}
    for child, child_column, parent, parent_column in RELATIONSHIP_CHECKS:
        needed[child].add(child_column)
        needed[parent].add(parent_column)
    models = {m: spark.createDataFrame([], ", ".join(f"{c} bigint" for c in sorted(cols))) for m, cols in needed.items()}
    not_null = quality_report(models).where(F.col("check") == "not_null").collect()
    assert not_null and {(r.failures, r.status) for r in not_null} == {(0, "pass")}


def test_large_whole_floats_are_integers(spark):
    df = spark.createDataFrame([(1e20,), (1.5,), (-3.0,)], "v double")
    assert [r[0] for r in df.select(accepts("int", df.schema["v"].dataType, df.v)).collect()] == [True, False, True]
