"""Sources: full reads, blank and missing names, registration clashes, models and conforming."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplake.schemas import DOWNLOAD_SCHEMA, SHOP_TABLES
from shoplake.sources import downloads, tables
from shoplake.sources.tables import read_parquet_source


def test_blank_names_are_dropped_once_and_others_keep_their_names(spark, sf001):
    got = tables.extract_tables(spark, ["", "products", "   ", "shop_orders", None], root=sf001)
    assert list(got) == ["products", "shop_orders"]
    assert got["products"].count() == read_parquet_source(spark, sf001, "products").count()


def test_missing_table_is_an_error(spark, sf001):
    with pytest.raises(AnalysisException):
        tables.extract_tables(spark, ["no_such_table"], root=sf001)
    with pytest.raises(AnalysisException):
        read_parquet_source(spark, sf001, "no_such_table")


def test_register_rejects_taken_names_and_keeps_the_first(spark, sf001):
    session = spark.newSession()
    first = {n: read_parquet_source(session, sf001, n) for n in SHOP_TABLES}
    tables.register_tables(session, first)
    with pytest.raises(ValueError):
        tables.register_tables(session, {"PRODUCTS": first["shop_orders"]})
    assert session.table("products").count() == first["products"].count()
    with pytest.raises(ValueError):
        tables.register_tables(session.newSession(), {"a": first["products"], "A": first["products"]})


def test_read_model_by_name_query_and_missing(spark, sf001):
    session = spark.newSession()
    read_parquet_source(session, sf001, "products").createTempView("products_model")
    assert tables.read_model(session, "products_model").count() > 0
    assert tables.read_model(session, "SELECT count(*) AS n FROM products_model").first().n > 0
    with pytest.raises(AnalysisException):
        tables.read_model(session, "no_such_model")


def test_conform_by_position_and_rejects_other_widths(spark, sf001):
    logs = read_parquet_source(spark, sf001, "file_downloads")
    renamed = logs.toDF(*[f"c{i}" for i in range(len(logs.columns))])
    conformed = downloads.conform_to_schema(renamed, DOWNLOAD_SCHEMA)
    assert conformed.columns == logs.columns
    assert conformed.exceptAll(logs).count() == 0 and logs.exceptAll(conformed).count() == 0
    with pytest.raises(ValueError):
        downloads.conform_to_schema(logs.drop("tls_cipher"), DOWNLOAD_SCHEMA)


def test_conform_raises_on_values_that_cannot_be_cast(spark, sf001):
    logs = read_parquet_source(spark, sf001, "file_downloads").withColumn("timestamp", F.lit("not a time"))
    with pytest.raises(Exception):
        downloads.conform_to_schema(logs, DOWNLOAD_SCHEMA).collect()


def test_extract_range_is_half_open_and_exact_on_project(spark, sf001):
    logs = read_parquet_source(spark, sf001, "file_downloads")
    first = logs.where(F.col("timestamp").isNotNull()).orderBy("timestamp").first()
    got = downloads.extract_range(logs, first.project, first.timestamp, "2100-01-01").collect()
    assert any(r.timestamp == first.timestamp for r in got)
    none = downloads.extract_range(logs, first.project, "2000-01-01", first.timestamp).collect()
    assert all(r.timestamp < first.timestamp for r in none)
    assert downloads.extract_range(logs, first.project.upper() + " ", "2000-01-01", "2100-01-01").count() == 0
