"""Physical plans: filters reach the scan, top-k stays bounded, and no Python runs per row."""

from __future__ import annotations

import pytest

from shoplake.plans import queries as q
from shoplake.sources.downloads import extract_range
from shoplake.sources.tables import read_parquet_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_the_scan(spark, sf001):
    df = extract_range(read_parquet_source(spark, sf001, "file_downloads"), "p", "2024-01-01", "2024-02-01")
    text = plan(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(timestamp" in text and "EqualTo(project,p)" in text


@pytest.mark.parametrize("query", [q.sales_by_country, q.top_customers, q.top_selling_products])
def test_top_k_uses_bounded_sort(spark, sf001, query):
    assert "TakeOrderedAndProject" in plan(query(spark, sf001))


@pytest.mark.parametrize("query", [
    q.revenue_over_time, q.sales_by_category, q.customer_demographics, q.average_time_to_ship,
    q.customers_by_country, q.kpi_summary, q.monthly_revenue, q.validate_rows, q.quality_report,
])
def test_no_python_evaluation(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(q.top_customers(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,sale_price:double>" in text
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint>" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(tuple(r) for r in q.sales_by_category(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in q.sales_by_category(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [r[0] for r in before] == [r[0] for r in after]
    assert all(abs(a[1] - b[1]) < 1e-6 for a, b in zip(before, after))


def test_rollup_scans_each_table_once(spark, sf001):
    from shoplake.operators.rollup import fact_rollup

    df = fact_rollup(q.star_schema(spark, sf001).fact_order_items)
    df.write.format("noop").mode("overwrite").save()
    text = plan(df)
    for table in ("order_items.parquet", "shop_orders.parquet", "products.parquet"):
        assert text.count(f"{table}]") == 1, table
    assert "Expand" in text
