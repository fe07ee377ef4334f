"""Each query with check SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from oracle import compare, duck_connection
from shoplake.functions import dates
from shoplake.operators import analytics, attribution, margins, monthly, quality, reconcile, reports, sessions, staging, star
from shoplake.plans import queries as q
from shoplake.plans import runs, warehouse
from shoplake.sources import downloads

CASES = [
    (q.stg_distribution_centers, staging.STG_DISTRIBUTION_CENTERS_SQL),
    (q.stg_events, staging.STG_EVENTS_SQL),
    (q.stg_inventory_items, staging.STG_INVENTORY_ITEMS_SQL),
    (q.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    (q.stg_orders, staging.STG_ORDERS_SQL),
    (q.stg_products, staging.STG_PRODUCTS_SQL),
    (q.stg_users, staging.STG_USERS_SQL),
    (q.order_date_keys, dates.ORDER_DATE_KEYS_SQL),
    (q.order_date_texts, dates.ORDER_DATE_TEXTS_SQL),
    (q.order_date_parts, dates.ORDER_DATE_PARTS_SQL),
    (q.dim_users, star.DIM_USERS_SQL),
    (q.dim_products, star.DIM_PRODUCTS_SQL),
    (q.dim_orders, star.DIM_ORDERS_SQL),
    (q.dim_date, star.DIM_DATE_SQL),
    (q.fact_order_items, star.FACT_ORDER_ITEMS_SQL),
    (q.revenue_over_time, reports.REVENUE_OVER_TIME_SQL),
    (q.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (q.sales_by_country, reports.SALES_BY_COUNTRY_SQL),
    (q.top_customers, reports.TOP_CUSTOMERS_SQL),
    (q.top_selling_products, reports.TOP_SELLING_PRODUCTS_SQL),
    (q.customer_demographics, reports.CUSTOMER_DEMOGRAPHICS_SQL),
    (q.order_status_distribution, reports.ORDER_STATUS_DISTRIBUTION_SQL),
    (q.average_time_to_ship, reports.AVERAGE_TIME_TO_SHIP_SQL),
    (q.sales_by_state, reports.SALES_BY_STATE_SQL),
    (q.sales_by_state_in_us, reports.US_SALES_BY_STATE_SQL),
    (q.customers_by_country, reports.CUSTOMERS_BY_COUNTRY_SQL),
    (q.revenue_in_range, analytics.REVENUE_IN_RANGE_SQL),
    (q.total_revenue, analytics.TOTAL_REVENUE_SQL),
    (q.total_orders, analytics.TOTAL_ORDERS_SQL),
    (q.average_order_value, analytics.AVERAGE_ORDER_VALUE_SQL),
    (q.revenue_growth, analytics.REVENUE_GROWTH_SQL),
    (q.kpi_summary, analytics.KPI_SUMMARY_SQL),
    (q.monthly_revenue, analytics.MONTHLY_REVENUE_SQL),
    (q.weekday_revenue, analytics.WEEKDAY_REVENUE_SQL),
    (q.category_share, analytics.CATEGORY_SHARE_SQL),
    (q.gender_share, analytics.GENDER_SHARE_SQL),
    (q.status_share, analytics.STATUS_SHARE_SQL),
    (q.ship_time_band, analytics.SHIP_TIME_BAND_SQL),
    (q.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (q.check_unique, quality.CHECK_UNIQUE_SQL),
    (q.check_relationship, quality.CHECK_RELATIONSHIP_SQL),
    (q.quality_report, quality.QUALITY_REPORT_SQL),
    (q.check_not_empty, quality.CHECK_NOT_EMPTY_SQL),
    (q.extract_tables, q.EXTRACT_TABLES_SQL),
    (q.read_shop_orders, q.SHOP_ORDERS_SQL),
    (q.clean_users, q.CLEAN_USERS_SQL),
    (q.last_touch_revenue, attribution.LAST_TOUCH_REVENUE_SQL),
    (q.session_funnel, sessions.SESSION_FUNNEL_SQL),
    (q.reconcile_revenue, reconcile.RECONCILE_REVENUE_SQL),
    (q.gross_margin, margins.GROSS_MARGIN_SQL),
    (q.stock_ledger, monthly.STOCK_LEDGER_SQL),
    (q.monthly_downloads, monthly.MONTHLY_DOWNLOADS_SQL),
    (runs.write_shop_parquet, runs.WRITTEN_ORDERS_SQL),
    (runs.register_shop_tables, runs.REGISTERED_TABLES_SQL),
    (runs.materialize_orders, runs.MATERIALIZED_ORDERS_SQL),
    (runs.materialize_revenue_view, runs.PUBLISHED_REVENUE_SQL),
    (runs.read_revenue_model, runs.PUBLISHED_REVENUE_SQL),
    (runs.stream_events, runs.STREAMED_EVENTS_SQL),
    (runs.stream_revenue, runs.STREAMED_REVENUE_SQL),
    (runs.nightly_refresh, quality.QUALITY_REPORT_SQL),
    (q.conform_downloads, downloads.FLAT_DOWNLOADS_SQL),
    (q.extract_downloads_range, downloads.BUSIEST_PROJECT_WINDOW_SQL),
    (runs.range_ingest, downloads.BUSIEST_PROJECT_WINDOW_SQL),
    (runs.range_backfill, downloads.BUSIEST_PROJECT_TIMED_SQL),
    (runs.stream_downloads, downloads.FLAT_DOWNLOADS_BY_MONTH_SQL),
    (runs.build_all_models, warehouse.BUILT_MODELS_SQL),
]

ORDERED = {
    runs.stream_revenue, runs.materialize_revenue_view, runs.read_revenue_model,
    q.revenue_over_time, q.sales_by_category, q.sales_by_country, q.top_customers,
    q.top_selling_products, q.sales_by_state, q.sales_by_state_in_us, q.revenue_in_range, q.monthly_revenue, q.weekday_revenue,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    con = duck_connection(root)
    problem = compare(query(spark, root), con, sql, ordered=query in ORDERED)
    assert problem is None, problem
