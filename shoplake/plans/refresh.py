"""Scheduled refreshes: the nightly load-build-check sequence and the dashboard refresh.

``end_to_end_refresh`` ingests the shop tables to Parquet, builds the warehouse from that output,
runs the 37 declared checks over the new models and stores the report. A failing check does not
undo the build; it shows status ``fail``.

``dashboard_refresh`` computes everything the sales dashboard shows for a date range from the
stored warehouse: the nine reports, the four headline figures, the monthly and weekday series, the
shares behind the three pie charts and the ship-time gauge. The reports are derived from one
grouping-sets rollup of the stored fact (one scan of the fact per refresh), and each output is
stored as a small table in the gold database, written concurrently, so the dashboard reads
precomputed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import analytics, quality, rollup
from shoplake.plans.concurrent import run_all
from shoplake.plans.ingest import Destinations, ingest_snapshot
from shoplake.plans.warehouse import ALL_MODELS, STAR_MODELS, Target, build_warehouse
from shoplake.schemas import SHOP_TABLES
from shoplake.session import configure
from shoplake.sinks.catalog import materialize_table, materialize_table_counted


def star_models(spark: SparkSession, target: Target) -> dict[str, DataFrame]:
    """The stored dimensions and fact of a built target."""
    return {m: spark.table(target.table(m)) for m in STAR_MODELS}


def end_to_end_refresh(
    spark: SparkSession,
    source_root: str,
    landing_root: str,
    target: Target,
    report_table: str = "quality_report",
) -> DataFrame:
    """Ingest all seven shop tables to Parquet, build all twenty models, store and return the checks."""
    configure(spark)
    ingest_snapshot(spark, SHOP_TABLES, source_root, Destinations(parquet_root=landing_root), destinations=("s3",))
    build_warehouse(spark, landing_root, target, ALL_MODELS)
    name = f"{target.gold}.{report_table}"
    materialize_table(quality.quality_report(star_models(spark, target)), name)
    return spark.table(name)


def dashboard_outputs(spark: SparkSession, target: Target, start=None, end=None) -> dict[str, DataFrame]:
    """Every dashboard output as a lazy DataFrame over the stored warehouse.

    The nine reports come from one stored rollup of the fact (``{gold}.dashboard_fact_rollup``,
    written here), so the fact is scanned once per refresh rather than once per report.
    """
    models = star_models(spark, target)
    rollup_table = f"{target.gold}.dashboard_fact_rollup"
    materialize_table(rollup.fact_rollup(models["fact_order_items"]), rollup_table)
    r = spark.table(rollup_table)
    users, products, calendar = models["dim_users"], models["dim_products"], models["dim_date"]
    out = {
        "revenue_over_time": rollup.revenue_over_time_from_rollup(r, calendar),
        "top_selling_products": rollup.top_selling_products_from_rollup(r, products),
        "sales_by_category": rollup.sales_by_category_from_rollup(r, products),
        "customer_demographics": rollup.customer_demographics_from_rollup(r, users),
        "top_customers": rollup.top_customers_from_rollup(r),
        "order_status_distribution": rollup.order_status_distribution_from_rollup(r),
        "average_time_to_ship": rollup.average_time_to_ship_from_rollup(r, calendar),
        "sales_by_country": rollup.sales_by_country_from_rollup(r, users),
        "sales_by_state": rollup.sales_by_state_from_rollup(r, users),
    }
    selected = analytics.revenue_in_range(out["revenue_over_time"], start, end)
    out["revenue_in_range"] = selected
    out["kpi_summary"] = analytics.kpi_summary(selected)
    out["monthly_revenue"] = analytics.monthly_revenue(selected)
    out["weekday_revenue"] = analytics.weekday_revenue(selected)
    out["category_share"] = analytics.share_of_total(out["sales_by_category"], "total_sales")
    out["gender_share"] = analytics.share_of_total(out["customer_demographics"], "user_count")
    out["status_share"] = analytics.share_of_total(out["order_status_distribution"], "order_count")
    out["ship_time_band"] = analytics.ship_time_band(out["average_time_to_ship"])
    return out


def dashboard_refresh(
    spark: SparkSession, raw_root: str, target: Target, start=None, end=None, build: bool = True
) -> DataFrame:
    """Refresh the dashboard for ``[start, end]``; returns ``output, row_count`` per stored output.

    With ``build`` the models the dashboard reads (the dimensions, the fact and everything upstream of
    them) are rebuilt from ``raw_root`` first; otherwise the stored models of ``target`` are used
    as they are.
    """
    configure(spark)
    if build:
        build_warehouse(spark, raw_root, target, STAR_MODELS, include_upstream=True)
    outputs = dashboard_outputs(spark, target, start, end)
    counts = run_all({
        name: (lambda name=name, df=df: materialize_table_counted(df, f"{target.gold}.dashboard_{name}"))
        for name, df in outputs.items()
    })
    return spark.createDataFrame(list(counts.items()), "output string, row_count bigint")
