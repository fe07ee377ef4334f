"""Named queries over a folder of raw shop tables.

Each function takes a session and the folder holding the raw tables (``{root}/{name}.parquet``)
and returns a lazy DataFrame: the staging models, the star schema, the dashboard's reports and
its analytics, each computed straight from the raw files. Catalyst sees the whole plan from the
scans up, so filters and column pruning reach the Parquet reads.

For repeated reporting, ``shoplake.plans.warehouse.build_warehouse`` stores the star schema once
and publishes the reports as views over it instead. Validation and data-quality checks over the
same tables are here too; jobs that write live in ``shoplake.plans.runs``.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import dates
from shoplake.functions.flatten import flatten_structs
from shoplake.operators import (
    analytics, attribution, margins, monthly, quality, reconcile, reports, segments, sessions, staging, star, validation,
)
from shoplake.plans.concurrent import run_all
from shoplake.schemas import DOWNLOAD_SCHEMA, FILE_DOWNLOADS, SHOP_TABLES, shop_contract
from shoplake.session import configure
from shoplake.sources import tables as tables_source
from shoplake.sources.downloads import conform_to_schema, extract_range
from shoplake.sources.tables import read_parquet_source, read_raw, table_counts


class StarSchema:
    """Lazy staging models, dimensions and fact of one raw folder.

    Each model is planned on first use only, so a report reads and analyzes just the tables it
    needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self._raw("order_items"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self._raw("shop_orders"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self._raw("products"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self._raw("shop_users"))

    @cached_property
    def dim_users(self) -> DataFrame:
        return star.dim_users(self.stg_users)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return star.dim_orders(self.stg_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.stg_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.stg_order_items, self.dim_products, self.dim_orders)


def star_schema(spark: SparkSession, root: str) -> StarSchema:
    """Plan the star schema over the raw tables in ``root``."""
    configure(spark)
    return StarSchema(spark, root)


def _staged(spark: SparkSession, root: str, model: str, raw: str) -> DataFrame:
    configure(spark)
    return staging.stage(read_raw(spark, root, raw), model)


# Staging models.
def stg_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_distribution_centers", "distribution_centers")


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_events", "web_events")


def stg_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_inventory_items", "inventory_items")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_order_items", "order_items")


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_orders", "shop_orders")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_products", "products")


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "stg_users", "shop_users")


# Column functions applied to the orders table.
def _orders(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, root, "shop_orders")


def order_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each order's creation date as ``YYYYMMDD`` key text (``''`` when missing)."""
    return _orders(spark, root).select("order_id", dates.date_key("created_at").alias("date_key"))


def order_date_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each order's creation time as UTC text."""
    return _orders(spark, root).select(
        "order_id", dates.date_text(F.col("created_at").cast("timestamp_ntz")).alias("created_at_text")
    )


def order_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each order's creation date split into day, month, quarter, year and weekday (Sunday 0)."""
    return _orders(spark, root).select("order_id", *dates.date_parts(F.col("created_at").cast("timestamp_ntz")))


# Star schema.
def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).dim_users


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).dim_products


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).dim_orders


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).dim_date


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).fact_order_items


# Reports.
def revenue_over_time(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.revenue_over_time(s.fact_order_items, s.dim_date)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.sales_by_category(s.fact_order_items, s.dim_products)


def sales_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = star_schema(spark, root)
    return reports.sales_by_country(s.fact_order_items, s.dim_users, k)


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_customers(star_schema(spark, root).fact_order_items, k)


def top_selling_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = star_schema(spark, root)
    return reports.top_selling_products(s.fact_order_items, s.dim_products, k)


def customer_demographics(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.customer_demographics(s.fact_order_items, s.dim_users)


def approx_customer_demographics(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.approx_customer_demographics(s.fact_order_items, s.dim_users)


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_distribution(star_schema(spark, root).fact_order_items)


def average_time_to_ship(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.average_time_to_ship(s.fact_order_items, s.dim_date)


def sales_by_state(spark: SparkSession, root: str, country: "str | None" = None) -> DataFrame:
    s = star_schema(spark, root)
    return reports.sales_by_state(s.fact_order_items, s.dim_users, country)


def sales_by_state_in_us(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per buyer state within the United States."""
    return sales_by_state(spark, root, "United States")


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    s = star_schema(spark, root)
    return reports.customers_by_country(s.stg_order_items, s.stg_users)


# Dashboard analytics over a date range (default: the whole history).
def revenue_in_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.revenue_in_range(revenue_over_time(spark, root), start, end)


def kpi_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.kpi_summary(revenue_in_range(spark, root, start, end))


def total_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.total_revenue(revenue_in_range(spark, root, start, end))


def total_orders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.total_orders(revenue_in_range(spark, root, start, end))


def average_order_value(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.average_order_value(revenue_in_range(spark, root, start, end))


def revenue_growth(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.revenue_growth(revenue_in_range(spark, root, start, end))


def monthly_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.monthly_revenue(revenue_in_range(spark, root, start, end))


def weekday_revenue(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return analytics.weekday_revenue(revenue_in_range(spark, root, start, end))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Sales by category with each category's share of all sales."""
    return analytics.share_of_total(sales_by_category(spark, root), "total_sales")


def ship_time_band(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ship_time_band(average_time_to_ship(spark, root))


# Validation and data-quality checks over the raw tables.
def _raw_tables(spark: SparkSession, root: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    """The raw tables with their stored types; their footers are read concurrently."""
    configure(spark)
    return run_all({name: (lambda name=name: read_parquet_source(spark, root, name)) for name in names})


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Contract failures of all seven shop tables, one row per failing field."""
    parts = [validation.validate_rows(df, name) for name, df in _raw_tables(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def validate_nested(spark: SparkSession, root: str) -> DataFrame:
    """Contract failures of the download log, by dotted path."""
    return validation.validate_nested(_raw_tables(spark, root, ("file_downloads",))["file_downloads"])


def validation_gate(spark: SparkSession, root: str, sample_size: int = 10) -> DataFrame:
    """Failure counts per table and whether its writes proceed.

    Shop tables use the snapshot ingest's ``warn`` mode; the download log uses the range ingest's
    ``fail`` mode, which raises on any failure. The two gates run concurrently.
    """
    tables = _raw_tables(spark, root, SHOP_TABLES + ("file_downloads",))
    gates = run_all({
        "shop": lambda: validation.validation_gate(
            {n: (tables[n], shop_contract(n)) for n in SHOP_TABLES}, mode="warn", sample_size=sample_size
        ),
        "logs": lambda: validation.validation_gate(
            {"file_downloads": (tables["file_downloads"], FILE_DOWNLOADS)}, mode="fail",
            sample_size=sample_size, key_columns={"file_downloads": "url"},
        ),
    })
    rows = [(n, c, True) for n, c in {**gates["shop"].counts, **gates["logs"].counts}.items()]
    return spark.createDataFrame(rows, "table_name string, failing_rows bigint, proceeded boolean")


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table normalized for comparison: NaN to NULL, times as UTC text at whole seconds."""
    return validation.clean_values(_raw_tables(spark, root, ("shop_users",))["shop_users"])


def _star_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = star_schema(spark, root)
    return {
        "dim_users": s.dim_users, "dim_products": s.dim_products, "dim_orders": s.dim_orders,
        "dim_date": s.dim_date, "fact_order_items": s.fact_order_items,
    }


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_star_models(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_star_models(spark, root))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Order buyers missing from the users dimension."""
    return quality.check_relationship(_star_models(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_star_models(spark, root))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_empty(_raw_tables(spark, root, SHOP_TABLES + ("file_downloads",)))


# Sources.
def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the seven shop tables as extracted in full."""
    configure(spark)
    return table_counts(tables_source.extract_tables(spark, SHOP_TABLES, root=root))


def read_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_parquet_source(spark, root, "shop_orders")


def conform_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The download log conformed to the declared schema by position, structs flattened."""
    configure(spark)
    return flatten_structs(conform_to_schema(read_parquet_source(spark, root, "file_downloads"), DOWNLOAD_SCHEMA))


def busiest_project(downloads: DataFrame) -> str:
    """The project with the most downloads (ties by name), used as the default project."""
    row = (
        downloads.where(F.col("project").isNotNull())
        .groupBy("project")
        .count()
        .orderBy(F.col("count").desc(), F.col("project"))
        .first()
    )
    if row is None:
        raise ValueError("The download log has no project")
    return row["project"]


DEFAULT_WINDOW = ("2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z")


def extract_downloads_range(spark: SparkSession, root: str, project=None, start=None, end=None) -> DataFrame:
    """One project's downloads in ``[start, end)``, structs flattened.

    Defaults: the busiest project and the first half of 2024.
    """
    configure(spark)
    downloads = read_parquet_source(spark, root, "file_downloads")
    project = project if project is not None else busiest_project(downloads)
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    return flatten_structs(extract_range(downloads, project, start, end))


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per gender with each gender's share of all buyers counted."""
    return analytics.share_of_total(customer_demographics(spark, root), "user_count")


def status_share(spark: SparkSession, root: str) -> DataFrame:
    """Order lines per status with each status's share of all lines."""
    return analytics.share_of_total(order_status_distribution(spark, root), "order_count")


# Customer and stock analyses over the raw tables.
def _raw(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_raw(spark, root, name) for name in names]


def last_touch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue credited to the traffic source of the buyer's last web event before them."""
    return attribution.last_touch_revenue(*_raw(spark, root, "order_items", "web_events"))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions that view, fill the cart and purchase, per traffic source."""
    return sessions.session_funnel(*_raw(spark, root, "web_events"))


def reconcile_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order lines lost or repeated on their way into the sales fact, with their amounts."""
    return reconcile.reconcile_revenue(*_raw(spark, root, "order_items", "products", "shop_orders"))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Units received, sold and on hand per distribution centre and month."""
    return monthly.stock_ledger(*_raw(spark, root, "inventory_items"))


def monthly_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per project and month, with the change from the month before."""
    return monthly.monthly_downloads(*_raw(spark, root, "file_downloads"))


def gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """Earnings after the cost of goods, per department, category and brand, with subtotals."""
    return margins.gross_margin(*_raw(spark, root, "order_items", "inventory_items"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of buyers with similar recency, order count and spending."""
    return segments.customer_segments(*_raw(spark, root, "order_items"))


# Check SQL (DuckDB dialect) of the source and cleaning queries over the raw tables. Stored
# timestamps are instants; they are compared as UTC wall-clock times. NaN is recognised through its
# text form, because a statistics-based rewrite can make isnan() miss NaN read from Parquet.
EXTRACT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in SHOP_TABLES
)

SHOP_ORDERS_SQL = """
SELECT order_id, user_id, status, gender, timezone('UTC', created_at) AS created_at,
  timezone('UTC', returned_at) AS returned_at, timezone('UTC', shipped_at) AS shipped_at,
  timezone('UTC', delivered_at) AS delivered_at, num_of_item
FROM shop_orders
"""

CLEAN_USERS_SQL = """
SELECT id, first_name, last_name, email, age, gender, state, street_address, postal_code, city, country,
  CASE WHEN CAST(latitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE latitude END AS latitude,
  CASE WHEN CAST(longitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE longitude END AS longitude,
  traffic_source, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
FROM shop_users
"""
