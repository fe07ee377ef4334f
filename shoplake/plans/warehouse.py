"""Building the warehouse: staging tables, the star schema and the report views.

``build_warehouse`` reads the raw tables from ``{raw_root}/{name}.parquet`` and builds twenty
models in dependency order:

- seven staging tables in the target database,
- four dimensions and the sales fact in the target's gold database (``{target}_gold``),
- eight reports published as views in the gold database.

Each stored layer is read back from storage by the next, so the fact is computed once and every
report view reads the stored fact instead of recomputing joins. Report views are SQL text over the
stored tables, resolved at every read, so they always reflect the latest build. Asking for named
models builds only those, from inputs already stored; ``include_upstream`` builds their missing
inputs as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import reports, staging, star
from shoplake.plans.concurrent import run_all
from shoplake.schemas import STAGING_SOURCES
from shoplake.session import configure
from shoplake.sinks.catalog import ensure_database, materialize_table_counted, materialize_view
from shoplake.sources.tables import read_parquet_source

# Report views over the stored star schema ({gold} is the gold database). Facts are aggregated per
# join key before joining a dimension; the calendar is broadcast (one row per day).
REPORT_VIEWS = {
    "revenue_over_time": """
SELECT /*+ BROADCAST(d) */ d.date, SUM(CAST(f.sale_price AS DOUBLE)) AS total_revenue
FROM {gold}.fact_order_items f JOIN {gold}.dim_date d ON f.order_date_key = d.date_key
WHERE f.order_date_key <> ''
GROUP BY d.date ORDER BY d.date""",
    "sales_by_category": """
SELECT p.category, SUM(s.sales) AS total_sales
FROM (SELECT product_id, SUM(CAST(sale_price AS DOUBLE)) AS sales FROM {gold}.fact_order_items
      WHERE product_id IS NOT NULL GROUP BY product_id) s
JOIN {gold}.dim_products p ON s.product_id = p.product_id
GROUP BY p.category ORDER BY total_sales DESC NULLS LAST, p.category ASC NULLS LAST""",
    "sales_by_country": """
SELECT u.country, SUM(s.sales) AS total_sales
FROM (SELECT user_id, SUM(CAST(sale_price AS DOUBLE)) AS sales FROM {gold}.fact_order_items
      WHERE user_id IS NOT NULL GROUP BY user_id) s
JOIN {gold}.dim_users u ON s.user_id = u.user_id
GROUP BY u.country ORDER BY total_sales DESC NULLS LAST, u.country ASC NULLS LAST LIMIT 10""",
    "top_customers": """
SELECT user_id, SUM(CAST(sale_price AS DOUBLE)) AS total_revenue FROM {gold}.fact_order_items
GROUP BY user_id ORDER BY total_revenue DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10""",
    "top_selling_products": """
SELECT p.name AS product_name, CAST(SUM(s.items) AS BIGINT) AS total_items_sold
FROM (SELECT product_id, SUM(num_of_item) AS items FROM {gold}.fact_order_items
      WHERE product_id IS NOT NULL GROUP BY product_id) s
JOIN {gold}.dim_products p ON s.product_id = p.product_id
GROUP BY p.name ORDER BY total_items_sold DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10""",
    "customer_demographics": """
SELECT u.gender, COUNT(DISTINCT u.user_id) AS user_count
FROM (SELECT DISTINCT user_id FROM {gold}.fact_order_items WHERE user_id IS NOT NULL) b
JOIN {gold}.dim_users u ON b.user_id = u.user_id
GROUP BY u.gender ORDER BY user_count DESC NULLS LAST, u.gender ASC NULLS LAST""",
    "order_status_distribution": """
SELECT status, COUNT(*) AS order_count FROM {gold}.fact_order_items
GROUP BY status ORDER BY order_count DESC NULLS LAST, status ASC NULLS LAST""",
    "average_time_to_ship": """
SELECT /*+ BROADCAST(o), BROADCAST(s) */ CAST(AVG(datediff(s.date, o.date)) AS DOUBLE) AS avg_ship_time
FROM {gold}.fact_order_items f
JOIN {gold}.dim_date o ON f.order_date_key = o.date_key
JOIN {gold}.dim_date s ON f.shipped_date_key = s.date_key
WHERE f.order_date_key <> '' AND f.shipped_date_key <> ''""",
}

STAGING_MODELS = tuple(STAGING_SOURCES)
DIMENSION_MODELS = ("dim_users", "dim_products", "dim_orders", "dim_date")
STAR_MODELS = DIMENSION_MODELS + ("fact_order_items",)
REPORT_MODELS = tuple(REPORT_VIEWS)
ALL_MODELS = STAGING_MODELS + STAR_MODELS + REPORT_MODELS

# Models of one layer read only models of earlier layers, so a layer's models can be built at once.
LAYERS = (STAGING_MODELS, DIMENSION_MODELS, ("fact_order_items",), REPORT_MODELS)

# Inputs of each model that is not read straight from a raw table.
MODEL_INPUTS = {
    "dim_users": ("stg_users",),
    "dim_products": ("stg_products",),
    "dim_orders": ("stg_orders",),
    "dim_date": ("stg_orders",),
    "fact_order_items": ("stg_order_items", "dim_products", "dim_orders"),
    "revenue_over_time": ("fact_order_items", "dim_date"),
    "sales_by_category": ("fact_order_items", "dim_products"),
    "sales_by_country": ("fact_order_items", "dim_users"),
    "top_customers": ("fact_order_items",),
    "top_selling_products": ("fact_order_items", "dim_products"),
    "customer_demographics": ("fact_order_items", "dim_users"),
    "order_status_distribution": ("fact_order_items",),
    "average_time_to_ship": ("fact_order_items", "dim_date"),
}


@dataclass(frozen=True)
class Target:
    """Where a build goes: the staging database, its gold database, and an optional folder."""

    name: str
    location: "str | None" = None

    @property
    def gold(self) -> str:
        return f"{self.name}_gold"

    def database(self, model: str) -> str:
        return self.name if model in STAGING_MODELS else self.gold

    def table(self, model: str) -> str:
        return f"{self.database(model)}.{model}"

    def create(self, spark: SparkSession) -> None:
        for db in (self.name, self.gold):
            ensure_database(spark, db, f"{self.location.rstrip('/')}/{db}.db" if self.location else None)


def _with_upstream(models) -> list[str]:
    wanted, stack = set(), list(models)
    while stack:
        m = stack.pop()
        if m not in wanted:
            wanted.add(m)
            stack.extend(MODEL_INPUTS.get(m, ()))
    return [m for m in ALL_MODELS if m in wanted]


def model_frame(spark: SparkSession, model: str, raw_root: str, target: Target) -> DataFrame:
    """The DataFrame defining a stored model, reading its inputs from raw files or stored tables."""
    if model in STAGING_MODELS:
        return staging.stage(read_parquet_source(spark, raw_root, STAGING_SOURCES[model]), model)

    def t(m: str) -> DataFrame:
        return spark.table(target.table(m))

    if model == "dim_users":
        return star.dim_users(t("stg_users"))
    if model == "dim_products":
        return star.dim_products(t("stg_products"))
    if model == "dim_orders":
        return star.dim_orders(t("stg_orders"))
    if model == "dim_date":
        return star.dim_date(t("stg_orders"))
    if model == "fact_order_items":
        return star.fact_order_items(t("stg_order_items"), t("dim_products"), t("dim_orders"))
    raise ValueError(f"Not a stored model: {model!r}")


def report_sql(model: str, target: Target) -> str:
    """The SQL text of a report view over the target's stored tables."""
    return REPORT_VIEWS[model].format(gold=target.gold).strip()


def build_warehouse(
    spark: SparkSession,
    raw_root: str,
    target: Target,
    models=None,
    include_upstream: bool = False,
) -> DataFrame:
    """Build the named models (default all twenty) and report ``model, materialized, row_count``.

    Staging, dimensions and fact are stored as tables, replacing earlier versions; reports are
    published as views. Models of the same layer are written concurrently. Row counts of tables
    are counted while writing them; views are evaluated once to count their rows.
    """
    configure(spark)
    requested = list(ALL_MODELS) if models is None else list(models)
    unknown = [m for m in requested if m not in ALL_MODELS]
    if unknown:
        raise ValueError(f"Unknown models: {unknown}")
    chosen = set(_with_upstream(requested) if include_upstream else requested)
    target.create(spark)

    def build(model: str):
        name = target.table(model)
        if model in REPORT_VIEWS:
            materialize_view(spark, name, report_sql(model, target))
            return "view", spark.table(name).count()
        return "table", materialize_table_counted(model_frame(spark, model, raw_root, target), name)

    results = []
    for layer in LAYERS:
        models = [m for m in layer if m in chosen]
        built = run_all({m: (lambda m=m: build(m)) for m in models})
        results.extend((m, kind, rows) for m, (kind, rows) in built.items())
    return spark.createDataFrame(results, "model string, materialized string, row_count bigint")


# Check SQL (DuckDB dialect): the rows each model of a full build holds, from the raw tables.
def _model_sql() -> dict[str, str]:
    r, s, w = reports, staging, star
    return {
        "stg_distribution_centers": s.STG_DISTRIBUTION_CENTERS_SQL, "stg_events": s.STG_EVENTS_SQL,
        "stg_inventory_items": s.STG_INVENTORY_ITEMS_SQL, "stg_order_items": s.STG_ORDER_ITEMS_SQL,
        "stg_orders": s.STG_ORDERS_SQL, "stg_products": s.STG_PRODUCTS_SQL, "stg_users": s.STG_USERS_SQL,
        "dim_users": w.DIM_USERS_SQL, "dim_products": w.DIM_PRODUCTS_SQL, "dim_orders": w.DIM_ORDERS_SQL,
        "dim_date": w.DIM_DATE_SQL, "fact_order_items": w.FACT_ORDER_ITEMS_SQL,
        "revenue_over_time": r.REVENUE_OVER_TIME_SQL, "sales_by_category": r.SALES_BY_CATEGORY_SQL,
        "sales_by_country": r.SALES_BY_COUNTRY_SQL, "top_customers": r.TOP_CUSTOMERS_SQL,
        "top_selling_products": r.TOP_SELLING_PRODUCTS_SQL, "customer_demographics": r.CUSTOMER_DEMOGRAPHICS_SQL,
        "order_status_distribution": r.ORDER_STATUS_DISTRIBUTION_SQL,
        "average_time_to_ship": r.AVERAGE_TIME_TO_SHIP_SQL,
    }


BUILT_MODELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{'view' if m in REPORT_VIEWS else 'table'}' AS materialized, "
    f"(SELECT count(*) FROM ({sql}) x) AS row_count"
    for m, sql in _model_sql().items()
)
