"""All dashboard reports from one pass over the sales fact.

Each report aggregates the fact by one key before joining a dimension: per product (category,
top products), per buyer (countries, states, top customers, buyer counts), per order day (daily
revenue), per status, and per (order day, ship day) pair (time to ship). ``fact_rollup`` computes
all five with one grouping-sets aggregation, so the fact is scanned once and partially aggregated
before a single shuffle; the result has one row per product, buyer, day, status and day pair,
a small fraction of the fact. The ``*_from_rollup`` functions then give the same rows as the
corresponding functions of ``shoplake.operators.reports``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.reports import calendar, ranked, top_k

ROLLUP_KEYS = ("product_id", "user_id", "order_date_key", "shipped_date_key", "status")

# Grouping sets of the rollup, named by what they serve.
ROLLUP_SETS = {
    "product": ("product_id",),
    "buyer": ("user_id",),
    "day": ("order_date_key",),
    "status": ("status",),
    "ship": ("order_date_key", "shipped_date_key"),
}


def _set_label() -> Column:
    g = {k: F.grouping(k) == 0 for k in ROLLUP_KEYS}
    return (
        F.when(g["shipped_date_key"], "ship")
        .when(g["order_date_key"], "day")
        .when(g["product_id"], "product")
        .when(g["user_id"], "buyer")
        .when(g["status"], "status")
    )


def fact_rollup(fact: DataFrame) -> DataFrame:
    """One row per (grouping set, key): ``grouping_set``, the five keys, ``sales``, ``items``, ``lines``.

    ``sales`` sums the 32-bit float prices as doubles (NULL when all are NULL), ``items`` sums the
    order item counts and ``lines`` counts fact rows. Keys outside a row's grouping set are NULL;
    a NULL key inside its set is a real NULL group.
    """
    sets = [[F.col(c) for c in cols] for cols in ROLLUP_SETS.values()]
    return fact.groupingSets(sets, *ROLLUP_KEYS).agg(
        _set_label().alias("grouping_set"),
        F.sum(F.col("sale_price").cast("double")).alias("sales"),
        F.sum("num_of_item").alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )


def _part(rollup: DataFrame, name: str) -> DataFrame:
    return rollup.where(F.col("grouping_set") == name).select(*ROLLUP_SETS[name], "sales", "items", "lines")


def revenue_over_time_from_rollup(rollup: DataFrame, dim_date: DataFrame) -> DataFrame:
    days = _part(rollup, "day").where(F.col("order_date_key") != "")
    joined = days.join(calendar(dim_date), days.order_date_key == F.col("date_key"))
    return joined.groupBy("date").agg(F.sum("sales").alias("total_revenue")).orderBy("date")


def sales_by_category_from_rollup(rollup: DataFrame, dim_products: DataFrame) -> DataFrame:
    joined = _part(rollup, "product").join(dim_products.select("product_id", "category"), "product_id")
    return ranked(joined.groupBy("category").agg(F.sum("sales").alias("total_sales")), "total_sales", "category")


def top_selling_products_from_rollup(rollup: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    products = dim_products.select("product_id", F.col("name").alias("product_name"))
    joined = _part(rollup, "product").join(products, "product_id")
    totals = joined.groupBy("product_name").agg(F.sum("items").cast("bigint").alias("total_items_sold"))
    return top_k(totals, "total_items_sold", "product_name", k)


def _buyers(rollup: DataFrame) -> DataFrame:
    return _part(rollup, "buyer").where(F.col("user_id").isNotNull())


def sales_by_country_from_rollup(rollup: DataFrame, dim_users: DataFrame, k: int = 10) -> DataFrame:
    joined = _buyers(rollup).join(dim_users.select("user_id", "country"), "user_id")
    return top_k(joined.groupBy("country").agg(F.sum("sales").alias("total_sales")), "total_sales", "country", k)


def sales_by_state_from_rollup(rollup: DataFrame, dim_users: DataFrame, country: "str | None" = None) -> DataFrame:
    users = dim_users.select("user_id", "state", "country")
    if country is not None:
        users = users.where(F.col("country") == F.lit(country))
    joined = _buyers(rollup).join(users, "user_id")
    return ranked(joined.groupBy("state").agg(F.sum("sales").alias("total_sales")), "total_sales", "state")


def top_customers_from_rollup(rollup: DataFrame, k: int = 10) -> DataFrame:
    totals = _part(rollup, "buyer").select("user_id", F.col("sales").alias("total_revenue"))
    return top_k(totals, "total_revenue", "user_id", k)


def customer_demographics_from_rollup(rollup: DataFrame, dim_users: DataFrame) -> DataFrame:
    joined = _buyers(rollup).select("user_id").join(dim_users.select("user_id", "gender"), "user_id")
    counts = joined.groupBy("gender").agg(F.countDistinct("user_id").alias("user_count"))
    return ranked(counts, "user_count", "gender")


def order_status_distribution_from_rollup(rollup: DataFrame) -> DataFrame:
    counts = _part(rollup, "status").select("status", F.col("lines").alias("order_count"))
    return ranked(counts, "order_count", "status")


def average_time_to_ship_from_rollup(rollup: DataFrame, dim_date: DataFrame) -> DataFrame:
    pairs = _part(rollup, "ship").where((F.col("order_date_key") != "") & (F.col("shipped_date_key") != ""))
    ordered = calendar(dim_date).select(F.col("date_key").alias("_ok"), F.col("date").alias("_od"))
    shipped = calendar(dim_date).select(F.col("date_key").alias("_sk"), F.col("date").alias("_sd"))
    joined = pairs.join(ordered, pairs.order_date_key == ordered._ok).join(shipped, pairs.shipped_date_key == shipped._sk)
    day_lines = F.datediff("_sd", "_od").cast("bigint") * F.col("lines")
    return joined.agg(
        F.try_divide(F.sum(day_lines).cast("double"), F.sum("lines").cast("double")).alias("avg_ship_time")
    )
