"""Star schema: four dimensions and the sales fact, built from the staging models.

The dimensions are projections with no deduplication, so a key repeated in the raw extract is
repeated in its dimension and multiplies the fact rows that join it, exactly as the warehouse
defines them. The calendar holds one row per UTC date on which an order was created; days
without a new order are absent, so it has gaps.

Scale: the fact is the only large join. Lines join orders on ``order_id`` (a shuffle join of two
large inputs with no hot key) and then products on ``product_id``; adaptive execution turns the
product join into a broadcast when the catalogue is small and splits a best-selling product's
partition when it is not. Inner joins drop NULL keys before the shuffle. Date keys are formatted
on the order side, once per order rather than once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_key, date_parts
from shoplake.operators.staging import (
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    STG_USERS_SQL,
)

DIM_USERS_COLUMNS = (
    "user_id", "first_name", "last_name", "email", "age", "gender", "city", "state", "country",
    "latitude", "longitude", "traffic_source",
)
DIM_PRODUCTS_COLUMNS = ("product_id", "cost", "name", "category", "brand", "department", "sku", "retail_price")
DIM_ORDERS_COLUMNS = (
    "order_id", "user_id", "status", "created_at", "shipped_at", "delivered_at", "returned_at", "num_of_item",
)
DIM_DATE_COLUMNS = ("date_key", "date", "day", "month", "quarter", "year", "day_of_week")
FACT_COLUMNS = (
    "order_item_id", "order_id", "product_id", "sale_price", "cost", "retail_price", "user_id",
    "num_of_item", "status", "order_date_key", "shipped_date_key", "delivered_date_key", "returned_date_key",
)


def dim_users(stg_users: DataFrame) -> DataFrame:
    """Customer dimension: a projection of ``stg_users``."""
    return stg_users.select(*DIM_USERS_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product dimension: a projection of ``stg_products``."""
    return stg_products.select(*DIM_PRODUCTS_COLUMNS)


def dim_orders(stg_orders: DataFrame) -> DataFrame:
    """Order dimension: a projection of ``stg_orders``."""
    return stg_orders.select(*DIM_ORDERS_COLUMNS)


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Calendar: one row per distinct calendar date of a non-NULL order creation time.

    Dates are deduplicated first (partial aggregation leaves at most one row per day per task), so
    keys and parts are computed once per day.
    """
    days = (
        stg_orders.select(F.to_date("created_at").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return days.select(date_key("date").alias("date_key"), "date", *date_parts("date"))


def fact_order_items(stg_order_items: DataFrame, dim_products: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Sales fact: each order line with its product's prices and its order's buyer, status and dates.

    Inner joins, so a line without a matching product or order disappears, and a key repeated k
    times in a dimension repeats the line k times. User, status and item count come from the
    order, not the line. Date keys are ``''`` for a missing time.
    """
    lines = stg_order_items.select("order_item_id", "order_id", "product_id", "sale_price")
    orders = dim_orders.select(
        "order_id", "user_id", "num_of_item", "status",
        date_key("created_at").alias("order_date_key"),
        date_key("shipped_at").alias("shipped_date_key"),
        date_key("delivered_at").alias("delivered_date_key"),
        date_key("returned_at").alias("returned_date_key"),
    )
    products = dim_products.select("product_id", "cost", "retail_price")
    return lines.join(orders, "order_id").join(products, "product_id").select(*FACT_COLUMNS)


# Check SQL (DuckDB dialect): the staging models, dimensions and fact as CTEs over the raw
# tables. Report SQL appends its own SELECT to this prefix.
STAR_SCHEMA_SQL = f"""
WITH stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
stg_orders AS ({STG_ORDERS_SQL}),
stg_products AS ({STG_PRODUCTS_SQL}),
stg_users AS ({STG_USERS_SQL}),
dim_users AS (
  SELECT user_id, first_name, last_name, email, age, gender, city, state, country, latitude,
    longitude, traffic_source
  FROM stg_users),
dim_products AS (
  SELECT product_id, cost, name, category, brand, department, sku, retail_price FROM stg_products),
dim_orders AS (
  SELECT order_id, user_id, status, created_at, shipped_at, delivered_at, returned_at, num_of_item
  FROM stg_orders),
dim_date AS (
  SELECT DISTINCT strftime(d, '%Y%m%d') AS date_key, d AS date,
    CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
    CAST(dayofweek(d) AS INTEGER) AS day_of_week
  FROM (SELECT CAST(created_at AS DATE) AS d FROM stg_orders WHERE created_at IS NOT NULL) days),
fact_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.sale_price, p.cost, p.retail_price,
    o.user_id, o.num_of_item, o.status,
    coalesce(strftime(o.created_at, '%Y%m%d'), '') AS order_date_key,
    coalesce(strftime(o.shipped_at, '%Y%m%d'), '') AS shipped_date_key,
    coalesce(strftime(o.delivered_at, '%Y%m%d'), '') AS delivered_date_key,
    coalesce(strftime(o.returned_at, '%Y%m%d'), '') AS returned_date_key
  FROM stg_order_items i
  JOIN dim_products p ON i.product_id = p.product_id
  JOIN dim_orders o ON i.order_id = o.order_id)
"""

DIM_USERS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_users"
DIM_PRODUCTS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_products"
DIM_ORDERS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_orders"
DIM_DATE_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_date"
FACT_ORDER_ITEMS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fact_order_items"
