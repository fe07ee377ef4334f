"""Staging layer: one typed projection per raw shop table.

Each staging model keeps every row of its raw table (repeats, orphans and impossible values
included), casts each declared column to its warehouse type, renames the id where the warehouse
does, and drops any other column. It is a single narrow ``select``: no shuffle, and the Parquet
scan reads only the declared columns.

Warehouse types:

- ``id``: 64-bit integer key.
- ``int``: 32-bit integer; an out-of-range value is an error (ANSI cast).
- ``float``: 32-bit float, nearest value; NaN stays NaN. Money is a 32-bit float in the warehouse,
  so 19.99 becomes 19.989999771118164 and later sums are doubles over those values.
- ``timestamp``: zone-less timestamp holding the UTC wall-clock time.
- ``string``: text unchanged.

Fractional inputs to integer types are rounded half-to-even before the cast, and integer text may
carry blanks or a ``.0`` fraction, so CSV copies stage like the typed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import STAGING_COLUMNS

_INTEGER_TARGETS = {"id": "bigint", "int": "int"}


def warehouse_cast(c: Column, source: T.DataType, target: str) -> Column:
    """Cast ``c`` (of Spark type ``source``) to a warehouse type."""
    if target in _INTEGER_TARGETS:
        spark_target = _INTEGER_TARGETS[target]
        if isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType)):
            return F.bround(c).cast(spark_target)
        if isinstance(source, T.StringType):
            return F.bround(F.trim(c).cast("decimal(38,9)")).cast(spark_target)
        return c.cast(spark_target)
    if target == "float":
        if isinstance(source, T.StringType):
            return F.trim(c).cast("float")
        return c.cast("float")
    if target == "timestamp":
        if isinstance(source, T.TimestampNTZType):
            return c
        if isinstance(source, T.StringType):
            return c.cast("timestamp").cast("timestamp_ntz")
        return c.cast("timestamp_ntz")
    if target == "string":
        return c if isinstance(source, T.StringType) else c.cast("string")
    raise ValueError(f"Unknown warehouse type: {target!r}")


def stage(df: DataFrame, model: str) -> DataFrame:
    """Project ``df`` onto the staging model's columns with warehouse types."""
    try:
        spec = STAGING_COLUMNS[model]
    except KeyError:
        raise ValueError(f"Unknown staging model: {model!r}") from None
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [src for src, _, _ in spec if src not in types]
    if missing:
        raise ValueError(f"{model}: input lacks columns {missing}")
    return df.select(*[warehouse_cast(F.col(src), types[src], kind).alias(out) for src, out, kind in spec])


def stg_distribution_centers(df: DataFrame) -> DataFrame:
    """Warehouses: id, name, latitude, longitude."""
    return stage(df, "stg_distribution_centers")


def stg_events(df: DataFrame) -> DataFrame:
    """Web events, ``id`` renamed ``event_id``."""
    return stage(df, "stg_events")


def stg_inventory_items(df: DataFrame) -> DataFrame:
    """Stock units with copies of their product's catalogue values."""
    return stage(df, "stg_inventory_items")


def stg_order_items(df: DataFrame) -> DataFrame:
    """Order lines, ``id`` renamed ``order_item_id``."""
    return stage(df, "stg_order_items")


def stg_orders(df: DataFrame) -> DataFrame:
    """Orders as extracted (a late status update may repeat an order id)."""
    return stage(df, "stg_orders")


def stg_products(df: DataFrame) -> DataFrame:
    """Catalogue products, ``id`` renamed ``product_id``."""
    return stage(df, "stg_products")


def stg_users(df: DataFrame) -> DataFrame:
    """Customers, ``id`` renamed ``user_id``."""
    return stage(df, "stg_users")


# Check SQL (DuckDB dialect) of each staging model over the raw tables, registered under their
# stored names. Times become UTC wall-clock TIMESTAMPs, money 32-bit FLOATs.
STG_DISTRIBUTION_CENTERS_SQL = """
SELECT CAST(id AS BIGINT) AS id, name, CAST(latitude AS FLOAT) AS latitude,
  CAST(longitude AS FLOAT) AS longitude
FROM distribution_centers
"""

STG_EVENTS_SQL = """
SELECT CAST(id AS BIGINT) AS event_id, CAST(user_id AS BIGINT) AS user_id,
  CAST(sequence_number AS INTEGER) AS sequence_number, session_id,
  timezone('UTC', created_at) AS created_at, ip_address, city, state, postal_code, browser,
  traffic_source, uri, event_type
FROM web_events
"""

STG_INVENTORY_ITEMS_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(product_id AS BIGINT) AS product_id,
  timezone('UTC', created_at) AS created_at, timezone('UTC', sold_at) AS sold_at,
  CAST(cost AS FLOAT) AS cost, product_category, product_name, product_brand,
  CAST(product_retail_price AS FLOAT) AS product_retail_price, product_department, product_sku,
  CAST(product_distribution_center_id AS BIGINT) AS product_distribution_center_id
FROM inventory_items
"""

STG_ORDER_ITEMS_SQL = """
SELECT CAST(id AS BIGINT) AS order_item_id, CAST(order_id AS BIGINT) AS order_id,
  CAST(user_id AS BIGINT) AS user_id, CAST(product_id AS BIGINT) AS product_id,
  CAST(inventory_item_id AS BIGINT) AS inventory_item_id, status,
  timezone('UTC', created_at) AS created_at, timezone('UTC', shipped_at) AS shipped_at,
  timezone('UTC', delivered_at) AS delivered_at, timezone('UTC', returned_at) AS returned_at,
  CAST(sale_price AS FLOAT) AS sale_price
FROM order_items
"""

STG_ORDERS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(user_id AS BIGINT) AS user_id, status, gender,
  timezone('UTC', created_at) AS created_at, timezone('UTC', returned_at) AS returned_at,
  timezone('UTC', shipped_at) AS shipped_at, timezone('UTC', delivered_at) AS delivered_at,
  CAST(num_of_item AS INTEGER) AS num_of_item
FROM shop_orders
"""

STG_PRODUCTS_SQL = """
SELECT CAST(id AS BIGINT) AS product_id, CAST(cost AS FLOAT) AS cost, category, name, brand,
  CAST(retail_price AS FLOAT) AS retail_price, department, sku,
  CAST(distribution_center_id AS BIGINT) AS distribution_center_id
FROM products
"""

STG_USERS_SQL = """
SELECT CAST(id AS BIGINT) AS user_id, first_name, last_name, email, CAST(age AS INTEGER) AS age,
  gender, state, street_address, postal_code, city, country, CAST(latitude AS FLOAT) AS latitude,
  CAST(longitude AS FLOAT) AS longitude, traffic_source, timezone('UTC', created_at) AS created_at
FROM shop_users
"""
