"""A small shop built row by row, with the awkward cases the reports must get right.

Made-up rows: an order at 23:00 shipped after midnight, an unshipped order, an order without a
creation time, a buyer missing from the users, a user without orders, two products sharing a
name, a line whose product does not exist and a line whose order does not exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import staging, star
from shoplake.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Contract


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def raw(spark: SparkSession, contract: Contract, rows: list[dict]) -> DataFrame:
    """Rows as a raw table of ``contract``; columns not given are NULL."""
    names = contract.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], contract.spark_schema())


def shop(spark: SparkSession) -> dict[str, DataFrame]:
    users = raw(spark, USERS, [
        {"id": 1, "gender": "M", "state": "CA", "country": "US"},
        {"id": 2, "gender": "F", "state": "NY", "country": "US"},
        {"id": 3, "gender": "F", "state": "SP", "country": "Brasil"},
        {"id": 4},
        {"id": 5, "gender": "M", "state": "TX", "country": "US"},
    ])
    products = raw(spark, PRODUCTS, [
        {"id": 10, "name": "Cap", "category": "Accessories", "cost": 4.0, "retail_price": 10.0},
        {"id": 11, "name": "Cap", "category": "Accessories", "cost": 8.0, "retail_price": 20.0},
        {"id": 12, "name": "Jeans", "category": "Bottoms", "cost": 16.0, "retail_price": 40.0},
    ])
    orders = raw(spark, ORDERS, [
        {"order_id": 100, "user_id": 1, "status": "Complete", "created_at": ts("2024-01-07 23:00:00"),
         "shipped_at": ts("2024-01-08 01:00:00"), "num_of_item": 2},
        {"order_id": 101, "user_id": 2, "status": "Shipped", "created_at": ts("2024-01-08 10:00:00"),
         "shipped_at": ts("2024-01-12 10:00:00"), "num_of_item": 1},
        {"order_id": 102, "user_id": 3, "status": "Cancelled", "created_at": ts("2024-03-03 09:00:00"),
         "num_of_item": 1},
        {"order_id": 103, "user_id": 4, "status": "Shipped", "created_at": ts("2024-03-04 09:00:00"),
         "shipped_at": ts("2024-03-04 18:00:00"), "num_of_item": 1},
        {"order_id": 104, "user_id": 9, "status": "Processing", "num_of_item": 1},
    ])
    items = raw(spark, ORDER_ITEMS, [
        {"id": 1, "order_id": 100, "user_id": 1, "product_id": 10, "status": "Complete", "sale_price": 10.0},
        {"id": 2, "order_id": 100, "user_id": 1, "product_id": 11, "status": "Complete", "sale_price": 20.0},
        {"id": 3, "order_id": 101, "user_id": 2, "product_id": 12, "status": "Shipped", "sale_price": 40.0},
        {"id": 4, "order_id": 102, "user_id": 3, "product_id": 12, "status": "Cancelled", "sale_price": 40.0},
        {"id": 5, "order_id": 103, "user_id": 4, "product_id": 10, "status": "Complete", "sale_price": 15.0},
        {"id": 6, "order_id": 104, "user_id": 9, "product_id": 11, "status": "Processing", "sale_price": 20.0},
        {"id": 7, "order_id": 101, "user_id": 2, "product_id": 99, "sale_price": 5.0},
        {"id": 8, "order_id": 999, "user_id": 2, "product_id": 10, "status": "Complete", "sale_price": 10.0},
    ])
    stg_items = staging.stg_order_items(items)
    stg_orders = staging.stg_orders(orders)
    stg_products = staging.stg_products(products)
    stg_users = staging.stg_users(users)
    dim_products = star.dim_products(stg_products)
    dim_orders = star.dim_orders(stg_orders)
    return {
        "stg_order_items": stg_items, "stg_orders": stg_orders, "stg_products": stg_products,
        "stg_users": stg_users, "dim_users": star.dim_users(stg_users), "dim_products": dim_products,
        "dim_orders": dim_orders, "dim_date": star.dim_date(stg_orders),
        "fact_order_items": star.fact_order_items(stg_items, dim_products, dim_orders),
    }
