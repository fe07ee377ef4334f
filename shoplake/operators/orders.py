"""Orders as several overlapping extracts show them, each in its latest known state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sinks.merged import merge_latest

#: Columns that decide, in turn, between rows of an order whose latest times are equal.
TIES = ("status", "gender", "user_id", "num_of_item", "created_at", "shipped_at", "delivered_at", "returned_at")


def merge_order_extract(spark: SparkSession, path: str, orders: DataFrame) -> None:
    """Merge an extract of ``shop_orders`` into the table at ``path``, which holds each order once.

    The latest state of an order is the row with the greatest of its four times; a row without any time comes
    last. Rows are taken whole. Rows without an order_id are left out.
    """
    latest = F.greatest("created_at", "shipped_at", "delivered_at", "returned_at")
    merge_latest(spark, path, orders, "order_id", latest, TIES)


# Check SQL (DuckDB dialect): the merged table after every row of shop_orders was merged.
MERGED_ORDERS_SQL = """
SELECT order_id, user_id, status, gender, timezone('UTC', created_at) AS created_at, timezone('UTC', returned_at) AS returned_at,
  timezone('UTC', shipped_at) AS shipped_at, timezone('UTC', delivered_at) AS delivered_at, num_of_item
FROM shop_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id ORDER BY greatest(created_at, shipped_at, delivered_at, returned_at) DESC NULLS LAST, status DESC NULLS LAST,
    gender DESC NULLS LAST, user_id DESC NULLS LAST, num_of_item DESC NULLS LAST, created_at DESC NULLS LAST,
    shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST
) = 1
"""
