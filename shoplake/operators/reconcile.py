"""Explaining how revenue in the sales fact differs from the raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_revenue(order_items: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Lines and revenue by what the joins of the sales fact make of them.

    The fact holds a line once for each pair of a matching product row and order row. ``outcome`` is
    ``no_product_no_order``, ``no_product``, ``no_order``, ``once`` or ``repeated``; ``line_count`` and
    ``line_revenue`` describe the raw lines, ``fact_count`` and ``fact_revenue`` their rows in the fact.

    The joined rows are never built: keys are counted on each side, and lines are added up per pair of keys
    first, then per product, so a best seller is one row per task when it meets its count.
    """
    price = F.col("sale_price").cast("float").cast("double")
    lines = order_items.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"), F.sum(price).alias("revenue"))
    orders = shop_orders.where("order_id is not null").groupBy("order_id").agg(F.count("*").alias("orders"))
    catalogue = products.where("id is not null").groupBy(F.col("id").alias("product_id")).agg(F.count("*").alias("products"))

    known = lines.join(orders, "order_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    by_product = known.groupBy("product_id", "orders").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    counted = by_product.join(catalogue, "product_id", "left").withColumn("products", F.coalesce("products", F.lit(0)))
    copies = F.col("orders") * F.col("products")
    outcome = (
        F.when((F.col("products") == 0) & (F.col("orders") == 0), "no_product_no_order")
        .when(F.col("products") == 0, "no_product")
        .when(F.col("orders") == 0, "no_order")
        .when(copies == 1, "once")
        .otherwise("repeated")
    )
    return counted.groupBy(outcome.alias("outcome")).agg(
        F.sum("lines").alias("line_count"), F.sum("revenue").alias("line_revenue"),
        F.sum(F.col("lines") * copies).alias("fact_count"), F.sum(F.when(copies > 0, F.col("revenue") * copies)).alias("fact_revenue"),
    )


# Check SQL (DuckDB dialect), over the raw tables.
RECONCILE_REVENUE_SQL = """
WITH lines AS (
  SELECT CAST(CAST(sale_price AS FLOAT) AS DOUBLE) AS price,
    (SELECT count(*) FROM products p WHERE p.id = i.product_id) AS p, (SELECT count(*) FROM shop_orders o WHERE o.order_id = i.order_id) AS o
  FROM order_items i
)
SELECT CASE WHEN p = 0 AND o = 0 THEN 'no_product_no_order' WHEN p = 0 THEN 'no_product' WHEN o = 0 THEN 'no_order'
    WHEN p * o = 1 THEN 'once' ELSE 'repeated' END AS outcome,
  count(*) AS line_count, sum(price) AS line_revenue, CAST(sum(p * o) AS BIGINT) AS fact_count,
  sum(price * p * o) FILTER (p * o > 0) AS fact_revenue
FROM lines GROUP BY ALL
"""
