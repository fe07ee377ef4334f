"""What the shop earns after the cost of goods, per department, category and brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _amount(column: str) -> Column:
    """The column's number, with NaN read as missing."""
    return F.when(~F.isnan(column), F.col(column))


def gross_margin(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Lines, revenue, cost and margin at four levels: all (0), by department (1), category (2) and brand (3).

    Cancelled and returned lines and those without a status are left out. A line takes its cost and groups from its
    stock unit; of rows with the same unit id the greatest counts, by cost, department, category and brand. Amounts
    cover lines with both a price and a cost. Lines are added up by unit before the join, so a unit that very many
    lines name, or none at all, sends one row.
    """
    price = _amount("sale_price").cast("float").cast("double")
    lines = order_items.where("status NOT IN ('Cancelled', 'Returned')").groupBy(F.col("inventory_item_id").alias("unit_id")).agg(
        F.count("*").alias("lines"), F.count(price).alias("priced"), F.sum(price).alias("price")
    )
    facts = [_amount("cost").alias("cost"), *[F.col(f"product_{c}").alias(c) for c in ("department", "category", "brand")]]
    units = inventory_items.where("id IS NOT NULL").groupBy(F.col("id").alias("unit_id")).agg(F.max(F.struct(*facts)).alias("unit"))
    sold = lines.join(units, "unit_id", "left").select("lines", "priced", "price", "unit.*")
    both, unit_cost = F.col("cost").isNotNull() & (F.col("priced") > 0), F.col("cost").cast("float").cast("double")
    figures = sold.select(
        "department", "category", "brand", "lines", F.when(both, F.col("price")).alias("price"), F.when(both, unit_cost * F.col("priced")).alias("spent")
    )
    return figures.rollup("department", "category", "brand").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("lines").alias("line_count"), F.sum("price").alias("revenue"), F.sum("spent").alias("cost")
    ).select("level", "department", "category", "brand", "line_count", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"))


# Check SQL (DuckDB dialect), over the raw tables.
GROSS_MARGIN_SQL = """
WITH units AS (
  SELECT id, CASE WHEN CAST(cost AS VARCHAR) NOT IN ('nan', '-nan') THEN cost END AS cost,
    product_department AS department, product_category AS category, product_brand AS brand
  FROM inventory_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN CAST(cost AS VARCHAR) NOT IN ('nan', '-nan') THEN cost END DESC NULLS LAST,
    department DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST) = 1
),
lines AS (
  SELECT inventory_item_id, CASE WHEN CAST(sale_price AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(CAST(sale_price AS FLOAT) AS DOUBLE) END AS price
  FROM order_items WHERE status NOT IN ('Cancelled', 'Returned')
),
sold AS (
  SELECT department, category, brand, CASE WHEN cost IS NOT NULL THEN price END AS price,
    CASE WHEN price IS NOT NULL THEN CAST(CAST(cost AS FLOAT) AS DOUBLE) END AS spent
  FROM lines LEFT JOIN units ON id = inventory_item_id
)
SELECT CAST(3 - bit_count(GROUPING(department, category, brand)) AS INTEGER) AS level, department, category, brand,
  count(*) AS line_count, sum(price) AS revenue, sum(spent) AS cost, sum(price) - sum(spent) AS margin
FROM sold GROUP BY ROLLUP (department, category, brand)
"""
