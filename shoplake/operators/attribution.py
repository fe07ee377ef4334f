"""Crediting order lines to the buyer's last web event before them.

Lines and events of a buyer are ordered together within each UTC day, where a running maximum gives every line
the latest event so far. Lines before the day's first event take the last event of the buyer's earlier days,
found from one summary row per buyer and day. So no line is paired with events, and a buyer with very many
lines and events is spread over the days of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_touch_revenue(order_items: DataFrame, web_events: DataFrame) -> DataFrame:
    """Lines and revenue per ``traffic_source`` of the buyer's latest event not after the line.

    Of events at the same time, the greatest id counts, then the greatest source. ``touched`` is false for lines
    without such an event, which includes lines without a buyer or a time. Prices are 32-bit floats, summed as
    doubles; a sum without any price is NULL.
    """
    price = F.col("sale_price").cast("float").cast("double")
    placed = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    touch = F.struct("created_at", "id", "traffic_source")
    events = web_events.where(placed).select(
        "user_id", "created_at", touch.alias("touch"), F.lit(0).alias("line"), F.lit(None).cast("double").alias("price")
    )
    lines = order_items.select("user_id", "created_at", F.lit(None).cast(events.schema["touch"].dataType).alias("touch"), F.lit(1).alias("line"), price.alias("price"))

    rows = lines.where(placed).unionByName(events).withColumn("day", F.unix_date(F.to_date("created_at")))
    so_far = Window.partitionBy("user_id", "day").orderBy("created_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("latest", F.max("touch").over(so_far))
    days = seen.groupBy("user_id", "day", F.col("latest").isNotNull().alias("same_day"), F.col("latest.traffic_source").alias("source")).agg(
        F.sum("line").alias("lines"), F.sum("price").alias("revenue"), F.max("touch").alias("last")
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    credited = days.withColumn("before", F.max("last").over(earlier)).where("lines > 0").select(
        (F.col("same_day") | F.col("before").isNotNull()).alias("touched"),
        F.when(F.col("same_day"), F.col("source")).otherwise(F.col("before.traffic_source")).alias("traffic_source"),
        "lines", "revenue",
    )
    unplaced = lines.where(~placed).select(
        F.lit(False).alias("touched"), F.lit(None).cast("string").alias("traffic_source"), F.lit(1).cast("long").alias("lines"), F.col("price").alias("revenue")
    )
    return credited.unionByName(unplaced).groupBy("touched", "traffic_source").agg(
        F.sum("lines").alias("line_count"), F.sum("revenue").alias("revenue")
    )


# Check SQL (DuckDB dialect), over the raw tables.
LAST_TOUCH_REVENUE_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, user_id, created_at, sale_price FROM order_items),
touches AS (
  SELECT l.line, max(row(e.created_at, coalesce(e.id, -9223372036854775808), e.traffic_source IS NOT NULL, coalesce(e.traffic_source, ''))) AS touch
  FROM lines l JOIN web_events e ON e.user_id = l.user_id AND e.created_at <= l.created_at
  GROUP BY l.line
)
SELECT t.line IS NOT NULL AS touched, CASE WHEN touch[3] THEN touch[4] END AS traffic_source,
  count(*) AS line_count, sum(CAST(CAST(sale_price AS FLOAT) AS DOUBLE)) AS revenue
FROM lines l LEFT JOIN touches t USING (line)
GROUP BY ALL
"""
