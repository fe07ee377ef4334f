"""Monthly series without gaps: the stock ledger of each distribution centre and the downloads of each project.

Rows are first counted per group and month, so what follows has one row per group and month of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(time: Column) -> Column:
    """The UTC calendar month of a time as a whole number that grows by one each month."""
    return F.year(time) * 12 + F.month(time) - 1


def month_end(number: Column) -> Column:
    """The last day of a month given by its number."""
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)) + 1, F.lit(1)))


def fill_months(counts: DataFrame, group: str, *figures: str) -> DataFrame:
    """Add the missing months between the first and the last one of each group, with zeros.

    ``counts`` has one row per group and ``number`` (see ``month_number``).
    """
    following = F.lead("number").over(Window.partitionBy(group).orderBy("number"))
    spans = counts.withColumn("own", F.col("number")).withColumn("until", F.coalesce(following - 1, F.col("number")))
    every = spans.withColumn("number", F.explode(F.sequence("own", "until")))
    return every.select(group, "number", *[F.when(F.col("number") == F.col("own"), F.col(f)).otherwise(0).alias(f) for f in figures])


def stock_ledger(inventory_items: DataFrame) -> DataFrame:
    """Units received, sold and on hand at month end: ``center_id, month, received, sold, on_hand``.

    Rows that are equal in every column are one unit, seen by several extracts. Units without a receipt date
    are left out.
    """
    units = inventory_items.where("created_at is not null").distinct()
    moves = units.select(
        F.col("product_distribution_center_id").alias("center_id"),
        F.explode(F.array(
            F.struct(month_number(F.col("created_at")).alias("number"), F.lit(1).alias("received"), F.lit(0).alias("sold")),
            F.struct(month_number(F.col("sold_at")).alias("number"), F.lit(0).alias("received"), F.lit(1).alias("sold")),
        )).alias("move"),
    ).where("move.number is not null")
    counts = moves.groupBy("center_id", F.col("move.number").alias("number")).agg(
        F.sum("move.received").alias("received"), F.sum("move.sold").alias("sold")
    )
    so_far = Window.partitionBy("center_id").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fill_months(counts, "center_id", "received", "sold").select(
        "center_id", month_end(F.col("number")).alias("month"), "received", "sold",
        F.sum(F.col("received") - F.col("sold")).over(so_far).alias("on_hand"),
    )


def monthly_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads per project and month: ``project, month, downloads, ci_downloads, change``.

    ``ci_downloads`` are those of automated builds; ``change`` is the percent change from the month before,
    NULL where that month is missing or zero.
    """
    counts = downloads.where("timestamp is not null").groupBy("project", month_number(F.col("timestamp")).alias("number")).agg(
        F.count("*").alias("downloads"), F.count_if(F.col("details.ci")).alias("ci_downloads")
    )
    before = F.lag("downloads").over(Window.partitionBy("project").orderBy("number"))
    return fill_months(counts, "project", "downloads", "ci_downloads").select(
        "project", month_end(F.col("number")).alias("month"), "downloads", "ci_downloads",
        F.try_divide((F.col("downloads") - before) * 100.0, before).alias("change"),
    )


# Check SQL (DuckDB dialect), over the raw tables.
STOCK_LEDGER_SQL = """
WITH units AS (
  SELECT DISTINCT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', sold_at) AS sold_at)
  FROM inventory_items WHERE created_at IS NOT NULL
),
moves AS (
  SELECT product_distribution_center_id AS center_id, last_day(created_at) AS month, 1 AS received, 0 AS sold FROM units
  UNION ALL
  SELECT product_distribution_center_id, last_day(sold_at), 0, 1 FROM units WHERE sold_at IS NOT NULL
),
spans AS (
  SELECT center_id, unnest(generate_series(date_trunc('month', min(month)), max(month), INTERVAL 1 MONTH)) AS first_day
  FROM moves GROUP BY center_id
)
SELECT s.center_id, last_day(first_day) AS month, CAST(coalesce(sum(received), 0) AS BIGINT) AS received,
  CAST(coalesce(sum(sold), 0) AS BIGINT) AS sold,
  CAST(sum(coalesce(sum(received) - sum(sold), 0)) OVER (PARTITION BY s.center_id ORDER BY first_day) AS BIGINT) AS on_hand
FROM spans s LEFT JOIN moves m ON m.center_id IS NOT DISTINCT FROM s.center_id AND m.month = last_day(first_day)
GROUP BY s.center_id, first_day
"""

MONTHLY_DOWNLOADS_SQL = """
WITH timed AS (SELECT project, last_day(timezone('UTC', timestamp)) AS month, details.ci AS ci FROM file_downloads WHERE timestamp IS NOT NULL),
spans AS (
  SELECT project, unnest(generate_series(date_trunc('month', min(month)), max(month), INTERVAL 1 MONTH)) AS first_day
  FROM timed GROUP BY project
),
counted AS (
  SELECT s.project, last_day(first_day) AS month, count(t.month) AS downloads, count(*) FILTER (ci) AS ci_downloads
  FROM spans s LEFT JOIN timed t ON t.project IS NOT DISTINCT FROM s.project AND t.month = last_day(first_day)
  GROUP BY s.project, first_day
)
SELECT *, (downloads - lag(downloads) OVER series) * 100.0 / nullif(lag(downloads) OVER series, 0) AS change
FROM counted WINDOW series AS (PARTITION BY project ORDER BY month)
"""
