"""Dashboard analytics over the daily revenue series.

The series is ``revenue_over_time`` (one row per date). A date range, both ends inclusive and
defaulting to the whole history, selects its rows; the headline figures, the monthly and weekday
series are all computed from that selection. All are DataFrame aggregations, so the date filter
runs before any aggregation and nothing passes through the Spark driver.

Names kept from the dashboard even where they mislead:

- ``total_orders`` is the number of days with sales in the range, not a count of orders.
- ``average_order_value`` is revenue per such day.
- ``revenue_growth`` compares only the first and the last day of the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import iso_weekday, weekday_name
from shoplake.operators.reports import (
    AVERAGE_TIME_TO_SHIP_SQL,
    CUSTOMER_DEMOGRAPHICS_SQL,
    DAILY_REVENUE_SQL,
    ORDER_STATUS_DISTRIBUTION_SQL,
    SALES_BY_CATEGORY_SQL,
)

def _as_date(value) -> "dt.date | None":
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def revenue_in_range(series: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of the daily series with ``start <= date <= end``, ascending by date.

    A missing bound means the series' own first or last day, so no filter is needed on that side.
    A start after the end gives no rows.
    """
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return series.where(cond).select("date", "total_revenue").orderBy("date")


def _total(c: str = "total_revenue") -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _growth() -> Column:
    first = F.min_by("total_revenue", "date")
    last = F.max_by("total_revenue", "date")
    return F.try_multiply(F.try_divide(last - first, F.when(first != 0, first)), F.lit(100.0))


def kpi_summary(selected: DataFrame) -> DataFrame:
    """The four headline figures of a range, in one pass over the selected days.

    ``total_revenue`` (0.0 when empty), ``total_orders`` (days with sales), ``average_order_value``
    (revenue per day with sales, 0.0 with no days) and ``revenue_growth`` (percent change from the
    first to the last day; NULL when empty, when the first day is 0, or either value is NULL).
    """
    agg = selected.agg(
        _total().alias("total_revenue"),
        F.countDistinct("date").alias("total_orders"),
        _growth().alias("revenue_growth"),
    )
    return agg.select(
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.try_divide("total_revenue", F.col("total_orders").cast("double")), F.lit(0.0))
        .cast("double")
        .alias("average_order_value"),
        F.col("revenue_growth").cast("double").alias("revenue_growth"),
    )


def total_revenue(selected: DataFrame) -> DataFrame:
    """Sum of daily revenue over the selected days; 0.0 when there are none."""
    return kpi_summary(selected).select("total_revenue")


def total_orders(selected: DataFrame) -> DataFrame:
    """Number of distinct days with sales among the selected days."""
    return kpi_summary(selected).select("total_orders")


def average_order_value(selected: DataFrame) -> DataFrame:
    """Revenue per day with sales over the selected days; 0.0 when there are none."""
    return kpi_summary(selected).select("average_order_value")


def revenue_growth(selected: DataFrame) -> DataFrame:
    """Percent change of revenue from the first selected day to the last."""
    return kpi_summary(selected).select("revenue_growth")


def monthly_revenue(selected: DataFrame) -> DataFrame:
    """Revenue per calendar month, labelled by the month's last day, empty months filled with 0.0.

    Months run from the first selected day's month to the last one's; no rows when nothing is
    selected. The month list is generated from the two bounds (one row per month), then the
    monthly sums are left-joined onto it.
    """
    per_month = selected.groupBy(F.trunc("date", "month").alias("month")).agg(F.sum("total_revenue").alias("_sum"))
    bounds = per_month.agg(F.min("month").alias("_first"), F.max("month").alias("_last")).where(
        F.col("_first").isNotNull()
    )
    months = bounds.select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = months.join(per_month, "month", "left")
    return filled.select(
        F.last_day("month").alias("date"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).cast("double").alias("total_revenue"),
    ).orderBy("date")


def weekday_revenue(selected: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday present in the selection, Monday first.

    A weekday's mean is over the selected days that fall on it; a day without sales is absent,
    not a zero.
    """
    per_day = selected.groupBy(
        iso_weekday("date").alias("_order"), weekday_name("date").alias("day_of_week")
    ).agg(F.avg("total_revenue").alias("total_revenue"))
    return per_day.orderBy("_order").select("day_of_week", F.col("total_revenue").cast("double"))


def share_of_total(report: DataFrame, measure: str) -> DataFrame:
    """Add ``share``: each row's measure over the sum of the measure across all rows.

    NULL when the row's measure is NULL or the sum is 0. The sum is a scalar subquery, evaluated
    once and handed to every task as a value.
    """
    total = report.select(F.sum(measure).cast("double")).scalar()
    share = F.try_divide(F.col(measure).cast("double"), F.when(total != 0, total))
    return report.withColumn("share", share)


# The gauge's bands of average days to ship and its alert threshold, as the dashboard draws them.
SHIP_TIME_BANDS = (("0-3", 0.0, 3.0), ("3-7", 3.0, 7.0), ("7-10", 7.0, 10.0))
SHIP_TIME_THRESHOLD = 7.0


def ship_time_band(average: DataFrame) -> DataFrame:
    """Place ``avg_ship_time`` in the gauge's band and compare it with the 7-day threshold.

    Lower bounds are inclusive and the last band includes 10; outside 0-10 (or NULL) the band is
    NULL. ``over_threshold`` is NULL when the average is NULL.
    """
    v = F.col("avg_ship_time")
    band = F.lit(None).cast("string")
    for i, (label, low, high) in reversed(list(enumerate(SHIP_TIME_BANDS))):
        last = i == len(SHIP_TIME_BANDS) - 1
        upper = (v <= high) if last else (v < high)
        band = F.when((v >= low) & upper, F.lit(label)).otherwise(band)
    return average.select(
        v.cast("double").alias("avg_ship_time"),
        band.alias("band"),
        (v >= SHIP_TIME_THRESHOLD).alias("over_threshold"),
    )


# Check SQL (DuckDB dialect) over the whole history; ``r`` is the daily revenue series.
KPI_SUMMARY_SQL = DAILY_REVENUE_SQL + """
SELECT COALESCE(SUM(total_revenue), 0.0) AS total_revenue,
  CAST(COUNT(DISTINCT date) AS BIGINT) AS total_orders,
  CASE WHEN COUNT(DISTINCT date) = 0 THEN 0.0
       ELSE COALESCE(SUM(total_revenue), 0.0) / COUNT(DISTINCT date) END AS average_order_value,
  CASE WHEN arg_min(total_revenue, date) = 0 THEN NULL
       ELSE (arg_max(total_revenue, date) - arg_min(total_revenue, date))
            / arg_min(total_revenue, date) * 100 END AS revenue_growth
FROM r
"""

MONTHLY_REVENUE_SQL = DAILY_REVENUE_SQL + """
SELECT last_day(months.month) AS date, COALESCE(m.s, 0.0) AS total_revenue
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT MIN(CAST(date_trunc('month', date) AS DATE)) AS lo,
                   MAX(CAST(date_trunc('month', date) AS DATE)) AS hi FROM r) b
      WHERE lo IS NOT NULL) months
LEFT JOIN (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(total_revenue) AS s
           FROM r GROUP BY 1) m ON months.month = m.month
ORDER BY date
"""

WEEKDAY_REVENUE_SQL = DAILY_REVENUE_SQL + """
SELECT dayname(date) AS day_of_week, AVG(total_revenue) AS total_revenue
FROM r GROUP BY dayname(date), isodow(date) ORDER BY isodow(date)
"""

REVENUE_IN_RANGE_SQL = DAILY_REVENUE_SQL + "SELECT date, total_revenue FROM r ORDER BY date"
TOTAL_REVENUE_SQL = f"SELECT total_revenue FROM ({KPI_SUMMARY_SQL}) k"
TOTAL_ORDERS_SQL = f"SELECT total_orders FROM ({KPI_SUMMARY_SQL}) k"
AVERAGE_ORDER_VALUE_SQL = f"SELECT average_order_value FROM ({KPI_SUMMARY_SQL}) k"
REVENUE_GROWTH_SQL = f"SELECT revenue_growth FROM ({KPI_SUMMARY_SQL}) k"

CATEGORY_SHARE_SQL = f"""
SELECT category, total_sales,
  CASE WHEN SUM(total_sales) OVER () = 0 THEN NULL
       ELSE total_sales / SUM(total_sales) OVER () END AS share
FROM ({SALES_BY_CATEGORY_SQL}) s
"""

SHIP_TIME_BAND_SQL = f"""
SELECT avg_ship_time,
  CASE WHEN avg_ship_time >= 0 AND avg_ship_time < 3 THEN '0-3'
       WHEN avg_ship_time >= 3 AND avg_ship_time < 7 THEN '3-7'
       WHEN avg_ship_time >= 7 AND avg_ship_time <= 10 THEN '7-10' END AS band,
  avg_ship_time >= 7 AS over_threshold
FROM ({AVERAGE_TIME_TO_SHIP_SQL}) a
"""

GENDER_SHARE_SQL = f"""
SELECT gender, user_count,
  CASE WHEN SUM(user_count) OVER () = 0 THEN NULL
       ELSE user_count / SUM(user_count) OVER () END AS share
FROM ({CUSTOMER_DEMOGRAPHICS_SQL}) s
"""

STATUS_SHARE_SQL = f"""
SELECT status, order_count,
  CASE WHEN SUM(order_count) OVER () = 0 THEN NULL
       ELSE order_count / SUM(order_count) OVER () END AS share
FROM ({ORDER_STATUS_DISTRIBUTION_SQL}) s
"""
