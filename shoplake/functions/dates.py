"""Calendar column functions shared by the star schema and the reports.

- ``date_key``: a date or timestamp's calendar date as ``YYYYMMDD`` text. A missing value gives the
  empty string rather than NULL, so an unshipped order's ship key is ``''`` and matches no calendar
  row (the warehouse's key convention).
- ``date_text``: a date or timestamp as text; timestamps print a fraction of a second only when it
  is nonzero.
- ``date_parts``: day, month, quarter, year and weekday with Sunday as 0.

All work on zone-less values as they are, and on zoned timestamps in the session time zone
(UTC under ``shoplake.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: "Column | str") -> Column:
    """``YYYYMMDD`` text of the calendar date; ``''`` when the input is NULL."""
    return F.coalesce(F.date_format(_col(c), "yyyyMMdd"), F.lit(""))


def date_text(c: "Column | str") -> Column:
    """The value as text: ``yyyy-MM-dd`` for dates, ``yyyy-MM-dd HH:mm:ss[.ffffff]`` for times."""
    return _col(c).cast("string")


def day_of_week(c: "Column | str") -> Column:
    """Weekday number with Sunday 0, Monday 1, up to Saturday 6."""
    return F.dayofweek(_col(c)) - 1


def date_parts(c: "Column | str") -> list[Column]:
    """Day, month, quarter, year and day_of_week (Sunday 0) of the calendar date, as named columns."""
    d = F.to_date(_col(c))
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        day_of_week(d).alias("day_of_week"),
    ]


def weekday_name(c: "Column | str") -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(_col(c), "EEEE")


def iso_weekday(c: "Column | str") -> Column:
    """Weekday number with Monday 0 up to Sunday 6, for Monday-first ordering."""
    return F.weekday(_col(c))


# Check SQL (DuckDB dialect) applying each function to the raw orders' creation time.
ORDER_DATE_KEYS_SQL = """
SELECT order_id, COALESCE(strftime(timezone('UTC', created_at), '%Y%m%d'), '') AS date_key
FROM shop_orders
"""

ORDER_DATE_TEXTS_SQL = """
SELECT order_id,
  CASE WHEN created_at IS NULL THEN NULL
       WHEN microsecond(created_at) % 1000000 = 0
         THEN strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S')
       ELSE rtrim(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'), '0') END
    AS created_at_text
FROM shop_orders
"""

ORDER_DATE_PARTS_SQL = """
SELECT order_id, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  CAST(dayofweek(d) AS INTEGER) AS day_of_week
FROM (SELECT order_id, CAST(timezone('UTC', created_at) AS DATE) AS d FROM shop_orders) o
"""
