"""Calendar column functions: key format and order, text rendering, weekday numbering."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import dates


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31)), min_size=2, max_size=50))
def test_keys_sort_like_dates(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", dates.date_key("d").alias("k")).collect()
    assert sorted(rows, key=lambda r: r.k) == sorted(rows, key=lambda r: (r.d, r.k))
    assert all(r.k == r.d.strftime("%Y%m%d") for r in rows)


def test_missing_date_has_empty_key(spark):
    df = spark.createDataFrame([(None,)], "t timestamp_ntz")
    assert df.select(dates.date_key("t")).first()[0] == ""


def test_text_shows_fractions_only_when_nonzero(spark):
    rows = [(dt.datetime(2024, 1, 7, 23, 0, 0),), (dt.datetime(2024, 1, 7, 23, 0, 0, 500000),),
            (dt.datetime(2024, 1, 7, 23, 0, 0, 123456),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(dates.date_text("t")).collect()]
    assert got == ["2024-01-07 23:00:00", "2024-01-07 23:00:00.5", "2024-01-07 23:00:00.123456", None]


def test_parts_with_sunday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 9, 0),), (dt.datetime(2024, 12, 31, 23, 59),)], "t timestamp_ntz")
    got = [tuple(r) for r in df.select(*dates.date_parts("t")).collect()]
    assert got == [(3, 3, 1, 2024, 0), (31, 12, 4, 2024, 2)]
    names = [r[0] for r in df.select(dates.weekday_name(F.col("t"))).collect()]
    assert names == ["Sunday", "Tuesday"]
