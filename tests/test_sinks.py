"""Sinks: CSV round trips, month partitions, appends and time-window replacement."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplake.schemas import DOWNLOAD_SCHEMA
from shoplake.session import scratch_path, unique_name
from shoplake.sinks import catalog, files


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_csv_round_trip_keeps_awkward_text(spark):
    values = [None, "", "a,b", 'say "hi"', "two\nlines", "São Paulo", "  padded  ", "\\N", "\\\\N", "back\\slash\\"]
    rows = [(i, v, float(i) / 3, utc(2024, 1, 7, 23, 0, 0, 123456)) for i, v in enumerate(values)]
    rows.append((99, "x", math.nan, None))
    df = spark.createDataFrame(rows, "id bigint, text string, value double, at timestamp")
    path = f"{scratch_path(spark, 'test-csv')}/t.csv"
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = {r.id: r for r in files.read_csv(spark, path, df.schema).collect()}
    assert len(back) == len(rows)
    for i, v, value, at in rows:
        assert back[i].text == v
        assert back[i].at == (at.replace(tzinfo=None) if at else None)
        assert (math.isnan(back[i].value) and math.isnan(value)) or back[i].value == value
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"say ""hi"""' in text


def download_rows(spark, stamps):
    null = None
    rows = [(t, "US", f"/p/{i}", "proj", ("f", "proj", "1", "sdist"), null, "TLSv1.3", "AES") for i, t in enumerate(stamps)]
    return spark.createDataFrame(rows, DOWNLOAD_SCHEMA)


def test_partitioned_write_replaces_only_months_in_batch(spark):
    path = f"{scratch_path(spark, 'test-parts')}/store"
    jan, feb = utc(2024, 1, 5), utc(2024, 2, 5)
    files.write_partitioned(download_rows(spark, [jan, jan, feb, None]), path)
    files.write_partitioned(download_rows(spark, [feb]), path)
    back = files.read_partitioned(spark, path, DOWNLOAD_SCHEMA)
    got = sorted((r.year, r.month) for r in back.select("year", "month").collect() if r.year is not None)
    assert got == [(2024, 1), (2024, 1), (2024, 2)]
    assert back.where(F.col("year").isNull()).count() == 1


def test_append_twice_doubles_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    db = unique_name("test_append")
    loc = scratch_path(spark, "test-append")
    catalog.append_table(spark, df, db, "t", loc)
    name = catalog.append_table(spark, df, db, "t", loc)
    assert spark.table(name).count() == 4


def test_materialized_view_reflects_rebuilt_table(spark):
    db = unique_name("test_view")
    catalog.ensure_database(spark, db, scratch_path(spark, "test-view"))
    catalog.materialize_table(spark.createDataFrame([(1,)], "x int"), f"{db}.t")
    catalog.materialize_view(spark, f"{db}.v", f"SELECT sum(x) AS s FROM {db}.t")
    assert spark.table(f"{db}.v").first().s == 1
    catalog.materialize_table(spark.createDataFrame([(5,), (6,)], "x int"), f"{db}.t")
    assert spark.table(f"{db}.v").first().s == 11


@pytest.fixture()
def store(spark):
    """A store with rows inside February, at exactly March 1st, in January and with no time."""
    path = f"{scratch_path(spark, 'test-range')}/store"
    stamps = [utc(2024, 1, 10), utc(2024, 2, 3), utc(2024, 2, 20), utc(2024, 3, 1), None]
    files.write_partitioned(download_rows(spark, stamps), path)
    return path


def stored_times(spark, path):
    times = [r.timestamp for r in files.read_partitioned(spark, path, DOWNLOAD_SCHEMA).collect()]
    aware = [t.replace(tzinfo=dt.timezone.utc) if t is not None else None for t in times]
    return sorted(aware, key=lambda t: (t is None, t))


def test_empty_batch_empties_only_the_window(spark, store):
    start, end = utc(2024, 2, 1), utc(2024, 3, 1)
    files.replace_range(spark, store, download_rows(spark, []), start, end)
    assert stored_times(spark, store) == [utc(2024, 1, 10), utc(2024, 3, 1), None]


def test_inclusive_end_also_deletes_rows_at_end(spark, store):
    files.replace_range(spark, store, download_rows(spark, []), utc(2024, 2, 1), utc(2024, 3, 1), inclusive_end=True)
    assert stored_times(spark, store) == [utc(2024, 1, 10), None]


def test_replacing_twice_equals_once(spark, store):
    start, end = utc(2024, 2, 1), utc(2024, 3, 1)
    batch = download_rows(spark, [utc(2024, 2, 14), utc(2024, 2, 14)])
    files.replace_range(spark, store, batch, start, end)
    once = stored_times(spark, store)
    files.replace_range(spark, store, batch, start, end)
    assert stored_times(spark, store) == once
    assert once == [utc(2024, 1, 10), utc(2024, 2, 14), utc(2024, 2, 14), utc(2024, 3, 1), None]


def test_batch_outside_window_is_rejected_and_nothing_changes(spark, store):
    before = stored_times(spark, store)
    with pytest.raises(ValueError):
        files.replace_range(spark, store, download_rows(spark, [utc(2024, 4, 1)]), utc(2024, 2, 1), utc(2024, 3, 1))
    assert stored_times(spark, store) == before


def test_replace_creates_missing_store(spark):
    path = f"{scratch_path(spark, 'test-range-new')}/store"
    files.replace_range(spark, path, download_rows(spark, [utc(2024, 2, 2)]), utc(2024, 2, 1), utc(2024, 3, 1))
    assert stored_times(spark, path) == [utc(2024, 2, 2)]


def test_months_in_window():
    assert files.months_in_window(utc(2024, 1, 15), utc(2024, 3, 1)) == [(2024, 1), (2024, 2)]
    assert files.months_in_window(utc(2024, 1, 15), utc(2024, 3, 1), inclusive_end=True) == [
        (2024, 1), (2024, 2), (2024, 3)
    ]
    assert files.months_in_window(utc(2024, 12, 31), utc(2025, 1, 2)) == [(2024, 12), (2025, 1)]
