"""Merged tables hold each key once, whatever the order, overlap and repetition of extracts."""

from __future__ import annotations

import os

import pytest
from oracle import compare, duck_connection
from pyspark.sql import functions as F

from shoplake.operators.orders import MERGED_ORDERS_SQL, merge_order_extract
from shoplake.session import scratch_path
from shoplake.sinks import files, merged
from shoplake.sources.tables import read_parquet_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_order_extracts(spark, data_dir, folder):
    orders = read_parquet_source(spark, f"{data_dir}/{folder}", "shop_orders")
    path, con = f"{scratch_path(spark, 'test-merged')}/orders", duck_connection(f"{data_dir}/{folder}")
    older, newer = orders.where("hash(status, created_at) % 3 != 0"), orders.where("hash(status, created_at) % 3 != 1")
    for extract in (newer, older, orders.where("order_id is null")):
        merge_order_extract(spark, path, extract)
    assert compare(merged.read_merged(spark, path, orders.schema), con, MERGED_ORDERS_SQL) is None
    merge_order_extract(spark, path, orders)
    assert compare(merged.read_merged(spark, path, orders.schema), con, MERGED_ORDERS_SQL) is None


def rows(spark, *values):
    return spark.createDataFrame(values, "id bigint, at int, word string")


def merge(spark, path, extract):
    merged.merge_latest(spark, path, extract, "id", F.col("at"), ["word"], keys_per_part=10)


def stored(spark, path):
    return sorted(map(tuple, merged.read_merged(spark, path, rows(spark, (1, 1, "")).schema).collect()))


def test_only_touched_key_ranges_are_rewritten(spark, tmp_path):
    path = f"{tmp_path}/table"
    merge(spark, path, rows(spark, (1, 5, "a"), (1, 5, "b"), (1, 5, None), (12, None, "c"), (25, 1, "d")))
    untouched = {f for f in os.listdir(f"{path}/key_range=0")}
    merge(spark, path, rows(spark, (12, 0, "late"), (25, 0, "old"), (27, 1, None), (None, 9, "none")))
    assert stored(spark, path) == [(1, 5, "b"), (12, 0, "late"), (25, 1, "d"), (27, 1, None)]
    assert {f for f in os.listdir(f"{path}/key_range=0")} == untouched


def test_an_interrupted_merge_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    merge(spark, path, rows(spark, (1, 1, "a"), (2, 1, "b")))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files, "partitioned_writer", stopped)
        with pytest.raises(RuntimeError):
            merge(spark, path, rows(spark, (1, 2, "newer")))
    merge(spark, path, rows(spark, (3, 1, "c")))
    assert stored(spark, path) == [(1, 2, "newer"), (2, 1, "b"), (3, 1, "c")]
