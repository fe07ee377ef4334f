"""Row contracts: what each field kind accepts, missing columns, nested structs and the gate."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from shoplake.operators import validation
from shoplake.schemas import FILE_DOWNLOADS, Contract, Field


def one_field(kind: str) -> Contract:
    return Contract("probe", (Field("key", "str"), Field("value", kind)))


def failing_keys(spark, kind, rows, value_type):
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", value_type)
    ]))
    return sorted(r.row_key for r in validation.contract_failures(df, one_field(kind)).collect())


def test_int_field_from_text(spark):
    rows = [("a", "12"), ("b", " 12 "), ("c", "1.0"), ("d", None), ("e", "1.5"), ("f", ""), ("g", "x")]
    assert failing_keys(spark, "int", rows, T.StringType()) == ["e", "f", "g"]


def test_int_field_from_doubles(spark):
    rows = [("a", 2.0), ("b", None), ("c", 2.5), ("d", math.nan), ("e", math.inf)]
    assert failing_keys(spark, "int", rows, T.DoubleType()) == ["c", "d", "e"]


def test_float_field(spark):
    rows = [("a", "1.5"), ("b", "NaN"), ("c", "1e3"), ("d", "1d"), ("e", "abc"), ("f", None)]
    assert failing_keys(spark, "float", rows, T.StringType()) == ["d", "e"]
    assert failing_keys(spark, "float", [("a", math.nan), ("b", 1.0)], T.DoubleType()) == []


def test_string_field_given_numbers_fails_every_non_null_row(spark):
    assert failing_keys(spark, "str", [("a", 1), ("b", None), ("c", 3)], T.LongType()) == ["a", "c"]


def test_datetime_field(spark):
    rows = [("a", "2024-01-07"), ("b", "2024-01-07T23:00:00Z"), ("c", "2024-01-07 23:00:00.5+02:00"),
            ("d", "1700000000"), ("e", "2024-02-30"), ("f", "yesterday"), ("g", None)]
    assert failing_keys(spark, "datetime", rows, T.StringType()) == ["e", "f"]


def test_bool_field(spark):
    rows = [("a", "true"), ("b", "On"), ("c", "0"), ("d", "maybe"), ("e", "2")]
    assert failing_keys(spark, "bool", rows, T.StringType()) == ["d", "e"]
    assert failing_keys(spark, "bool", [("a", 0), ("b", 1), ("c", 2)], T.LongType()) == ["c"]


def test_required_column_absent_fails_every_row_and_empty_table_gives_none(spark):
    df = spark.createDataFrame([("a",), ("b",)], "key string")
    failures = validation.contract_failures(df, one_field("int")).collect()
    assert sorted((r.row_key, r.field) for r in failures) == [("a", "value"), ("b", "value")]
    assert validation.contract_failures(df.limit(0), one_field("int")).count() == 0


def test_non_nullable_field(spark):
    contract = Contract("minimal", (Field("column1", "int", nullable=False), Field("column2", "str", nullable=False),
                                    Field("column3", "float", nullable=False)))
    good = spark.createDataFrame([(1, "a", 1.1), (2, "b", 2.2)], "column1 bigint, column2 string, column3 double")
    assert validation.contract_failures(good, contract).count() == 0
    bad = spark.createDataFrame([(1, None, 1.1)], "column1 bigint, column2 string, column3 double")
    assert [r.field for r in validation.contract_failures(bad, contract).collect()] == ["column2"]


def test_validate_rows_reports_table_and_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, "x", "bad", 2.0)], "id bigint, name string, latitude string, longitude double")
    got = validation.validate_rows(df, "distribution_centers").collect()
    assert [(r.table_name, r.row_key, r.field) for r in got] == [("distribution_centers", "1", "latitude")]
    with pytest.raises(ValueError):
        validation.validate_rows(df, "no_such_table")


def test_shop_tables_as_stored_validate(spark, sf001):
    from shoplake.plans.queries import validate_nested, validate_rows

    assert validate_rows(spark, sf001).count() == 0
    assert validate_nested(spark, sf001).count() == 0


DETAILS_WITHOUT_CI = T.StructType([
    T.StructField("python", T.StringType()), T.StructField("cpu", T.StringType()),
])


def test_nested_null_or_absent_struct_is_valid(spark):
    df = spark.createDataFrame([("u1", None)], T.StructType([
        T.StructField("url", T.StringType()), T.StructField("details", FILE_DOWNLOADS.spark_schema()["details"].dataType)
    ]))
    assert validation.validate_nested(df).count() == 0
    assert validation.validate_nested(df.select("url")).count() == 0


def test_nested_struct_lacking_a_field_fails_where_present(spark):
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("details", DETAILS_WITHOUT_CI)])
    df = spark.createDataFrame([("u1", ("3.12", "x86")), ("u2", None)], schema)
    paths = {(r.row_key, r.path) for r in validation.validate_nested(df).collect()}
    assert ("u1", "details.ci") in paths
    assert all(key == "u1" for key, _ in paths)


def test_nested_leaf_with_wrong_type(spark):
    file_type = T.StructType([T.StructField(n, T.StringType()) for n in ("filename", "project", "version")]
                             + [T.StructField("type", T.LongType())])
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("file", file_type)])
    df = spark.createDataFrame([("u1", ("f", "p", "1", 3)), ("u2", ("f", "p", "1", None))], schema)
    assert [(r.row_key, r.path) for r in validation.validate_nested(df).collect()] == [("u1", "file.type")]


def ten_rows_one_bad(spark):
    rows = [(i, f"n{i}", 1.0, 2.0) for i in range(9)] + [(9, "n9", None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, latitude double, longitude double")
    return df.withColumn("latitude", df.latitude.cast("string")).fillna({"latitude": "north"})


def test_gate_warn_proceeds_and_fail_raises(spark):
    from shoplake.schemas import DISTRIBUTION_CENTERS

    df = ten_rows_one_bad(spark)
    result = validation.validation_gate({"dc": (df, DISTRIBUTION_CENTERS)}, mode="warn", sample_size=3)
    assert result.counts == {"dc": 1} and result.rows == {"dc": 10} and result.proceeded
    assert len(result.sample) == 1
    with pytest.raises(validation.ValidationFailed) as err:
        validation.validation_gate({"dc": (df, DISTRIBUTION_CENTERS)}, mode="fail", sample_size=3)
    assert err.value.counts == {"dc": 1}


def test_clean_values(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, math.nan, dt.datetime(2024, 1, 7, 23, 0, 0, 999999, tzinfo=dt.timezone.utc), "2024-01-07T10:00:00Z"),
         (2, 1.5, None, "garbage")],
        "id bigint, latitude double, created_at timestamp, updated string",
    )
    got = validation.clean_values(df, ["created_at", "updated"]).collect()
    assert got[0].latitude is None and got[1].latitude == 1.5
    assert got[0].created_at == "2024-01-07 23:00:00" and got[1].created_at is None
    assert got[0].updated == "2024-01-07 10:00:00" and got[1].updated is None


def test_inferred_csv_copy_fails_text_fields_unless_forced(spark):
    from shoplake.session import scratch_path
    from shoplake.sinks.files import write_csv
    from shoplake.sources.text_files import read_csv_inferred

    # Made-up users whose postal codes look like numbers once a CSV reader infers types.
    rows = [(1, "Ann", "0123", "F"), (2, "Bo", "4567", "M"), (3, "Cy", None, None)]
    users = spark.createDataFrame(rows, "id bigint, first_name string, postal_code string, gender string")
    path = f"{scratch_path(spark, 'test-inferred')}/users.csv"
    write_csv(users, path)
    contract = Contract("users", (Field("id", "int"), Field("first_name", "str"), Field("postal_code", "str"),
                                  Field("gender", "str")))
    guessed = read_csv_inferred(spark, path, overrides={})
    assert dict(guessed.dtypes)["postal_code"] in ("int", "bigint")
    assert sorted(r.row_key for r in validation.contract_failures(guessed, contract).collect()) == ["1", "2"]
    forced = read_csv_inferred(spark, path)
    assert validation.contract_failures(forced, contract).count() == 0
    assert sorted(r.postal_code for r in forced.collect() if r.postal_code) == ["0123", "4567"]
