"""The 37 declared checks, and that each kind of check finds injected faults."""

from __future__ import annotations

from shoplake.operators import quality
from shoplake.plans.queries import star_schema


def models_of(spark, root):
    s = star_schema(spark, root)
    return {
        "dim_users": s.dim_users, "dim_products": s.dim_products, "dim_orders": s.dim_orders,
        "dim_date": s.dim_date, "fact_order_items": s.fact_order_items,
    }


def test_report_has_37_checks_with_consistent_status(spark, sf001):
    rows = quality.quality_report(models_of(spark, sf001)).collect()
    assert len(rows) == 37
    assert {(r.check) for r in rows} == {"unique", "not_null", "relationships"}
    assert len({(r.model, r.column_name, r.check) for r in rows}) == 37
    for r in rows:
        assert r.status == ("pass" if r.failures == 0 else "fail")
    keys = {(r.model, r.column_name, r.check): r.failures for r in rows}
    assert keys[("fact_order_items", "order_date_key", "not_null")] == 0
    assert keys[("dim_users", "first_name", "not_null")] is not None


def test_report_agrees_with_the_detailed_checks(spark, sf001):
    models = models_of(spark, sf001)
    report = {(r.model, r.column_name, r.check): r.failures for r in quality.quality_report(models).collect()}
    for r in quality.check_not_null(models).collect():
        assert report[(r.model, r.column_name, "not_null")] == r.null_rows
    dupes = {}
    for r in quality.check_unique(models).collect():
        dupes[(r.model, r.column_name)] = dupes.get((r.model, r.column_name), 0) + 1
        assert r.occurrences >= 2 and r.value is not None
    for model, column in quality.UNIQUE_CHECKS:
        assert report[(model, column, "unique")] == dupes.get((model, column), 0)


def test_checks_find_injected_faults(spark):
    users = spark.createDataFrame(
        [(1, "a", "b", "e"), (1, "a", "b", "e"), (2, None, "b", None), (3, "c", "d", "f"), (None, "x", "y", "z")],
        "user_id bigint, first_name string, last_name string, email string",
    )
    orders = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "order_id bigint, user_id bigint")
    dupes = quality.duplicate_values(users, "user_id").collect()
    assert [(r.value, r.occurrences) for r in dupes] == [(1, 2)]
    nulls = {r.column_name: r.null_rows for r in quality.null_counts(users, "dim_users", ["first_name", "email"]).collect()}
    assert nulls == {"first_name": 1, "email": 1}
    orphans = quality.missing_parents(users, "user_id", orders, "user_id").collect()
    assert sorted((r.value, r.child_rows) for r in orphans) == [(2, 1), (3, 1)]


def test_missing_column_reports_error(spark, sf001):
    models = models_of(spark, sf001)
    models["dim_users"] = models["dim_users"].drop("email")
    rows = {(r.model, r.column_name, r.check): r for r in quality.quality_report(models).collect()}
    bad = rows[("dim_users", "email", "not_null")]
    assert bad.status == "error" and bad.failures is None


def test_not_empty(spark, sf001):
    from shoplake.plans.queries import check_not_empty

    got = {r.table_name: r.has_rows for r in check_not_empty(spark, sf001).collect()}
    assert len(got) == 8 and all(got.values())
    empty = spark.createDataFrame([], "x int")
    assert quality.check_not_empty({"e": empty}).first().has_rows is False
