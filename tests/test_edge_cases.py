"""Join, calendar and headline-figure semantics on the hand-worked shop fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from shop_fixture import shop
from shoplake.operators import analytics, quality, reports


@pytest.fixture(scope="module")
def m(spark):
    return shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_calendar_has_gaps_and_sunday_is_zero(m):
    got = sorted((r.date_key, r.day_of_week) for r in m["dim_date"].collect())
    assert got == [("20240107", 0), ("20240108", 1), ("20240303", 0), ("20240304", 1)]


def test_fact_takes_order_values_and_empty_keys(m):
    fact = {r.order_item_id: r for r in m["fact_order_items"].collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6]
    assert fact[4].shipped_date_key == ""
    assert fact[6].order_date_key == ""
    assert fact[5].status == "Shipped"
    assert fact[1].order_date_key == "20240107" and fact[1].shipped_date_key == "20240108"


def test_revenue_over_time(m):
    got = rows(reports.revenue_over_time(m["fact_order_items"], m["dim_date"]))
    assert [r[1] for r in got] == [30.0, 40.0, 40.0, 15.0]
    assert [r[0] for r in got] == [dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]


def test_sales_by_category(m):
    assert rows(reports.sales_by_category(m["fact_order_items"], m["dim_products"])) == [
        ("Bottoms", 80.0), ("Accessories", 65.0)
    ]


def test_sales_by_country_keeps_null_group(m):
    assert rows(reports.sales_by_country(m["fact_order_items"], m["dim_users"])) == [
        ("US", 70.0), ("Brasil", 40.0), (None, 15.0)
    ]


def test_top_customers_from_fact_alone_with_ties_by_id(m):
    assert rows(reports.top_customers(m["fact_order_items"])) == [
        (2, 40.0), (3, 40.0), (1, 30.0), (9, 20.0), (4, 15.0)
    ]


def test_top_k_parameter(m):
    assert rows(reports.top_customers(m["fact_order_items"], k=2)) == [(2, 40.0), (3, 40.0)]


def test_top_selling_products_adds_order_item_count_per_line(m):
    assert rows(reports.top_selling_products(m["fact_order_items"], m["dim_products"])) == [("Cap", 6), ("Jeans", 2)]


def test_customer_demographics_counts_buyers_only(m):
    got = dict(rows(reports.customer_demographics(m["fact_order_items"], m["dim_users"])))
    assert got == {"M": 1, "F": 2, None: 1}
    approx = dict(rows(reports.approx_customer_demographics(m["fact_order_items"], m["dim_users"])))
    assert approx == got


def test_order_status_distribution_counts_lines(m):
    got = dict(rows(reports.order_status_distribution(m["fact_order_items"])))
    assert got == {"Complete": 2, "Shipped": 2, "Cancelled": 1, "Processing": 1}


def test_average_time_to_ship_counts_date_boundaries(m):
    got = rows(reports.average_time_to_ship(m["fact_order_items"], m["dim_date"]))
    assert len(got) == 1 and got[0][0] == pytest.approx(2 / 3)


def test_average_time_to_ship_is_null_without_lines(m):
    empty = m["fact_order_items"].limit(0)
    assert rows(reports.average_time_to_ship(empty, m["dim_date"])) == [(None,)]


def test_sales_by_state_with_and_without_country(m):
    assert rows(reports.sales_by_state(m["fact_order_items"], m["dim_users"])) == [
        ("NY", 40.0), ("SP", 40.0), ("CA", 30.0), (None, 15.0)
    ]
    assert rows(reports.sales_by_state(m["fact_order_items"], m["dim_users"], "US")) == [("NY", 40.0), ("CA", 30.0)]


def test_customers_by_country_uses_line_user_and_status(m):
    got = {r[0]: r[1:] for r in rows(reports.customers_by_country(m["stg_order_items"], m["stg_users"]))}
    assert got == {"US": (2, 2, 2), None: (1, 0, 0)}


def series(m):
    return reports.revenue_over_time(m["fact_order_items"], m["dim_date"])


def test_kpis(m):
    got = rows(analytics.kpi_summary(analytics.revenue_in_range(series(m))))
    assert got == [(125.0, 4, 31.25, -50.0)]


def test_kpis_on_empty_range(m):
    selected = analytics.revenue_in_range(series(m), "2025-01-01", "2025-12-31")
    assert rows(analytics.kpi_summary(selected)) == [(0.0, 0, 0.0, None)]
    assert rows(analytics.monthly_revenue(selected)) == []


def test_start_after_end_gives_no_rows(m):
    assert rows(analytics.revenue_in_range(series(m), "2024-03-04", "2024-01-07")) == []


def test_growth_with_one_day_and_zero_first_day(spark, m):
    one = analytics.revenue_in_range(series(m), "2024-01-08", "2024-01-08")
    assert rows(analytics.revenue_growth(one)) == [(0.0,)]
    zero = spark.createDataFrame([(dt.date(2024, 1, 1), 0.0), (dt.date(2024, 1, 2), 5.0)], "date date, total_revenue double")
    assert rows(analytics.revenue_growth(zero)) == [(None,)]


def test_monthly_revenue_fills_missing_months(m):
    got = rows(analytics.monthly_revenue(analytics.revenue_in_range(series(m))))
    assert got == [(dt.date(2024, 1, 31), 70.0), (dt.date(2024, 2, 29), 0.0), (dt.date(2024, 3, 31), 55.0)]


def test_weekday_revenue_averages_present_days_monday_first(m):
    assert rows(analytics.weekday_revenue(analytics.revenue_in_range(series(m)))) == [("Monday", 27.5), ("Sunday", 35.0)]


def test_share_of_total_sums_to_one(m):
    shares = rows(analytics.share_of_total(reports.sales_by_category(m["fact_order_items"], m["dim_products"]), "total_sales"))
    assert sum(r[2] for r in shares) == pytest.approx(1.0)
    assert shares[0][2] == pytest.approx(80 / 145)


def test_share_is_null_when_total_is_zero(spark):
    zero = spark.createDataFrame([("a", 0.0), ("b", None)], "category string, total_sales double")
    assert [r.share for r in analytics.share_of_total(zero, "total_sales").collect()] == [None, None]


@pytest.mark.parametrize("value,band,over", [
    (0.0, "0-3", False), (2.99, "0-3", False), (3.0, "3-7", False), (7.0, "7-10", True),
    (10.0, "7-10", True), (10.5, None, True), (-1.0, None, False), (None, None, None),
])
def test_ship_time_band(spark, value, band, over):
    df = spark.createDataFrame([(value,)], "avg_ship_time double")
    assert rows(analytics.ship_time_band(df)) == [(value, band, over)]


def test_relationship_both_directions(m):
    orders_to_users = rows(quality.check_relationship(m))
    users_to_orders = rows(quality.check_relationship(m, "dim_users", "user_id", "dim_orders", "user_id"))
    assert orders_to_users == [(9, 1)]
    assert users_to_orders == [(5, 1)]


def test_invariants(m):
    fact = m["fact_order_items"]
    total = sum(r[1] for r in rows(series(m)))
    kpi = rows(analytics.kpi_summary(analytics.revenue_in_range(series(m))))[0][0]
    monthly = sum(r[1] for r in rows(analytics.monthly_revenue(analytics.revenue_in_range(series(m)))))
    assert total == kpi == monthly
    assert sum(r[1] for r in rows(reports.order_status_distribution(fact))) == fact.count()


def test_approx_demographics_within_five_percent_and_exact_when_small(spark, sf001):
    from shoplake.plans import queries as q

    exact = dict(rows(q.customer_demographics(spark, sf001)))
    approx = dict(rows(q.approx_customer_demographics(spark, sf001)))
    assert approx.keys() == exact.keys()
    for gender, n in exact.items():
        if n < 20:
            assert approx[gender] == n
        else:
            assert abs(approx[gender] - n) <= 0.05 * n


def test_monthly_revenue_crosses_years_and_ignores_null_totals(spark):
    days = [(dt.date(2023, 11, 30), 10.0), (dt.date(2023, 11, 1), None), (dt.date(2024, 2, 1), 5.0)]
    series = spark.createDataFrame(days, "date date, total_revenue double")
    got = rows(analytics.monthly_revenue(analytics.revenue_in_range(series)))
    assert got == [(dt.date(2023, 11, 30), 10.0), (dt.date(2023, 12, 31), 0.0), (dt.date(2024, 1, 31), 0.0),
                   (dt.date(2024, 2, 29), 5.0)]


def test_weekday_revenue_orders_all_seven_days(spark):
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i), float(i)) for i in range(14)]
    series = spark.createDataFrame(days, "date date, total_revenue double")
    got = rows(analytics.weekday_revenue(series))
    assert [r[0] for r in got] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert got[0][1] == pytest.approx(3.5)


def test_rollup_reports_equal_direct_reports(spark, m, sf001):
    from shoplake.operators import rollup
    from shoplake.plans.queries import star_schema

    s = star_schema(spark, sf001)
    cases = [
        (m["fact_order_items"], m["dim_users"], m["dim_products"], m["dim_date"]),
        (s.fact_order_items, s.dim_users, s.dim_products, s.dim_date),
    ]
    for fact, users, products, calendar in cases:
        r = rollup.fact_rollup(fact).cache()
        pairs = [
            (rollup.revenue_over_time_from_rollup(r, calendar), reports.revenue_over_time(fact, calendar)),
            (rollup.sales_by_category_from_rollup(r, products), reports.sales_by_category(fact, products)),
            (rollup.top_selling_products_from_rollup(r, products), reports.top_selling_products(fact, products)),
            (rollup.sales_by_country_from_rollup(r, users), reports.sales_by_country(fact, users)),
            (rollup.sales_by_state_from_rollup(r, users), reports.sales_by_state(fact, users)),
            (rollup.top_customers_from_rollup(r), reports.top_customers(fact)),
            (rollup.customer_demographics_from_rollup(r, users), reports.customer_demographics(fact, users)),
            (rollup.order_status_distribution_from_rollup(r), reports.order_status_distribution(fact)),
            (rollup.average_time_to_ship_from_rollup(r, calendar), reports.average_time_to_ship(fact, calendar)),
        ]
        for got, want in pairs:
            got_rows, want_rows = rows(got), rows(want)
            assert len(got_rows) == len(want_rows)
            for g, w in zip(got_rows, want_rows):
                assert g[:-1] == w[:-1]
                assert g[-1] == w[-1] or g[-1] == pytest.approx(w[-1], rel=1e-9)
        r.unpersist()
