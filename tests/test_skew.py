"""Reports stay exact when one buyer and one product each hold a third of all order lines.

The rows are made up for the test: 3,000 lines over 1,000 orders, with buyer 7 on a third of the
orders and product 3 on a third of the lines. Expected values are computed with pandas over the
same rows, joining and grouping by brute force.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from shop_fixture import raw
from shoplake.operators import reports, staging, star
from shoplake.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, USERS

N_ORDERS, LINES_PER_ORDER = 1000, 3


def build_rows():
    users = [{"id": u, "gender": "MF"[u % 2], "country": f"C{u % 5}", "state": f"S{u % 7}"} for u in range(1, 60)]
    products = [{"id": p, "name": f"N{p % 9}", "category": f"K{p % 4}"} for p in range(1, 40)]
    orders, items = [], []
    for o in range(1, N_ORDERS + 1):
        buyer = 7 if o % 3 == 0 else 1 + o % 59
        created = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=7 * o)
        orders.append({"order_id": o, "user_id": buyer, "status": "Complete", "created_at": created,
                       "shipped_at": created + dt.timedelta(hours=30), "num_of_item": LINES_PER_ORDER})
        for k in range(LINES_PER_ORDER):
            line = o * LINES_PER_ORDER + k
            items.append({"id": line, "order_id": o, "user_id": buyer, "product_id": 3 if k == 0 else 1 + line % 39,
                          "status": "Complete", "sale_price": float(1 + line % 17)})
    return users, products, orders, items


@pytest.fixture(scope="module")
def skewed(spark):
    users, products, orders, items = build_rows()
    s_items = staging.stg_order_items(raw(spark, ORDER_ITEMS, items).repartition(6))
    s_orders = staging.stg_orders(raw(spark, ORDERS, orders))
    s_products = staging.stg_products(raw(spark, PRODUCTS, products))
    s_users = staging.stg_users(raw(spark, USERS, users))
    fact = star.fact_order_items(s_items, star.dim_products(s_products), star.dim_orders(s_orders))
    frames = {n: pd.DataFrame(rows) for n, rows in
              (("users", users), ("products", products), ("orders", orders), ("items", items))}
    return fact, star.dim_users(s_users), star.dim_products(s_products), frames


def test_hot_keys_hold_a_third(skewed):
    _, _, _, f = skewed
    assert (f["items"].user_id == 7).mean() >= 1 / 3
    assert (f["items"].product_id == 3).mean() >= 1 / 3


def brute_fact(f):
    lines = f["items"][["id", "order_id", "product_id", "sale_price"]]
    orders = f["orders"][["order_id", "user_id", "num_of_item"]]
    return lines.merge(orders, on="order_id").merge(f["products"].rename(columns={"id": "product_id"}), on="product_id")


def test_sales_by_country_matches_brute_force(skewed):
    fact, users, _, f = skewed
    joined = brute_fact(f).merge(f["users"].rename(columns={"id": "user_id"}), on="user_id")
    want = joined.groupby("country").sale_price.sum().sort_values(ascending=False).head(10)
    got = {r.country: r.total_sales for r in reports.sales_by_country(fact, users).collect()}
    assert got == pytest.approx(want.to_dict())


def test_top_customers_and_category_match_brute_force(skewed):
    fact, _, products, f = skewed
    b = brute_fact(f)
    top = {r.user_id: r.total_revenue for r in reports.top_customers(fact).collect()}
    assert top[7] == pytest.approx(b[b.user_id == 7].sale_price.sum())
    categories = {r.category: r.total_sales for r in reports.sales_by_category(fact, products).collect()}
    assert categories == pytest.approx(b.groupby("category").sale_price.sum().to_dict())
    names = {r.product_name: r.total_items_sold for r in reports.top_selling_products(fact, products).collect()}
    assert names == b.groupby("name").num_of_item.sum().sort_values(ascending=False).head(10).to_dict()


def test_hot_keys_are_aggregated_before_the_shuffle(skewed):
    fact, users, _, _ = skewed
    plan = reports.sales_by_country(fact, users)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
