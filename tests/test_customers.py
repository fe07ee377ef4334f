"""Attribution and segments of buyers on rows made up to be hard: ties, missing values and a very busy buyer."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from shoplake.operators import attribution, segments, sessions
from shoplake.plans.queries import customer_segments
from shoplake.sources.tables import read_parquet_source

LINE = "id bigint, user_id bigint, created_at timestamp, sale_price double"
EVENT = "id bigint, user_id bigint, created_at timestamp, traffic_source string"
START = dt.datetime(2024, 2, 27, 23, tzinfo=dt.timezone.utc)


def test_last_touch_equals_a_search_per_line(spark):
    pick = random.Random(5)
    moment = lambda: pick.choice([None, *[START + dt.timedelta(hours=pick.randrange(200))] * 30])
    buyer = lambda: 7 if pick.random() < 0.4 else pick.choice([None, *range(30)])
    lines = [(i, buyer(), moment(), pick.choice([None, 19.99, 5.5])) for i in range(1500)]
    events = [(pick.choice([None, *range(50)]), buyer(), moment(), pick.choice([None, "Email", "Search", ""])) for _ in range(700)]
    events += events[:100]

    low, want = -1, defaultdict(lambda: [0, None])
    for _, user, at, price in lines:
        seen = [(e[2], low if e[0] is None else e[0], e[3] is not None, e[3] or "") for e in events if None not in (user, at, e[2]) and e[1] == user and e[2] <= at]
        best = max(seen, default=None)
        total = want[(best is not None, best[3] if best and best[2] else None)]
        total[0] += 1
        if price is not None:
            total[1] = (total[1] or 0.0) + float(np.float32(price))
    got = attribution.last_touch_revenue(spark.createDataFrame(lines, LINE), spark.createDataFrame(events, EVENT)).collect()
    assert {(r.touched, r.traffic_source): (r.line_count, pytest.approx(r.revenue)) for r in got} == {k: tuple(v) for k, v in want.items()}
    assert len(got) == len(want)


def test_funnel_steps_follow_each_other(spark):
    steps = {
        "in order": ["product", "cart", "purchase"], "cart first": ["cart", "product", "purchase"], "no cart": ["product", "purchase"],
        "cart after purchase": ["product", "purchase", "cart"], "second try": ["purchase", "cart", "product", "home", "cart", "purchase"],
        "unordered": [None, None, "product"],
    }
    rows = [(name, "Email", i, kind) for name, kinds in steps.items() for i, kind in enumerate(kinds)]
    rows += [("in order", None, 1, "product"), (None, "Email", 1, "product"), ("no number", "Email", None, "product"), *rows[:3]]
    got = sessions.session_funnel(spark.createDataFrame(rows, "session_id string, traffic_source string, sequence_number bigint, event_type string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("Email", 7, 6, 3, 2, 2 / 7), (None, 1, 1, 0, 0, 0.0)], key=repr)


def check_segments(rows, k):
    """At most one buyer in a hundred lies nearer to another segment's mean; all segments are used."""
    figures = np.array([[r.recency_days, r.order_count, r.revenue] for r in rows], float)
    spread = figures.std(0)
    points = (figures - figures.mean(0)) / np.where(spread, spread, 1)
    own = np.array([r.segment for r in rows])
    used = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(own)) == list(range(used))
    means = np.array([points[own == s].mean(0) for s in range(used)])
    distance = ((points[:, None] - means) ** 2).sum(2)
    assert (distance[np.arange(len(own)), own] > distance.min(1) + 1e-9).mean() <= 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_of_all_buyers(spark, data_dir, folder):
    rows = customer_segments(spark, f"{data_dir}/{folder}").collect()
    check_segments(rows, 5)
    buyers = defaultdict(lambda: [None, set(), 0.0])
    for line in read_parquet_source(spark, f"{data_dir}/{folder}", "order_items").collect():
        if line.user_id is not None:
            one = buyers[line.user_id]
            one[0] = max(filter(None, (one[0], line.created_at)), default=None)
            one[1] |= {line.order_id} - {None}
            one[2] += float(np.nan_to_num(np.float32(line.sale_price or 0)))
    last = {u: b[0].astimezone(dt.timezone.utc).date() for u, b in buyers.items() if b[0]}
    want = {u: ((max(last.values()) - day).days, len(buyers[u][1]), pytest.approx(buyers[u][2])) for u, day in last.items()}
    assert {r.user_id: (r.recency_days, r.order_count, r.revenue) for r in rows} == want and len(rows) == len(want)


def test_segments_of_few_and_equal_buyers(spark):
    schema = "user_id bigint, order_id bigint, created_at timestamp, sale_price double"
    assert segments.customer_segments(spark.createDataFrame([], schema)).count() == 0
    same = [(i, i, START, 5.0) for i in range(9)]
    check_segments(segments.customer_segments(spark.createDataFrame(same, schema)).collect(), 5)
    three = [(i, i, START, float(i % 3)) for i in range(9)]
    check_segments(segments.customer_segments(spark.createDataFrame(three, schema)).collect(), 5)
