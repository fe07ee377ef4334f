"""Ordered patterns in web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_funnel(web_events: DataFrame) -> DataFrame:
    """Sessions per traffic source that view a product, then fill the cart, then purchase.

    A session is all events with the same session_id and traffic_source. A step counts after the earlier one by
    sequence number, with other events allowed between. Returns ``traffic_source, sessions, viewed, carted,
    purchased, conversion``.

    The first product event and the last cart and purchase events settle the first two steps. For the third,
    cart events are matched with the span from the first product to the last purchase of their session, so no
    session's events are gathered or sorted, however many there are.
    """
    source = F.coalesce(F.concat(F.lit("="), "traffic_source"), F.lit("")).alias("source")
    events = web_events.where("session_id is not null").select("session_id", source, "sequence_number", "event_type")
    place = lambda kind: F.when(F.col("event_type") == kind, F.col("sequence_number"))
    sessions = events.groupBy("session_id", "source").agg(
        F.min(place("product")).alias("product"), F.max(place("cart")).alias("cart"), F.max(place("purchase")).alias("purchase")
    )
    carts = events.where("event_type = 'cart'").select("session_id", "source", F.col("sequence_number").alias("between"))
    bought = carts.join(sessions.where("purchase > product"), ["session_id", "source"]).where("between > product and between < purchase")
    # One row per session from either side, added up per source.
    steps = sessions.select("source", F.lit(1).alias("session"), F.col("product").isNotNull().alias("viewed"), (F.col("cart") > F.col("product")).alias("carted"), F.lit(False).alias("purchased"))
    buyers = bought.select("session_id", "source").distinct().select("source", F.lit(0).alias("session"), F.lit(False).alias("viewed"), F.lit(False).alias("carted"), F.lit(True).alias("purchased"))
    counts = steps.unionByName(buyers).groupBy("source").agg(
        F.sum("session").alias("sessions"), *[F.count_if(step).alias(step) for step in ("viewed", "carted", "purchased")]
    )
    return counts.select(
        F.when(F.col("source") != "", F.substring("source", 2, 2**31 - 1)).alias("traffic_source"),
        "sessions", "viewed", "carted", "purchased", (F.col("purchased") / F.col("sessions")).alias("conversion"),
    )


# Check SQL (DuckDB dialect), over the raw tables.
SESSION_FUNNEL_SQL = """
WITH events AS (SELECT session_id, coalesce('=' || traffic_source, '') AS source, event_type, sequence_number AS n FROM web_events WHERE session_id IS NOT NULL),
sessions AS (SELECT DISTINCT session_id, source FROM events),
products AS (SELECT session_id, source, min(n) AS n FROM events WHERE event_type = 'product' AND n IS NOT NULL GROUP BY ALL),
carts AS (
  SELECT e.session_id, e.source, min(e.n) AS n FROM events e JOIN products p USING (session_id, source)
  WHERE e.event_type = 'cart' AND e.n > p.n GROUP BY ALL
),
purchases AS (
  SELECT DISTINCT e.session_id, e.source FROM events e JOIN carts c USING (session_id, source)
  WHERE e.event_type = 'purchase' AND e.n > c.n
)
SELECT CASE WHEN source <> '' THEN substring(source, 2) END AS traffic_source, count(*) AS sessions,
  count(p.n) AS viewed, count(c.n) AS carted, count(b.session_id) AS purchased, count(b.session_id) / count(*) AS conversion
FROM sessions LEFT JOIN products p USING (session_id, source) LEFT JOIN carts c USING (session_id, source)
LEFT JOIN purchases b USING (session_id, source)
GROUP BY source
"""
