"""The sales reports the dashboard reads, over the star schema.

Conventions shared by all reports:

- Revenue is the sum of the fact's ``sale_price`` (32-bit floats) as a double; NULL when every
  value in a group is NULL.
- A NULL grouping value forms its own group, and text groups compare exactly.
- Reports never filter on order status, so cancelled and returned orders count.
- Each report joins the dimension it needs with an inner join, so each fact row counts once per
  matching dimension row.
- Top-k reports rank by the measure (NULL last) and break ties by the group key ascending with
  NULL last, so their output is deterministic.

Scale: a report that joins a dimension first aggregates the fact by the join key. The partial
aggregation runs before the shuffle, so a hot key (a heavy buyer or a best-selling product)
collapses to one row per task, and the join sees one row per key instead of one per line. Summing
per-key sums over the joined dimension rows gives the same totals as joining every line. The
calendar joins broadcast ``dim_date``, whose size is bounded by the number of distinct days
(at most 366 rows per year of history), and drop the ``''`` keys of missing dates first, so
unshipped lines never pile into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.star import STAR_SCHEMA_SQL

# HyperLogLog sketch size (2^14 buckets, about 0.8% relative standard error).
HLL_LG_CONFIG_K = 14


def revenue(c: "Column | str" = "sale_price") -> Column:
    """Sum of 32-bit float prices as a double."""
    return F.sum(F.col(c).cast("double") if isinstance(c, str) else c.cast("double"))


def calendar(dim_date: DataFrame) -> DataFrame:
    """``dim_date`` marked for broadcast: one row per calendar day, a size bounded by the history's span."""
    return F.broadcast(dim_date.select("date_key", "date"))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``key`` ascending, NULL last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    """All rows sorted by ``measure`` descending (NULL last), ties by ``key`` ascending, NULL last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())


def _sales_per(fact: DataFrame, key: str) -> DataFrame:
    """Fact revenue pre-aggregated per join key; NULL keys are dropped (they join nothing)."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(revenue().alias("_sales"))


def revenue_over_time(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per order date, ascending: ``date, total_revenue``.

    Lines whose order has no creation time (key ``''``) match no calendar row and drop out.
    """
    lines = fact.where(F.col("order_date_key") != "").select("order_date_key", "sale_price")
    joined = lines.join(calendar(dim_date), lines.order_date_key == F.col("date_key"))
    return joined.groupBy("date").agg(revenue().alias("total_revenue")).orderBy("date")


def sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per product category, largest first, no limit: ``category, total_sales``."""
    per_product = _sales_per(fact, "product_id")
    joined = per_product.join(dim_products.select("product_id", "category"), "product_id")
    totals = joined.groupBy("category").agg(F.sum("_sales").alias("total_sales"))
    return ranked(totals, "total_sales", "category")


def sales_by_country(fact: DataFrame, dim_users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyer countries with the highest revenue: ``country, total_sales``."""
    per_user = _sales_per(fact, "user_id")
    joined = per_user.join(dim_users.select("user_id", "country"), "user_id")
    totals = joined.groupBy("country").agg(F.sum("_sales").alias("total_sales"))
    return top_k(totals, "total_sales", "country", k)


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the highest revenue, from the fact alone: ``user_id, total_revenue``.

    The buyer is the order's user; buyers unknown to the users table count, and NULL is a group.
    """
    totals = fact.groupBy("user_id").agg(revenue().alias("total_revenue"))
    return top_k(totals, "total_revenue", "user_id", k)


def top_selling_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most items sold: ``product_name, total_items_sold``.

    ``total_items_sold`` adds the whole order's item count once per joined line, and products that
    share a name merge, as the dashboard has always shown it.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("num_of_item").alias("_items"))
    )
    joined = per_product.join(dim_products.select("product_id", F.col("name").alias("product_name")), "product_id")
    totals = joined.groupBy("product_name").agg(F.sum("_items").cast("bigint").alias("total_items_sold"))
    return top_k(totals, "total_items_sold", "product_name", k)


def _buyers(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct buyers of the fact joined with their user rows: ``user_id, gender``."""
    buyer_ids = fact.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return buyer_ids.join(dim_users.select("user_id", "gender"), "user_id")


def customer_demographics(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct buyers per gender: ``gender, user_count``; users without a fact row do not count."""
    counts = _buyers(fact, dim_users).groupBy("gender").agg(F.countDistinct("user_id").alias("user_count"))
    return ranked(counts, "user_count", "gender")


def approx_customer_demographics(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Estimated distinct buyers per gender: ``gender, user_count``.

    Each group is counted with a HyperLogLog sketch (2^14 buckets, about 0.8% relative standard
    error); tasks merge partial sketches, so no (gender, user) pair is shuffled for the count. A
    sketch holds exact coupons while a group is small, and its estimate can then only fall short
    by a hash collision.
    """
    per_buyer = _buyers(fact, dim_users)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)).cast("bigint")
    return ranked(per_buyer.groupBy("gender").agg(estimate.alias("user_count")), "user_count", "gender")


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per order status: ``status, order_count`` (lines, not orders)."""
    counts = fact.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    return ranked(counts, "order_count", "status")


def average_time_to_ship(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean calendar days from order date to ship date over lines: one row, ``avg_ship_time``.

    Both dates must be calendar days (days on which an order was created), so a line shipped on a
    day without new orders drops out. 23:00 to 01:00 the next day counts as one day. NULL when no
    line joins.
    """
    lines = fact.where((F.col("order_date_key") != "") & (F.col("shipped_date_key") != "")).select(
        "order_date_key", "shipped_date_key"
    )
    ordered = calendar(dim_date).select(F.col("date_key").alias("_ok"), F.col("date").alias("_od"))
    shipped = calendar(dim_date).select(F.col("date_key").alias("_sk"), F.col("date").alias("_sd"))
    joined = lines.join(ordered, lines.order_date_key == ordered._ok).join(
        shipped, lines.shipped_date_key == shipped._sk
    )
    return joined.agg(F.avg(F.datediff("_sd", "_od")).cast("double").alias("avg_ship_time"))


def sales_by_state(fact: DataFrame, dim_users: DataFrame, country: "str | None" = None) -> DataFrame:
    """Revenue per buyer state, optionally within one country, largest first: ``state, total_sales``."""
    per_user = _sales_per(fact, "user_id")
    users = dim_users.select("user_id", "state", "country")
    if country is not None:
        users = users.where(F.col("country") == F.lit(country))
    joined = per_user.join(users, "user_id")
    totals = joined.groupBy("state").agg(F.sum("_sales").alias("total_sales"))
    return ranked(totals, "total_sales", "state")


def customers_by_country(stg_order_items: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Buyers and line counts by gender per country, leaving out cancelled and returned lines.

    Uses each line's own user and status (not the order's). ``female`` and ``male`` count joined
    lines whose user's gender is exactly ``F`` or ``M``; a NULL status is left out too. Lines are
    first counted per user, so a heavy buyer is one row before the join.
    """
    kept = stg_order_items.where(~F.col("status").isin("Cancelled", "Returned"))
    per_user = kept.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = per_user.join(stg_users.select("user_id", "country", "gender"), "user_id")
    counts = joined.groupBy("country").agg(
        F.countDistinct("user_id").alias("customers_count"),
        F.sum(F.when(F.col("gender") == "F", F.col("_lines")).otherwise(F.lit(0))).cast("bigint").alias("female"),
        F.sum(F.when(F.col("gender") == "M", F.col("_lines")).otherwise(F.lit(0))).cast("bigint").alias("male"),
    )
    return ranked(counts, "customers_count", "country")


# Check SQL (DuckDB dialect) of each report over the raw tables, with ties broken as above.
# DAILY_REVENUE_SQL extends the star-schema prefix with the daily series as CTE ``r``.
DAILY_REVENUE_SQL = STAR_SCHEMA_SQL.rstrip() + """,
r AS (
  SELECT d.date, SUM(CAST(f.sale_price AS DOUBLE)) AS total_revenue
  FROM fact_order_items f JOIN dim_date d ON f.order_date_key = d.date_key
  GROUP BY d.date)
"""

REVENUE_OVER_TIME_SQL = DAILY_REVENUE_SQL + "SELECT date, total_revenue FROM r ORDER BY date"

SALES_BY_CATEGORY_SQL = STAR_SCHEMA_SQL + """
SELECT p.category, SUM(CAST(f.sale_price AS DOUBLE)) AS total_sales
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY total_sales DESC NULLS LAST, p.category ASC NULLS LAST
"""

SALES_BY_COUNTRY_SQL = STAR_SCHEMA_SQL + """
SELECT u.country, SUM(CAST(f.sale_price AS DOUBLE)) AS total_sales
FROM fact_order_items f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.country ORDER BY total_sales DESC NULLS LAST, u.country ASC NULLS LAST LIMIT 10
"""

TOP_CUSTOMERS_SQL = STAR_SCHEMA_SQL + """
SELECT user_id, SUM(CAST(sale_price AS DOUBLE)) AS total_revenue
FROM fact_order_items
GROUP BY user_id ORDER BY total_revenue DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10
"""

TOP_SELLING_PRODUCTS_SQL = STAR_SCHEMA_SQL + """
SELECT p.name AS product_name, CAST(SUM(f.num_of_item) AS BIGINT) AS total_items_sold
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.name ORDER BY total_items_sold DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""

CUSTOMER_DEMOGRAPHICS_SQL = STAR_SCHEMA_SQL + """
SELECT u.gender, CAST(COUNT(DISTINCT u.user_id) AS BIGINT) AS user_count
FROM fact_order_items f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.gender ORDER BY user_count DESC, u.gender ASC NULLS LAST
"""

ORDER_STATUS_DISTRIBUTION_SQL = STAR_SCHEMA_SQL + """
SELECT status, CAST(COUNT(*) AS BIGINT) AS order_count
FROM fact_order_items GROUP BY status ORDER BY order_count DESC, status ASC NULLS LAST
"""

AVERAGE_TIME_TO_SHIP_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(AVG(s.date - o.date) AS DOUBLE) AS avg_ship_time
FROM fact_order_items f
JOIN dim_date o ON f.order_date_key = o.date_key
JOIN dim_date s ON f.shipped_date_key = s.date_key
"""

SALES_BY_STATE_SQL = STAR_SCHEMA_SQL + """
SELECT u.state, SUM(CAST(f.sale_price AS DOUBLE)) AS total_sales
FROM fact_order_items f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.state ORDER BY total_sales DESC NULLS LAST, u.state ASC NULLS LAST
"""

US_SALES_BY_STATE_SQL = SALES_BY_STATE_SQL.replace("GROUP BY", "WHERE u.country = 'United States' GROUP BY")

CUSTOMERS_BY_COUNTRY_SQL = STAR_SCHEMA_SQL + """
SELECT u.country, CAST(COUNT(DISTINCT u.user_id) AS BIGINT) AS customers_count,
  CAST(COUNT(*) FILTER (WHERE u.gender = 'F') AS BIGINT) AS female,
  CAST(COUNT(*) FILTER (WHERE u.gender = 'M') AS BIGINT) AS male
FROM stg_order_items i JOIN stg_users u ON i.user_id = u.user_id
WHERE i.status NOT IN ('Cancelled', 'Returned')
GROUP BY u.country ORDER BY customers_count DESC, u.country ASC NULLS LAST
"""
