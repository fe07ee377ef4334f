"""Data-quality checks declared on the star schema.

The warehouse declares 37 checks: five unique keys, 31 not-null columns and one relationship
(every user appears as an order's buyer). Two declared column names are misspelled
(``fist_name`` and ``quantity``); the checks below use the real columns ``first_name`` and
``num_of_item``. A check whose column does not exist reports status ``error``.

Each check is a distributed aggregation; only counts come back:

- not-null counts for all of a model's columns come from one pass (one ``count_if`` per column),
  then ``unpivot`` turns the single row into one row per column;
- unique checks group by the key; partial aggregation collapses a hot key before the shuffle;
- the full report reads each model once: a grouping-sets aggregation gives the per-key counts of
  the unique check and the NULL counts together;
- the relationship is an anti join against the parent's distinct keys, so a heavy parent key is
  one row before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.star import STAR_SCHEMA_SQL

UNIQUE_CHECKS = (
    ("dim_users", "user_id"),
    ("dim_products", "product_id"),
    ("dim_orders", "order_id"),
    ("dim_date", "date_key"),
    ("fact_order_items", "order_item_id"),
)

NOT_NULL_CHECKS = (
    ("dim_users", ("first_name", "last_name", "email")),
    ("dim_products", ("name", "category", "brand", "department", "sku", "retail_price")),
    ("dim_orders", ("user_id", "status", "created_at", "shipped_at", "delivered_at", "returned_at")),
    ("dim_date", ("date", "day", "month", "quarter", "year", "day_of_week")),
    ("fact_order_items", (
        "order_id", "product_id", "user_id", "order_date_key", "shipped_date_key", "delivered_date_key",
        "returned_date_key", "sale_price", "num_of_item", "cost",
    )),
)

# (child model, child column, parent model, parent column): every child value must exist in the parent.
RELATIONSHIP_CHECKS = (("dim_users", "user_id", "dim_orders", "user_id"),)


def _has(df: DataFrame, column: str) -> bool:
    return column in df.columns


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows: ``value, occurrences``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(models: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Repeated keys of each declared unique column: ``model, column_name, value, occurrences``.

    Values are reported as text (integers in plain decimal); NULL is never reported.
    """
    parts = [
        duplicate_values(models[model], column).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        for model, column in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, model: str, columns) -> DataFrame:
    """NULL rows per column in one pass: ``model, column_name, null_rows`` (NaN and '' are not NULL)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("bigint")
    )


def check_not_null(models: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """NULL counts of the declared not-null columns: ``model, column_name, null_rows``."""
    parts = []
    for model, columns in checks:
        df = models[model]
        missing = [c for c in columns if not _has(df, c)]
        if missing:
            raise ValueError(f"{model} has no columns {missing}")
        parts.append(null_counts(df, model, columns))
    return reduce(DataFrame.unionByName, parts)


def missing_parents(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values found in no parent row: ``value, child_rows``.

    NULL child values are never reported, and NULL parent values match nothing.
    """
    per_value = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return per_value.join(keys, "value", "left_anti").select("value", F.col("child_rows").cast("bigint"))


def check_relationship(
    models: dict[str, DataFrame],
    child: str = "dim_orders",
    child_column: str = "user_id",
    parent: str = "dim_users",
    parent_column: str = "user_id",
) -> DataFrame:
    """Child values absent from the parent; by default order buyers missing from the users."""
    return missing_parents(models[child], child_column, models[parent], parent_column)


def _row(model: str, column: "str | None", check: "str | None", failures: "Column | None") -> list[Column]:
    """Report columns; a ``None`` column or check keeps the input's own ``column_name`` or ``check``."""
    failures = F.lit(None).cast("bigint") if failures is None else failures.cast("bigint")
    status = F.when(failures.isNull(), "error").when(failures == 0, "pass").otherwise("fail")
    return [
        F.lit(model).alias("model"),
        (F.col("column_name") if column is None else F.lit(column)).alias("column_name"),
        (F.col("check") if check is None else F.lit(check)).alias("check"),
        failures.alias("failures"),
        status.alias("status"),
    ]


def key_and_null_counts(df: DataFrame, key: str, columns) -> DataFrame:
    """One pass over ``df`` for a unique check on ``key`` and NULL counts of ``columns``.

    A grouping-sets aggregation yields rows per ``key`` value (their row counts) and one total row
    (the NULL counts). Returns one row: ``repeated`` (distinct non-NULL keys occurring more than
    once) and one NULL count per column.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    counted = df.groupingSets([[F.col(key)], []], F.col(key)).agg(
        F.grouping(key).alias("_total"), F.count(F.lit(1)).alias("_rows"), *nulls
    )
    per_key = (F.col("_total") == 0) & F.col(key).isNotNull() & (F.col("_rows") > 1)
    return counted.agg(
        F.count_if(per_key).alias("repeated"),
        # An empty table has no total row.
        *[F.coalesce(F.max(F.when(F.col("_total") == 1, F.col(c))), F.lit(0)).alias(c) for c in columns],
    )


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All 37 declared checks: ``model, column_name, check, failures, status``.

    ``failures`` counts distinct repeated values (unique), NULL rows (not_null), or child rows whose
    value has no parent (relationships). ``status`` is ``pass`` at 0, ``fail`` above, and ``error``
    with NULL failures when the column does not exist. Each model's unique and not-null checks
    share one pass over it.
    """
    spark = next(iter(models.values())).sparkSession
    one_row = spark.range(1)
    unique = dict(UNIQUE_CHECKS)
    parts: list[DataFrame] = []
    for model, columns in NOT_NULL_CHECKS:
        df = models[model]
        key = unique[model]
        present = [c for c in columns if _has(df, c)]
        checks = [(c, "not_null", F.col(c)) for c in present]
        if _has(df, key):
            counts = key_and_null_counts(df, key, present)
            checks.insert(0, (key, "unique", F.col("repeated")))
        else:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
            parts.append(one_row.select(*_row(model, key, "unique", None)))
        if checks:
            found = F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("check"), v.cast("bigint").alias("failures"))
                for c, kind, v in checks
            ])
            parts.append(counts.select(F.inline(found)).select(*_row(model, None, None, F.col("failures"))))
        parts.extend(one_row.select(*_row(model, c, "not_null", None)) for c in columns if c not in present)
    for child, child_column, parent, parent_column in RELATIONSHIP_CHECKS:
        c, p = models[child], models[parent]
        if _has(c, child_column) and _has(p, parent_column):
            orphans = missing_parents(c, child_column, p, parent_column).agg(F.sum("child_rows").alias("f"))
            parts.append(orphans.select(*_row(child, child_column, "relationships", F.coalesce("f", F.lit(0)))))
        else:
            parts.append(one_row.select(*_row(child, child_column, "relationships", None)))
    return reduce(DataFrame.unionByName, parts)


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether each table has at least one row: ``table_name, has_rows``.

    Each table is read only until its first row (a limit of one), not counted in full.
    """
    parts = [
        df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows")).select(
            F.lit(name).alias("table_name"), "has_rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Check SQL (DuckDB dialect) of each check over the raw tables, using the star-schema CTEs.
def _star_sql(body: str) -> str:
    return STAR_SCHEMA_SQL + body


CHECK_NOT_NULL_SQL = _star_sql("\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {model}"
    for model, columns in NOT_NULL_CHECKS for c in columns
))

CHECK_UNIQUE_SQL = _star_sql("\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {model} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for model, c in UNIQUE_CHECKS
))

CHECK_RELATIONSHIP_SQL = _star_sql("""
SELECT user_id AS value, CAST(count(*) AS BIGINT) AS child_rows FROM dim_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)
GROUP BY user_id
""")

_FAILURES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{model}' AS model, '{c}' AS column_name, 'unique' AS \"check\", "
        f"(SELECT count(*) FROM (SELECT {c} FROM {model} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) d) "
        "AS failures"
        for model, c in UNIQUE_CHECKS
    ]
    + [
        "SELECT 'dim_users' AS model, 'user_id' AS column_name, 'relationships' AS \"check\", "
        "(SELECT count(*) FROM dim_users WHERE user_id IS NOT NULL AND user_id NOT IN "
        "(SELECT user_id FROM dim_orders WHERE user_id IS NOT NULL)) AS failures"
    ]
    + [
        f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS \"check\", "
        f"(SELECT count(*) FROM {model} WHERE {c} IS NULL) AS failures"
        for model, columns in NOT_NULL_CHECKS for c in columns
    ]
)

QUALITY_REPORT_SQL = _star_sql(f"""
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_FAILURES_SQL}) f
""")

# The shop tables and the download log, as stored.
_STORED_TABLES = (
    "distribution_centers", "web_events", "inventory_items", "order_items", "shop_orders", "products",
    "shop_users", "file_downloads",
)

CHECK_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) > 0 AS has_rows" for t in _STORED_TABLES
)
