"""Reading raw tables and published models.

- ``read_parquet_source``: a raw table stored at ``{root}/{name}.parquet``.
- ``extract_tables``: many named tables from any Spark source format, read in full.
- ``register_tables``: make extracted tables queryable by name in the session.
- ``read_model``: a published table or view by name, or a query over published models.

Reads are lazy: a DataFrame is a plan over the files, so later filters and projections reach the
Parquet scan. Missing paths and tables are errors, never empty results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import DOWNLOAD_SCHEMA, shop_contract


def read_parquet_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row stored at ``{root}/{name}.parquet``, with the stored column names and types."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw shop table or the download log at ``{root}/{name}.parquet``, read with its contract schema.

    Columns are matched by name. A shop table that lacks a declared column is an error, and so is a
    stored type that cannot be read as the declared type; columns of the download log may be absent.
    """
    if name == "file_downloads":
        return spark.read.schema(DOWNLOAD_SCHEMA).parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = shop_contract(name).spark_schema()
    missing = set(schema.names) - set(read_parquet_source(spark, root, name).columns)
    if missing:
        raise ValueError(f"{name} lacks columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_names(names) -> list[str]:
    """Drop blank or white-space-only names once, keeping the order of the rest."""
    return [n.strip() for n in names if n is not None and n.strip()]


def extract_tables(
    spark: SparkSession,
    names,
    root: "str | None" = None,
    fmt: str = "parquet",
    options: "dict | None" = None,
    path_template: str = "{root}/{name}.{fmt}",
) -> dict[str, DataFrame]:
    """Read each named table in full, keyed by its own name.

    ``fmt`` is any Spark source format. File formats resolve a name to ``path_template``; the
    format ``table`` reads the session catalog instead, and formats whose connector takes a table
    option (a warehouse connector, JDBC) receive the name as ``path_template`` formats it with
    ``root=None``. Blank names are dropped once, so every other table keeps its own name.
    """
    tables: dict[str, DataFrame] = {}
    for name in clean_names(names):
        if fmt == "table":
            tables[name] = spark.table(name)
            continue
        reader = spark.read.format(fmt).options(**(options or {}))
        location = path_template.format(root=(root or "").rstrip("/"), name=name, fmt=fmt)
        tables[name] = reader.load(location)
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count``, as a single lazy union of counts."""
    if not tables:
        raise ValueError("No tables to count")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a session view under its own name.

    A name that is already registered or stored (compared without case) is an error, raised
    before any view is created, so earlier registrations stay as they were.
    """
    lowered = [n.lower() for n in tables]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"Duplicate table names: {sorted(tables)}")
    taken = [n for n in tables if spark.catalog.tableExists(n)]
    if taken:
        raise ValueError(f"Tables already registered: {taken}")
    for name, df in tables.items():
        df.createTempView(name)
    return list(tables)


def _is_query(text: str) -> bool:
    return any(ch.isspace() for ch in text.strip())


def read_model(spark: SparkSession, name_or_query: str) -> DataFrame:
    """All rows of a published model, or of a query over published models.

    A view's query runs at read time over the stored tables as they are then. A missing model or
    a failing query raises.
    """
    if _is_query(name_or_query):
        return spark.sql(name_or_query)
    return spark.table(name_or_query)
