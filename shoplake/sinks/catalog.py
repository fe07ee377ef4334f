"""Catalog sinks: appended tables, rebuilt tables and published views.

- ``append_table``: create the database and an empty table with the input's columns when missing,
  then append (columns matched by name). Nothing is deduplicated, so a rerun appends again.
- ``materialize_table``: replace a stored table with a query's full result, so later reads need
  no recomputation.
- ``materialize_view``: publish a named view whose query runs at every read. Given SQL text over
  stored tables, the view is stored in the catalog and re-resolved on each read, so it reflects
  tables rebuilt after it was published; given a DataFrame, it is a session view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: "str | None" = None) -> None:
    """Create ``database`` when missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def append_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: "str | None" = None
) -> str:
    """Append ``df`` to ``database.table``, creating both when missing; returns the table name."""
    ensure_database(spark, database, location)
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], df.schema).write.format("parquet").saveAsTable(_quote(name))
    df.write.mode("append").format("parquet").saveAsTable(_quote(name))
    return name


def materialize_table(df: DataFrame, name: str) -> str:
    """Replace the stored table ``name`` with the full result of ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(_quote(name))
    return name


def materialize_table_counted(df: DataFrame, name: str) -> int:
    """Replace the stored table ``name`` with ``df`` and return the rows written, counted on the way."""
    written = Observation()
    materialize_table(df.observe(written, F.count(F.lit(1)).alias("rows")), name)
    return int(written.get["rows"])


def materialize_view(spark: SparkSession, name: str, query: "str | DataFrame") -> str:
    """Publish or replace the view ``name``; its query runs every time the view is read."""
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return name
