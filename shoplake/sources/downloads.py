"""Reading the nested package-download log.

- ``extract_range``: one project's rows in a half-open time window ``[start, end)``. The filter is
  an equality and a range on bare columns with typed literals, so it reaches the Parquet scan as
  pushed filters and row groups outside the window are skipped.
- ``conform_to_schema``: give a loaded frame the declared names and types by column position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import DOWNLOAD_SCHEMA


def parse_instant(value) -> dt.datetime:
    """A UTC instant from a datetime, a date or ISO text; naive values are taken as UTC."""
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def instant_literal(value) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(parse_instant(value)).cast("timestamp")


def in_window(time_column: str, start, end, inclusive_end: bool = False) -> Column:
    """``start <= t < end`` (or ``<= end``); NULL times never qualify."""
    t = F.col(time_column)
    upper = t <= instant_literal(end) if inclusive_end else t < instant_literal(end)
    return (t >= instant_literal(start)) & upper


def extract_range(df: DataFrame, project: str, start, end, time_column: str = "timestamp") -> DataFrame:
    """Rows whose ``project`` equals ``project`` exactly and whose time lies in ``[start, end)``."""
    if parse_instant(start) > parse_instant(end):
        raise ValueError(f"Window start {start} is after its end {end}")
    return df.where((F.col("project") == F.lit(project)) & in_window(time_column, start, end))


def _declared_value(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        own = {f.name: f.dataType for f in source.fields}
        fields = [
            (_declared_value(c.getField(f.name), own[f.name], f.dataType) if f.name in own
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(source, T.StringType) and isinstance(target, T.BooleanType):
        word = F.lower(F.trim(c))
        return F.when(word == "on", True).when(word == "off", False).otherwise(word.cast(target))
    return c.cast(target)


def with_declared_columns(df: DataFrame, schema: T.StructType = DOWNLOAD_SCHEMA) -> DataFrame:
    """``df`` with the declared columns, matched by name; absent columns and struct fields are NULL.

    Every value that validation accepts is converted, such as ``on`` for true. A table with other
    column names is returned as it is, for conforming by position.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if not types.keys() <= set(schema.names):
        return df
    return df.select(*[
        (_declared_value(F.col(f"`{f.name}`"), types[f.name], f.dataType) if f.name in types
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def conform_to_schema(df: DataFrame, schema: T.StructType = DOWNLOAD_SCHEMA) -> DataFrame:
    """Input column i takes the name and type of declared column i.

    Input names are ignored and a different column count is an error. Values are cast under ANSI
    rules, so a value that cannot be cast raises instead of turning NULL. Timestamps keep their
    instant.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"Expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    cols = []
    for source, target in zip(df.schema.fields, schema.fields):
        c = F.col(f"`{source.name}`")
        if source.dataType != target.dataType:
            c = c.cast(target.dataType)
        cols.append(c.alias(target.name))
    return df.select(*cols)


# Check SQL (DuckDB dialect) for the download-log queries. The flattened select list follows the
# flattening rule (``a_present`` for each struct, ``a_b_c`` for each leaf) over the declared schema.
def _flat_sql(path: list[str], dtype: T.DataType) -> list[str]:
    ref = ".".join(f'"{p}"' for p in path)
    name = "_".join(path)
    if isinstance(dtype, T.StructType):
        out = [f"({ref}) IS NOT NULL AS {name}_present"]
        for f in dtype.fields:
            out.extend(_flat_sql(path + [f.name], f.dataType))
        return out
    if isinstance(dtype, T.TimestampType):
        return [f"timezone('UTC', {ref}) AS {name}"]
    return [f"{ref} AS {name}"]


FLAT_DOWNLOADS_COLUMNS_SQL = ",\n  ".join(c for f in DOWNLOAD_SCHEMA.fields for c in _flat_sql([f.name], f.dataType))

FLAT_DOWNLOADS_SQL = f"SELECT {FLAT_DOWNLOADS_COLUMNS_SQL}\nFROM file_downloads"

BUSIEST_PROJECT_SQL = """
(SELECT project FROM file_downloads WHERE project IS NOT NULL
 GROUP BY project ORDER BY count(*) DESC, project LIMIT 1)
"""

FIRST_HALF_2024_SQL = (
    "timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)

BUSIEST_PROJECT_WINDOW_SQL = f"{FLAT_DOWNLOADS_SQL}\nWHERE project = {BUSIEST_PROJECT_SQL} AND {FIRST_HALF_2024_SQL}"

BUSIEST_PROJECT_TIMED_SQL = f"{FLAT_DOWNLOADS_SQL}\nWHERE project = {BUSIEST_PROJECT_SQL} AND timestamp IS NOT NULL"

FLAT_DOWNLOADS_BY_MONTH_SQL = f"""
SELECT {FLAT_DOWNLOADS_COLUMNS_SQL},
  CAST(year(timezone('UTC', timestamp)) AS INTEGER) AS year,
  CAST(month(timezone('UTC', timestamp)) AS INTEGER) AS month
FROM file_downloads
"""
