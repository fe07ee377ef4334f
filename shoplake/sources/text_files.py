"""Reading CSV copies of the raw tables.

- ``read_csv_inferred``: a CSV copy with a header and inferred column types, where named columns
  are forced to a type (``gender`` and ``postal_code`` to text by default). Types are inferred
  once, the inferred schema is patched, and the file is read again with that schema, so forced
  columns keep their text exactly (a cast after reading would lose leading zeros).
- ``read_csv_nested``: a CSV copy of the download log read into its declared nested schema,
  struct cells carried as JSON text. Nothing is inferred; a cell that does not fit is an error.

Both read files written by ``shoplake.sinks.files.write_csv`` (NULL written as ``\\N``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import DOWNLOAD_SCHEMA
from shoplake.sinks.files import CSV_OPTIONS, read_csv, unescape_text

DEFAULT_TEXT_COLUMNS = {"gender": T.StringType(), "postal_code": T.StringType()}


def read_csv_inferred(spark: SparkSession, path: str, overrides: "dict[str, T.DataType] | None" = None) -> DataFrame:
    """Read CSV with inferred types, forcing the columns in ``overrides`` to their given types."""
    overrides = DEFAULT_TEXT_COLUMNS if overrides is None else overrides
    inferred = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path).schema
    patched = T.StructType(
        [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred.fields]
    )
    raw = spark.read.schema(patched).options(**CSV_OPTIONS).csv(path)
    return raw.select(
        *[
            (unescape_text(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(
                f.name
            )
            for f in patched.fields
        ]
    )


def read_csv_nested(spark: SparkSession, path: str, schema: T.StructType = DOWNLOAD_SCHEMA) -> DataFrame:
    """Read a CSV copy of the download log into ``schema``; structs are parsed from JSON text."""
    return read_csv(spark, path, schema)
