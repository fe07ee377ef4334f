"""Small document tables with awkward rows."""

from __future__ import annotations

import pytest
from corpus_rows import SCHEMA, odd_texts, with_clashing_columns
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Documents with missing values in every column, repeated rows and a repeated doc_id."""
    rows = [(i, t, "en", None if i % 9 == 4 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(odd_texts())]
    return [*rows, rows[0], rows[7], (None, rows[0][1], None, None, None), (None, None, None, None, None), (3, "another text with id three", "en", "s0", 5)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    return with_clashing_columns(spark.createDataFrame(odd_rows, SCHEMA))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return with_clashing_columns(spark.createDataFrame([], SCHEMA))
