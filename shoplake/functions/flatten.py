"""Flattening nested rows for tabular output.

A struct column ``a`` becomes a boolean ``a_present`` followed by its fields; a nested struct
``a.b`` becomes ``a_b_present`` followed by its own fields, and a leaf ``a.b.c`` becomes column
``a_b_c``. A leaf is NULL when it or any enclosing struct is NULL, and ``*_present`` is false
exactly when the struct or an enclosing one is NULL. Top-level columns that are not structs are
kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _expand(path: list[str], dtype: T.DataType) -> list[Column]:
    ref = F.col(".".join(f"`{p}`" for p in path))
    name = "_".join(path)
    if isinstance(dtype, T.StructType):
        out = [ref.isNotNull().alias(f"{name}_present")]
        for f in dtype.fields:
            out.extend(_expand(path + [f.name], f.dataType))
        return out
    return [ref.alias(name)]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten every struct column of ``df`` in place, keeping column order."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols.extend(_expand([f.name], f.dataType))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)
