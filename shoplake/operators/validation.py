"""Validating rows against their contracts, as column expressions.

Each contract field becomes one predicate chosen from the pair (expected kind, actual Spark type),
so a whole table is validated in one narrow pass with no per-row Python. Failures come out as rows
``(row key, field or dotted path, error)``; an input row with several failing fields gives several
rows, and a repeated input row reports again.

What each kind accepts (NULL always passes unless the field is declared non-nullable):

- ``int``: integers; booleans; whole, finite floats and decimals; text holding an integer, with
  surrounding blanks or a ``.0`` fraction allowed (``' 12 '``, ``'1.0'``).
- ``float``: any number, NaN included; booleans; numeric text (decimal or scientific notation,
  ``nan``, ``inf``).
- ``str``: text only; numbers, booleans and times are rejected.
- ``datetime``: timestamps and dates; finite numbers (epoch seconds); ISO-8601 text such as
  ``2024-01-07``, ``2024-01-07 23:00:00`` or ``2024-01-07T23:00:00.5+02:00``; numeric text.
- ``bool``: booleans; the numbers 0 and 1; the words ``0 1 true false t f yes no y n on off``
  in any case, without blanks around them.

A required column that is absent fails every row. Inside a non-NULL struct every declared field
must be present; a struct type lacking a field fails every row where that struct is non-NULL, and
a NULL struct is not inspected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import FILE_DOWNLOADS, Contract, Field, shop_contract

log = logging.getLogger(__name__)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)

#: Column types whose every value is acceptable, so that nothing needs to be checked.
SETTLED = {
    "int": (*_INTEGRAL, T.BooleanType),
    "float": (*_INTEGRAL, *_FRACTIONAL, T.DecimalType, T.BooleanType),
    "str": (T.StringType,),
    "datetime": (*_TIMES, *_INTEGRAL, T.DecimalType),
    "bool": (T.BooleanType,),
}

# Text accepted for each kind (matched case-insensitively against the trimmed value).
INT_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
FLOAT_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
# Words a boolean field accepts, in any case.
BOOL_WORDS = ("0", "off", "f", "false", "n", "no", "1", "on", "t", "true", "y", "yes")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def accepts(kind: str, dtype: T.DataType, c: Column) -> Column:
    """True where the non-NULL value ``c`` (of Spark type ``dtype``) is acceptable as ``kind``."""
    if kind not in SETTLED:
        raise ValueError(f"Unknown field kind: {kind!r}")
    if isinstance(dtype, SETTLED[kind]):
        return F.lit(True)
    text = F.lower(F.trim(c)) if isinstance(dtype, T.StringType) else None
    if kind == "int":
        if isinstance(dtype, _FRACTIONAL):
            return _finite(c) & (c == F.rint(c))
        if isinstance(dtype, T.DecimalType):
            return c == F.floor(c)
        if text is not None:
            return text.rlike(INT_TEXT)
    if kind == "float" and text is not None:
        return text.rlike(FLOAT_TEXT)
    if kind == "datetime":
        if isinstance(dtype, _FRACTIONAL):
            return _finite(c)
        if text is not None:
            iso = F.trim(c).rlike(ISO_DATETIME_TEXT) & F.try_to_timestamp(F.trim(c)).isNotNull()
            return iso | text.rlike(NUMBER_TEXT)
    if kind == "bool":
        if isinstance(dtype, _INTEGRAL + _FRACTIONAL + (T.DecimalType,)):
            return c.isin(0, 1)
        if text is not None:
            return F.lower(c).isin(*BOOL_WORDS)
    return F.lit(False)


def _failure(path: str, bad: Column, message: Column) -> Column:
    return F.when(bad, F.struct(F.lit(path).alias("field"), message.alias("error")))


def _message(kind: str, c: Column) -> Column:
    return F.concat(F.lit(f"not a valid {kind}: "), F.coalesce(c.cast("string"), F.lit("?")))


def _field_failures(ref: Column, path: str, dtype: "T.DataType | None", spec: Field, guard: Column) -> list[Column]:
    """Failure expressions of one field; ``guard`` is true where the enclosing struct is present."""
    if dtype is None:
        if spec.required:
            return [_failure(path, guard, F.lit("field required"))]
        return []
    out: list[Column] = []
    if not spec.nullable:
        out.append(_failure(path, guard & ref.isNull(), F.lit("may not be NULL")))
    kind = spec.kind
    if isinstance(kind, Contract):
        if not isinstance(dtype, T.StructType):
            return out + [_failure(path, ref.isNotNull(), F.lit("expected an object"))]
        present = {f.name: f.dataType for f in dtype.fields}
        inner_guard = guard & ref.isNotNull()
        for sub in kind.fields:
            sub_ref = ref.getField(sub.name) if sub.name in present else None
            out.extend(_field_failures(sub_ref, f"{path}.{sub.name}", present.get(sub.name), sub, inner_guard))
        return out
    if isinstance(dtype, SETTLED[kind]):
        return out
    return out + [_failure(path, ref.isNotNull() & ~accepts(kind, dtype, ref), _message(kind, ref))]


def failures(df: DataFrame, contract: Contract) -> Column:
    """An array of ``struct(field, error)``, one element per failing field of the row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks: list[Column] = []
    for spec in contract.fields:
        ref = F.col(f"`{spec.name}`") if spec.name in types else None
        checks.extend(_field_failures(ref, spec.name, types.get(spec.name), spec, F.lit(True)))
    if not checks:
        return F.array().cast("array<struct<field:string,error:string>>")
    return F.array_compact(F.array(*checks))


def split_by_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """The rows without failures, and the failing rows with ``failing_paths`` and ``errors``, both as delivered."""
    checked = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), failures(df, contract).alias("found"))
    failing = checked.where(F.size("found") > 0).select(
        "row.*", F.col("found.field").alias("failing_paths"), F.col("found.error").alias("errors")
    )
    return df.where(F.size(failures(df, contract)) == 0), failing


def _row_key(df: DataFrame, key_column: "str | None") -> Column:
    if key_column is None:
        key_column = df.columns[0] if df.columns else None
    if key_column is None or key_column not in df.columns:
        return F.lit(None).cast("string")
    return F.col(f"`{key_column}`").cast("string")


def contract_failures(df: DataFrame, contract: Contract, key_column: "str | None" = None) -> DataFrame:
    """One row per (input row, failing field): ``row_key, field, error``."""
    exploded = df.select(_row_key(df, key_column).alias("row_key"), F.explode(failures(df, contract)).alias("_f"))
    return exploded.select("row_key", F.col("_f.field").alias("field"), F.col("_f.error").alias("error"))


def validate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Failures of a shop table against its row contract: ``table_name, row_key, field, error``.

    ``row_key`` is the row's first column as text. A table name without a contract is an error.
    """
    contract = shop_contract(table_name)
    return contract_failures(df, contract).select(
        F.lit(table_name).alias("table_name"), "row_key", "field", "error"
    )


def validate_nested(df: DataFrame, contract: Contract = FILE_DOWNLOADS, key_column: str = "url") -> DataFrame:
    """Failures of download-log rows by dotted path: ``row_key, path, error``; ``row_key`` is the url."""
    return contract_failures(df, contract, key_column).select(
        "row_key", F.col("field").alias("path"), "error"
    )


def failing_row_count(df: DataFrame, contract: Contract) -> Column:
    """Aggregate: rows with at least one failure."""
    return F.count_if(F.size(failures(df, contract)) > 0)


class ValidationFailed(Exception):
    """Raised by a ``fail`` gate: carries the failure counts and a bounded sample of failures."""

    def __init__(self, counts: dict[str, int], sample: list[tuple]):
        self.counts = counts
        self.sample = sample
        super().__init__(f"Validation failed: {counts}; sample: {sample}")


@dataclass
class GateResult:
    counts: dict[str, int]
    rows: dict[str, int]
    sample: list[tuple]
    proceeded: bool


def validation_gate(
    tables: dict[str, tuple[DataFrame, Contract]],
    mode: str = "warn",
    sample_size: int = 10,
    key_columns: "dict[str, str] | None" = None,
    measured: "dict[str, tuple[int, int]] | None" = None,
) -> GateResult:
    """Count failing rows per table, log them, and either continue (``warn``) or stop (``fail``).

    Row and failure counts come from one Spark job (a union of one-row aggregates), or from
    ``measured`` (table name to rows and failing rows) when the caller counted them already, for
    example while checkpointing the tables. When there are failures, at
    most ``sample_size`` failures per table are fetched for the log and the exception. In ``fail``
    mode any failure raises ``ValidationFailed`` before the caller writes anything.
    """
    if mode not in ("warn", "fail"):
        raise ValueError(f"Unknown validation mode: {mode!r}")
    key_columns = key_columns or {}
    if measured is None:
        parts = [
            df.agg(F.count(F.lit(1)).alias("rows"), failing_row_count(df, contract).alias("n")).select(
                F.lit(name).alias("t"), "rows", "n"
            )
            for name, (df, contract) in tables.items()
        ]
        measured = {r["t"]: (int(r["rows"]), int(r["n"])) for r in reduce(DataFrame.unionByName, parts).collect()}
    counts = {name: measured[name][1] for name in tables}
    rows = {name: measured[name][0] for name in tables}
    sample: list[tuple] = []
    bad = [name for name, n in counts.items() if n > 0]
    if bad:
        samples = [
            contract_failures(tables[name][0], tables[name][1], key_columns.get(name))
            .limit(sample_size)
            .select(F.lit(name).alias("table_name"), "row_key", "field", "error")
            for name in bad
        ]
        sample = [tuple(r) for r in reduce(DataFrame.unionByName, samples).collect()]
        log.warning("Validation failures %s; sample: %s", {n: counts[n] for n in bad}, sample)
        if mode == "fail":
            raise ValidationFailed(counts, sample)
    return GateResult(counts, rows, sample, True)


def gate_report(spark, result: GateResult, mode: str) -> DataFrame:
    """The gate's outcome as rows: ``table_name, failing_rows, proceeded``."""
    rows = [(name, n, result.proceeded) for name, n in result.counts.items()]
    return spark.createDataFrame(rows, "table_name string, failing_rows bigint, proceeded boolean")


def clean_values(df: DataFrame, timestamp_columns=None) -> DataFrame:
    """Normalize values for comparison, keeping column order.

    Float NaN becomes NULL in every float column. Each timestamp column (by default every
    timestamp-typed column) becomes ``yyyy-MM-dd HH:mm:ss`` text in UTC, fractions of a second
    dropped rather than rounded; text that does not parse as a time, and NULL, give NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if timestamp_columns is None:
        timestamp_columns = [n for n, t in types.items() if isinstance(t, (T.TimestampType, T.TimestampNTZType))]
    cols = []
    for name, dtype in types.items():
        c = F.col(f"`{name}`")
        if name in timestamp_columns:
            parsed = F.try_to_timestamp(c) if isinstance(dtype, T.StringType) else c
            c = F.date_format(parsed, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(dtype, _FRACTIONAL):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return df.select(*cols)
