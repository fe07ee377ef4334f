"""Property checks of what contract fields accept, over many generated values in one Spark job each."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.validation import accepts

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def verdicts(spark, kind, values, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType([
        T.StructField("i", T.LongType()), T.StructField("v", dtype)
    ]))
    rows = df.select("i", accepts(kind, dtype, F.col("v")).alias("ok")).collect()
    return [r.ok for r in sorted(rows, key=lambda r: r.i)]


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**15), max_value=10**15), min_size=1, max_size=40))
def test_integer_text_is_an_int(spark, numbers):
    texts = [t for n in numbers for t in (str(n), f"  {n} ", f"{n}.0")]
    assert all(verdicts(spark, "int", texts, T.StringType()))


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9), min_size=1, max_size=40))
def test_fractional_values_are_not_ints_but_are_floats(spark, xs):
    fractional = [x for x in xs if x != math.floor(x)]
    if fractional:
        assert not any(verdicts(spark, "int", fractional, T.DoubleType()))
        assert not any(verdicts(spark, "int", [repr(x) for x in fractional], T.StringType()))
    assert all(verdicts(spark, "float", [repr(x) for x in xs], T.StringType()))


@SETTINGS
@given(st.lists(st.text(alphabet="abcxyz ", min_size=1, max_size=8), min_size=1, max_size=40))
def test_words_are_neither_numbers_nor_times(spark, words):
    words = [w for w in words if w.strip().lower() not in ("nan", "inf", "infinity")]
    if words:
        for kind in ("int", "float", "datetime"):
            assert not any(verdicts(spark, kind, words, T.StringType()))
        assert all(verdicts(spark, "str", words, T.StringType()))
