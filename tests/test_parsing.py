"""Lenient parsing against a plain-Python statement of the rules, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow.functions.parsing import lenient_double, lenient_int, strict_timestamp

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def expected_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "NaN":
        return float("nan")
    if DECIMAL.fullmatch(t):
        return float(t)
    return None


def expected_int(text):
    d = expected_double(text)
    if d is None or math.isnan(d):
        return None
    v = math.trunc(d)
    return v if -(2**31) <= v < 2**31 else None


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+- eENaIfinty,/", max_size=12),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{1,11}(\.[0-9]{0,3})?\s{0,2}", fullmatch=True),
    st.sampled_from(["NaN", " NaN ", "nan", "Infinity", "1e3", "1,250.00", "N/A", "", "abc", "34.7", "-5", "12.5"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_numbers_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", lenient_double(F.col("s")).alias("d"), lenient_int(F.col("s")).alias("i")).collect()
    for r in rows:
        assert same(r["d"], expected_double(r["s"])), r
        assert same(r["i"], expected_int(r["s"])), r


def test_strict_timestamps(spark):
    # Made-up visit texts in accepted and rejected shapes.
    values = ["2024-01-05 10:00:00", "2024-1-5 1:00:00", "2024-01-05", "2024/01/05 10:00", "unknown",
              "2024-02-30 10:00:00", " 2024-01-05 10:00:00", "2024-01-05 10:00:00.5", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["t"] for r in df.select(strict_timestamp(F.col("s")).alias("t")).collect()]
    assert got[0] is not None and got[0].hour == 10
    assert all(v is None for v in got[1:])


def test_line_breaks_are_not_spaces(spark):
    df = spark.createDataFrame([("0\r",), ("5\n",), ("\n7",), (" 8 ",), ("2024-01-05 10:00:00\n",)], "s string")
    rows = df.select(lenient_double(F.col("s")).alias("d"), strict_timestamp(F.col("s")).alias("t")).collect()
    assert [r["d"] for r in rows] == [None, None, None, 8.0, None]
    assert rows[4]["t"] is None
