"""Text parsing agrees with a plain-Python statement of the same rules on random dirty text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_order_date, parse_quantity, round_half_even


def reference_quantity(text):
    if text is None:
        return None
    t = text.replace("(", "-").replace(")", "")
    t = re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", t)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def reference_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


quantity_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789().,- +eNa\t", max_size=12),
    st.builds(lambda n, pad, neg: (f"({n})" if neg else str(n)) + pad,
              st.integers(0, 10 ** 6), st.sampled_from(["", " ", "  "]), st.booleans()),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(0, 999), st.integers(0, 99)),
)

date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, pm, pd: f"{y}/{m:0{pm}d}/{d:0{pd}d}",
              st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 33),
              st.sampled_from([1, 2]), st.sampled_from([1, 2])),
    st.text(alphabet="0123456789/-NA ", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(quantity_text, date_text), min_size=50, max_size=200))
def test_parsers_match_reference(spark, rows):
    df = spark.createDataFrame(rows, "q string, d string")
    out = df.select("q", "d", parse_quantity("q").alias("qv"), parse_order_date("d").alias("dv")).collect()
    for r in out:
        assert r.qv == reference_quantity(r.q), r.q
        assert r.dv == reference_date(r.d), r.d


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-10 ** 6, 10 ** 6), min_size=20, max_size=100))
def test_half_even_rounding_matches_python(spark, halves):
    values = [h / 2 for h in halves]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_even(F.col("v"), 0).alias("r")).collect()]
    assert got == [float(round(v)) for v in values]
