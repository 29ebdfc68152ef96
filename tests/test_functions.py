"""Column helpers against exact decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchline.functions.columns import hours_2dp, round_half_up_ratio, season_code, split_lines


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 10_000)), min_size=1, max_size=40))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("a"), F.col("b"), 3)).collect()]
    want = [None if b == 0 else float((Decimal(a) / Decimal(b)).quantize(Decimal("0.001"), ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10 * 24 * 3600 * 1_000_000), min_size=1, max_size=40))
def test_hours_round_half_up_exactly(spark, micros):
    start = dt.datetime(2025, 1, 1)
    rows = [(start, start + dt.timedelta(microseconds=m)) for m in micros]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r[0] for r in df.select(hours_2dp(F.col("s"), F.col("e"))).collect()]
    want = [float((Decimal(m) / Decimal(3_600_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for m in micros]
    assert got == want


def test_season_codes_and_lines(spark):
    df = spark.createDataFrame([(1993,), (1999,), (2000,), (2025,)], "s int")
    assert [r[0] for r in df.select(season_code(F.col("s"))).collect()] == ["9394", "9900", "0001", "2526"]
    text = spark.createDataFrame([("a\r\nb\u2028c\n",), ("",), ("x",)], "t string")
    assert [r[0] for r in text.select(split_lines(F.col("t"))).collect()] == [["a", "b", "c"], [""], ["x"]]
