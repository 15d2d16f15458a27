"""Exact rounding of returns and means."""

from __future__ import annotations

from decimal import Decimal as D
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from highwater.functions.arithmetic import exact_mean, relative_return, return_units, sum_and_count, whole_cents

RETURN_CASES = [
    ("200.00", "200.01", "0.0001"),
    ("200.00", "199.99", "-0.0001"),
    ("200.00", "200.03", "0.0002"),
    ("100000.01", "100005.01", "0.0000"),
    ("0.01", "999999.99", "99999998.0000"),
]


@pytest.mark.parametrize("entry,exit_,expected", RETURN_CASES)
def test_relative_return(spark, entry, exit_, expected):
    df = spark.createDataFrame([(D(entry), D(exit_))], "a decimal(8,2), b decimal(8,2)")
    assert df.select(relative_return(F.col("a"), F.col("b")).alias("r")).first()["r"] == D(expected)


@pytest.mark.parametrize("entry,exit_,expected", RETURN_CASES)
def test_returns_of_whole_cents_are_whole_ten_thousandths(spark, entry, exit_, expected):
    df = spark.createDataFrame([(D(entry), D(exit_))], "a decimal(8,2), b decimal(8,2)")
    assert df.select(return_units(whole_cents("a"), whole_cents("b")).alias("r")).first()["r"] == D(expected) * 10000


def test_zero_entry_price_is_an_error(spark):
    df = spark.createDataFrame([(D("0.00"), D("1.00"))], "a decimal(8,2), b decimal(8,2)")
    with pytest.raises(Exception, match="(?i)divi"):
        df.select(relative_return(F.col("a"), F.col("b"))).collect()


def _half_away(fraction: Fraction, places: int) -> D:
    scaled = abs(fraction) * 10**places
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return (D(-whole if fraction < 0 else whole)).scaleb(-places)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-20000, max_value=20000), min_size=1, max_size=12))
def test_exact_mean_matches_fractions(spark, units):
    values = [D(u).scaleb(-4) for u in units]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(14,4)")
    got = df.agg(
        exact_mean(F.sum(F.col("v").cast("decimal(38,4)")), F.count("v")).alias("m")
    ).first()["m"]
    want = _half_away(Fraction(sum(units), 10000 * len(units)), 8)
    assert got == want


@pytest.mark.parametrize("unit,expected", [("0.0001", "0.00000003"), ("-0.0001", "-0.00000003")])
def test_exact_mean_ties_round_away_from_zero(spark, unit, expected):
    # One 0.0001 among 4000 values: the mean 0.000000025 sits exactly on a half at the 9th place.
    rows = [(D(unit),)] + [(D("0.0000"),)] * 3999
    df = spark.createDataFrame(rows, "v decimal(14,4)")
    m = df.agg(exact_mean(F.sum(F.col("v").cast("decimal(38,4)")), F.count("v")).alias("m")).first()["m"]
    assert m == D(expected)


def test_sums_of_returns_are_exact(spark):
    values = [D("99999998.0000"), D("-0.9999"), D("-0.0001"), D("1677.7215"), D("1677.7216"), D("-1677.7217"), D("0.0000"), None] * 1000
    df = spark.createDataFrame([(v,) for v in values], "v decimal(14,4)")
    found = df.agg(*sum_and_count(F.col("v"), "v")).first()
    assert found["v_sum"] == sum(v for v in values if v is not None) and found["v_n"] == 7000
    assert df.where("v IS NULL").agg(*sum_and_count(F.col("v"), "v")).first()["v_sum"] is None
