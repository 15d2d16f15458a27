"""A hand-written 16-row series whose flags, exits, returns and reports were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from highwater.operators.quantiles import rank_median
from highwater.plans import reports
from highwater.plans.forward import forward_returns, forward_returns_long

SCHEMA = "series_id bigint, trade_date date, close_price decimal(8,2)"
ROWS = [
    ("1997-12-30", "100.00"),
    ("1997-12-31", "110.00"),
    ("1998-01-02", "105.00"),
    ("1998-01-05", "110.00"),
    ("1998-01-15", "120.00"),
    ("1998-01-16", "125.00"),
    ("1998-12-28", "90.00"),
    ("1998-12-31", "95.00"),
    ("1999-01-05", "132.00"),
    ("1999-01-18", "128.00"),
    ("2000-01-03", "140.00"),
    ("2000-01-05", None),
    ("2000-02-28", "160.00"),
    ("2000-02-29", "150.00"),
    ("2001-01-02", "126.00"),
    ("2001-02-28", "120.00"),
]

# entry date: (flag, 1-year exit date, 1-year return, 3-year return); entries from 1998-01-01.
EXPECTED = {
    "1998-01-02": ("n", "1998-12-31", "-0.0952", "0.2000"),
    "1998-01-05": ("n", "1999-01-05", "0.2000", "0.1455"),
    "1998-01-15": ("y", "1999-01-05", "0.1000", None),
    "1998-01-16": ("y", None, None, None),
    "1998-12-28": ("n", None, None, None),
    "1998-12-31": ("n", None, None, None),
    "1999-01-05": ("y", "2000-01-05", None, None),
    "1999-01-18": ("n", None, None, None),
    "2000-01-03": ("y", "2001-01-02", "-0.1000", None),
    "2000-01-05": ("n", "2001-01-02", None, None),
    "2000-02-28": ("y", "2001-02-28", "-0.2500", None),
    "2000-02-29": ("n", "2001-02-28", None, None),
    "2001-01-02": ("n", None, None, None),
    "2001-02-28": ("n", None, None, None),
}


def _d(text):
    return None if text is None else dt.date.fromisoformat(text)


def _dec(text):
    return None if text is None else D(text)


@pytest.fixture(scope="module")
def series(spark):
    rows = [(1, _d(day), _dec(close)) for day, close in ROWS]
    # Shuffled input order: the result must not depend on it.
    return spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)


def test_flags_exits_and_returns(series):
    wide = {r["trade_date"]: r for r in forward_returns(series, ["series_id"]).collect()}
    long = {
        (r["trade_date"], r["horizon"]): r
        for r in forward_returns_long(series, ["series_id"]).collect()
    }
    assert sorted(wide) == sorted(_d(k) for k in EXPECTED)
    for day, (flag, exit_1y, ret_1y, ret_3y) in EXPECTED.items():
        row = wide[_d(day)]
        assert row["is_new_high_yn"] == flag, day
        assert long[(_d(day), 1)]["exit_date"] == _d(exit_1y), day
        assert row["yr1_gain_percent"] == _dec(ret_1y), day
        assert row["yr3_gain_percent"] == _dec(ret_3y), day
        assert row["yr5_gain_percent"] is None, day


def test_mean_report(series):
    got = {
        r["segment"]: (r["yr1_gain_perc"], r["yr3_gain_perc"], r["yr5_gain_perc"])
        for r in reports.segment_mean_report(forward_returns(series, ["series_id"]), ["series_id"]).collect()
    }
    assert got == {
        "all_trades": (D("-0.02904000"), D("0.17275000"), None),
        "new_high_trades": (D("-0.08333333"), None, None),
    }


@pytest.mark.parametrize(
    "nulls,expected",
    [
        ("count", {"all_trade": (D("0.2000"), D("0.2000"), None), "new_high_trades": (D("0.1000"), None, None)}),
        ("drop", {"all_trade": (D("-0.0952"), D("0.1455"), None), "new_high_trades": (D("-0.1000"), None, None)}),
    ],
)
def test_median_report(series, nulls, expected):
    report = reports.segment_median_report(forward_returns(series, ["series_id"]), ["series_id"], nulls=nulls)
    got = {r["segment"]: (r["yr1_median_gain"], r["yr3_median_gain"], r["yr5_median_gain"]) for r in report.collect()}
    assert got == expected


def test_filtering_the_input_first_would_change_flags(series):
    late = series.where(F.col("trade_date") >= "1998-01-01")
    early_filtered = {r["trade_date"]: r["is_new_high_yn"] for r in forward_returns(late, ["series_id"]).collect()}
    assert early_filtered[dt.date(1998, 1, 2)] == "y"


MEDIAN_VECTORS = [
    ([7], "7", "7"),
    ([1, 2, 3, 4], "2", "2"),
    ([1, 2, 2, 2, 9], "2", "2"),
    ([1, 2, 3, 4, 5, None, None], "4", "3"),
    ([1, 2, None, None, None], "2", "1"),
    ([None, None], None, None),
]


@pytest.mark.parametrize("values,count,drop", MEDIAN_VECTORS)
def test_median_vectors(spark, values, count, drop):
    df = spark.createDataFrame([(1, None if v is None else D(v)) for v in values], "g int, v decimal(14,4)")
    for nulls, expected in (("count", count), ("drop", drop)):
        rows = rank_median(df, ["g"], "v", "m", nulls).collect()
        assert [r["m"] for r in rows] == [_dec(expected)], (values, nulls)


def test_median_of_no_rows_has_no_row(spark):
    df = spark.createDataFrame([], "g int, v decimal(14,4)")
    assert rank_median(df, ["g"], "v").count() == 0
