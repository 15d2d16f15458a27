"""Span minima and holding-period drawdowns against brute force on small generated series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from highwater.operators.span_min import span_levels, span_min, with_sparse_minima
from highwater.plans import reports
from highwater.plans.forward import forward_drawdowns

SCHEMA = "series_id bigint, trade_date date, close_price decimal(8,2)"


def _series(seed: int, n_series: int = 3, days: int = 2300):
    """Random walks with NULL closes, ties, runs of equal closes, weekends and long gaps."""
    rng = random.Random(seed)
    rows = []
    for sid in range(1, n_series + 1):
        day = dt.date(2000, 2, 25) + dt.timedelta(days=rng.randrange(5))
        price = Decimal("100.00")
        for _ in range(days):
            day += dt.timedelta(days=1 if rng.random() > 0.02 else rng.randrange(2, 30))
            if day.weekday() >= 5 and sid != 3:
                continue
            # One day in ten repeats the close, which makes ties at a running high.
            if rng.random() >= 0.1:
                price = max(Decimal("0.01"), price + Decimal(rng.randrange(-300, 310)) / 100)
            close = None if rng.random() < 0.03 else price
            rows.append((sid, day, close))
    return rows


def _plus_years(d: dt.date, n: int) -> dt.date:
    try:
        return d.replace(year=d.year + n)
    except ValueError:
        return d.replace(year=d.year + n, day=28)


def _fraction(entry: Decimal, exit_: Decimal) -> Decimal:
    return ((exit_ - entry) / entry).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _brute_drawdowns(rows, horizons=(1, 3), tolerance=10):
    out = {}
    by_series = {}
    for sid, day, close in rows:
        by_series.setdefault(sid, []).append((day, close))
    for sid, series in by_series.items():
        series.sort()
        last = series[-1][0]
        for i, (day, close) in enumerate(series):
            for n in horizons:
                target = _plus_years(day, n)
                j = max((k for k, (d, _) in enumerate(series) if d <= target), default=None)
                matched = j is not None and series[j][0] >= target - dt.timedelta(days=tolerance)
                censored = day > _plus_years(last, -n)
                low = dd = None
                if matched and not censored and close is not None and series[j][1] is not None:
                    low = min(c for _, c in series[i + 1 : j + 1] if c is not None)
                    dd = min(_fraction(close, low), Decimal(0))
                out[(sid, day, n)] = (low, dd)
    return out


def test_span_min_over_every_span(spark):
    rng = random.Random(7)
    values = [None if rng.random() < 0.15 else Decimal(rng.randrange(0, 50)) for _ in range(70)]
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    ordinal = F.row_number().over(Window.partitionBy("series_id").orderBy("trade_date"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("i", ordinal)
    table = with_sparse_minima(df, ["series_id"], "close_price", span_levels(len(rows)))
    left = table.select("series_id", "i", "_span_after")
    right = table.select("series_id", F.col("i").alias("j"), "_span_behind")
    pairs = left.join(right, "series_id").where(F.col("j") > F.col("i"))
    low = span_min(F.col("_span_after"), F.col("_span_behind"), F.col("j") - F.col("i"))
    got = {(r["i"], r["j"]): r["low"] for r in pairs.select("i", "j", low.alias("low")).collect()}
    assert len(got) == len(rows) * (len(rows) - 1) // 2
    for (i, j), low in got.items():
        window = [v for v in values[i:j] if v is not None]
        assert low == (min(window) if window else None), (i, j)


def test_drawdowns_match_brute_force(spark):
    rows = _series(11)
    df = spark.createDataFrame(rows, SCHEMA)
    result = forward_drawdowns(df, ["series_id"], horizons=(1, 3), start_date=None).collect()
    want = _brute_drawdowns(rows)
    assert len(result) == len(rows)
    for r in result:
        for n in (1, 3):
            got = (r[f"yr{n}_low_price"], r[f"yr{n}_drawdown"])
            assert got == want[(r["series_id"], r["trade_date"], n)], (r["series_id"], r["trade_date"], n)


def test_drawdown_report_segments(spark):
    rows = _series(5, n_series=2, days=1500)
    df = spark.createDataFrame(rows, SCHEMA)
    drawdowns = forward_drawdowns(df, ["series_id"], horizons=(1,), start_date=None)
    report = {(r["series_id"], r["segment"]): r for r in reports.drawdown_report(drawdowns, ["series_id"], (1,)).collect()}
    for sid in (1, 2):
        mine = [r for r in drawdowns.collect() if r["series_id"] == sid and r["yr1_drawdown"] is not None]
        highs = [r for r in mine if r["is_new_high_yn"] == "y"]
        for segment, members in (("all_trades", mine), ("new_high_trades", highs)):
            row = report[(sid, segment)]
            if not members:
                assert row["yr1_mean_drawdown"] is None
                continue
            total = sum(r["yr1_drawdown"] for r in members)
            mean = (total / len(members)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
            assert row["yr1_mean_drawdown"] == mean
            assert row["yr1_worst_drawdown"] == min(r["yr1_drawdown"] for r in members)
