"""Property tests: the Spark operators against brute-force Python models on generated data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from highwater.operators.quantiles import percent_rank_table, rank_median
from highwater.plans.forward import forward_returns_long

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def add_years(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:  # Feb 29 in a year without one
        return day.replace(year=day.year + years, day=28)


def round_half_away(value: Fraction, places: int) -> D:
    scaled = abs(value) * 10**places
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return D(-whole if value < 0 else whole).scaleb(-places)


def model_long(series: dict[int, list[tuple[dt.date, D | None]]], horizons, tolerance):
    out = {}
    for sid, rows in series.items():
        rows = sorted(rows)
        last = rows[-1][0]
        high = None
        for day, close in rows:
            prev = high
            if close is not None:
                high = close if high is None else max(high, close)
            flag = "n" if (high is not None and prev is not None and high == prev) else "y"
            for n in horizons:
                target = add_years(day, n)
                window = [(i, d, c) for i, (d, c) in enumerate(rows) if target - dt.timedelta(days=tolerance) <= d <= target]
                exit_ = max(window) if window else None
                censored = day > add_years(last, -n)
                ret = None
                if exit_ is not None and not censored and close is not None and exit_[2] is not None:
                    ret = round_half_away(Fraction(exit_[2] - close) / Fraction(close), 4)
                out[(sid, day, n)] = (
                    flag,
                    None if exit_ is None else exit_[1],
                    None if exit_ is None else exit_[0] + 1,
                    ret,
                    censored,
                )
    return out


gaps = st.sampled_from([1, 1, 1, 2, 3, 4, 9, 10, 11, 12, 40, 180, 365, 366])
closes = st.sampled_from([None, "1.00", "2.50", "2.50", "3.00", "7.77", "10.00", "0.50"])
one_series = st.tuples(
    st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2001, 12, 31)),
    st.lists(st.tuples(gaps, closes), min_size=1, max_size=30),
)


@SETTINGS
@given(st.lists(one_series, min_size=1, max_size=3))
def test_sweep_matches_brute_force(spark, generated):
    series = {}
    for sid, (start, steps) in enumerate(generated):
        day, rows = start, []
        for gap, close in steps:
            day = day + dt.timedelta(days=gap)
            rows.append((day, None if close is None else D(close)))
        series[sid] = rows
    data = [(sid, d, c) for sid, rows in series.items() for d, c in rows]
    df = spark.createDataFrame(data, "sid bigint, trade_date date, close_price decimal(8,2)").repartition(4)
    got = {
        (r["sid"], r["trade_date"], r["horizon"]): (
            r["is_new_high_yn"],
            r["exit_date"],
            r["exit_row_number"],
            r["return"],
            r["censored"],
        )
        for r in forward_returns_long(df, ["sid"], horizons=(1, 2), tolerance_days=10, start_date=None).collect()
    }
    assert got == model_long(series, (1, 2), 10)


values = st.lists(
    st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-30000, 30000))), min_size=1, max_size=60
)


def model_percent_rank(rows):
    out = {}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        n = len(vs)
        for v in set(vs):
            before = sum(1 for w in vs if w is not None and (v is None or w < v))
            out[(g, v)] = 0.0 if n == 1 else before / (n - 1)
    return out


def model_median(rows, nulls):
    out = {}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        present = sorted(v for v in vs if v is not None)
        n, m = len(vs), len(present)
        k = min((n + 1) // 2, m) if nulls == "count" else (m + 1) // 2
        out[g] = present[k - 1] if m else None
    return out


def _frame(spark, rows):
    data = [(g, None if v is None else D(v).scaleb(-4)) for g, v in rows]
    return spark.createDataFrame(data, "g int, v decimal(14,4)")


@SETTINGS
@given(values)
def test_percent_rank_matches_brute_force(spark, rows):
    got = {
        (r["g"], None if r["v"] is None else int(r["v"].scaleb(4))): r["pr"]
        for r in percent_rank_table(_frame(spark, rows), ["g"], "v", "pr").collect()
    }
    want = model_percent_rank(rows)
    assert got.keys() == want.keys()
    for key in want:
        assert abs(got[key] - want[key]) < 1e-12


@SETTINGS
@given(values, st.sampled_from([0, 1, 2, 4]))
def test_rank_median_matches_brute_force_at_any_bucket_width(spark, rows, bucket_scale):
    df = _frame(spark, rows)
    for nulls in ("count", "drop"):
        got = {
            r["g"]: None if r["m"] is None else int(r["m"].scaleb(4))
            for r in rank_median(df, ["g"], "v", "m", nulls, bucket_scale).collect()
        }
        assert got == model_median(rows, nulls)


def test_approx_median_rank_error_is_within_tolerance(spark):
    import random

    from highwater.operators.quantiles import approx_rank_median

    rng = random.Random(7)
    rows = []
    for g, (n, null_share) in enumerate([(6000, 0.0), (5000, 0.3), (4000, 0.6), (3, 0.0), (2, 1.0)]):
        for _ in range(n):
            rows.append((g, None if rng.random() < null_share else rng.randint(-20000, 60000)))
    got = {
        r["g"]: None if r["m"] is None else int(r["m"].scaleb(4))
        for r in approx_rank_median(_frame(spark, rows), ["g"], "v", "m").collect()
    }
    for g in {g for g, _ in rows}:
        vs = [v for gg, v in rows if gg == g]
        present = sorted(v for v in vs if v is not None)
        n, m = len(vs), len(present)
        if m == 0:
            assert got[g] is None
            continue
        k = min((n + 1) // 2, m)
        first = present.index(got[g]) + 1
        last = m - present[::-1].index(got[g])
        assert first - 0.001 * n <= k <= last + 0.001 * n, (g, k, first, last)


def test_rank_medians_keep_a_null_group(spark):
    from decimal import Decimal

    from highwater.operators.quantiles import rank_median, series_rank_median

    # A NULL group key (an instrument without a sector, say) is a group of its own, as in groupBy.
    rows = [(None, Decimal(v)) for v in ("0.5000", "-0.2500", "0.1000")] + [("a", Decimal("0.3000")), ("a", None)]
    df = spark.createDataFrame(rows, "g string, value decimal(14,4)")
    for median in (rank_median, series_rank_median):
        got = {r["g"]: r["median"] for r in median(df, ["g"], "value", "median", "count").collect()}
        assert got == {None: Decimal("0.1000"), "a": Decimal("0.3000")}


def test_percent_rank_paths_agree(spark):
    import datetime as dt
    import random
    from decimal import Decimal

    from highwater.plans import reports

    rng = random.Random(9)
    rows = []
    for g in (1, 2, 3):
        for i in range(60 if g != 3 else 1):
            value = None if rng.random() < 0.2 else Decimal(rng.randrange(-30, 30)) / 100
            rows.append((g, dt.date(2000, 1, 1) + dt.timedelta(days=i), value))
    df = spark.createDataFrame(rows, "g bigint, trade_date date, yr1_gain_percent decimal(14,4)")
    by_window = reports.return_percent_rank(df, ["g"], (1,), within_series=True).collect()
    by_histogram = reports.return_percent_rank(df, ["g"], (1,), within_series=False).collect()
    assert sorted(map(tuple, by_window)) == sorted(map(tuple, by_histogram))
    assert len(by_window) == len(rows)
