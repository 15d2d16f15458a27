"""Feed checks and saving studies on small invented series, against plain Python versions and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from highwater.plans.feed_checks import missing_closes, price_spikes
from highwater.plans.saving_studies import saver_outcomes, share_index

SERIES = "k int, trade_date date, close_price decimal(8,2)"


def day(n: int) -> dt.date:
    return dt.date(2000, 1, 3) + dt.timedelta(days=n)


def flags(closes: list) -> list[str]:
    out, high = [], None
    for c in closes:
        now = max([x for x in (high, c) if x is not None], default=None)
        out.append("n" if now is not None and now == high else "y")
        high = now
    return out


def test_spikes_match_removing_each_close_in_turn(spark):
    pick = random.Random(3)
    series = {k: [pick.choice([None, *range(1, 30)]) for _ in range(n)] for k, n in ((1, 1), (2, 3), (3, 80), (4, 200))}
    series[5] = [4, 9, 4, 5, 9, 6, 9, 10]
    want = {}
    for k, closes in series.items():
        for i, c in enumerate(closes):
            before = next((x for x in reversed(closes[:i]) if x), None)
            after = next((x for x in closes[i + 1 :] if x), None)
            if c and before and after and 4 * c > 5 * before and 4 * c > 5 * after:
                now, without = flags(closes), flags([*closes[:i], None, *closes[i + 1 :]])
                higher = next((j for j in range(i + 1, len(closes)) if closes[j] and closes[j] > c), None)
                hidden = sum(now[j] == "n" and without[j] == "y" for j in range(i + 1, len(closes)))
                want[k, day(i)] = (D(c), D(before), D(after), now[i], hidden, higher and day(higher))
    rows = [(k, day(i), c and D(c)) for k, closes in series.items() for i, c in enumerate(closes)]
    got = price_spikes(spark.createDataFrame(rows, SERIES), ["k"])
    assert {(r["k"], r["trade_date"]): tuple(r)[2:] for r in got.collect()} == want
    assert want[5, day(1)][4] == 2  # the 5 and the second 9


def test_missing_runs_leave_out_days_on_which_few_traded(spark):
    usual = [0, 1, 2, 3, 4, 5, 7, 8, 9]
    held = {1: usual, 2: usual, 3: usual, 4: [0, 4, 6, 9], 5: [6, 8]}  # day 6 is no trading day: it neither counts nor splits a run
    rows = [(k, "X", day(d)) for k, days in held.items() for d in days]
    got = missing_closes(spark.createDataFrame(rows, "k int, market string, trade_date date"), ["k"], "market")
    assert {tuple(r) for r in got.collect()} == {(4, "X", day(1), day(3), 3), (4, "X", day(5), day(8), 3), (5, "X", day(7), day(7), 1)}


def test_savers_spend_what_has_gathered(spark):
    closes = [(dt.date(2001, 1, 2), 100), (dt.date(2001, 1, 9), 50), (dt.date(2001, 2, 1), None), (dt.date(2001, 2, 2), 200), (dt.date(2001, 3, 1), 190)]
    rows = [(1, d, c and D(c)) for d, c in closes] + [(2, day(900), None)]  # a series without a close has no saver
    got = {(r["k"], r["rule"]): (r["paid_in"], r["idle_cash"], r["end_value"]) for r in saver_outcomes(spark.createDataFrame(rows, SERIES), ["k"]).collect()}
    assert got == {
        (1, "any_day"): (300, 0, pytest.approx(190 + 95 + 100)),
        (1, "new_high"): (300, 100, pytest.approx(190 + 95 + 100)),
        (1, "pullback_5"): (300, 0, pytest.approx(380 + 200)),
        (1, "pullback_10"): (300, 200, pytest.approx(380 + 200)),
        (1, "pullback_20"): (300, 200, pytest.approx(380 + 200)),
    }


def test_a_listing_does_not_move_the_index(spark):
    rows = [(1, 0, 100), (1, 1, 110), (1, 2, 121), (2, 1, 5), (2, 2, 5), (2, 3, None), (2, 4, 10)]
    series = spark.createDataFrame([(k, "X", day(d), c and D(c)) for k, d, c in rows], "k int, market string, trade_date date, close_price decimal(8,2)")
    got = {r["trade_date"]: r["level"] for r in share_index(series, ["k"], "market").collect()}
    assert got == {day(0): 100, day(1): pytest.approx(110), day(2): pytest.approx(110 * 1.1**0.5), day(4): pytest.approx(220 * 1.1**0.5)}


def test_empty_series(spark):
    empty = spark.createDataFrame([], "k int, market string, trade_date date, close_price decimal(8,2)")
    assert missing_closes(empty, ["k"], "market").count() == 0
    assert price_spikes(empty, ["k"]).count() == 0
    assert saver_outcomes(empty.drop("market"), ["k"]).count() == 0
    assert share_index(empty, ["k"], "market").count() == 0
