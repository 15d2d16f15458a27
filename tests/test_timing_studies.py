"""Timing studies on small invented series, against plain Python versions and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D
from itertools import product

import pytest
from pyspark.sql import functions as F

from highwater.operators.crossings import price_recoveries
from highwater.operators.known_highs import known_new_highs
from highwater.plans import timing_studies
from highwater.sources.prices import DAILY_CLOSES_SCHEMA, EXCHANGES_SCHEMA, INSTRUMENTS_SCHEMA

START = dt.date(2000, 1, 3)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_recoveries_match_a_plain_scan(spark):
    pick = random.Random(8)
    series = {k: [pick.choice([None, *range(1, 9)]) for _ in range(n)] for k, n in ((1, 1), (2, 2), (3, 64), (4, 65), (5, 200))}
    series[6] = [None, None, 5, None, 4, None, 5]
    rows = [(k, day(i), None if c is None else D(c) / 100) for k, closes in series.items() for i, c in enumerate(closes)]
    got = price_recoveries(spark.createDataFrame(rows, "k int, trade_date date, close_price decimal(8,2)"), ["k"])
    want = {}
    for k, closes in series.items():
        for i, c in enumerate(closes):
            below = next((j for j in range(i + 1, len(closes)) if c and closes[j] and closes[j] < c), None)
            back = next((j for j in range(below + 1, len(closes)) if closes[j] and closes[j] >= c), None) if below else None
            want[k, day(i)] = (below and day(below), back and day(back), back and back - i, back and back - below)
    assert {(r["k"], r["trade_date"]): tuple(r)[3:] for r in got.collect()} == want


def test_known_highs_match_a_replay_of_every_evening(spark):
    pick = random.Random(4)
    feed = []
    for k, d in product((1, 2, 3), range(90)):
        for _ in range(pick.choice([0, 1, 1, 1, 2, 3])):
            late = pick.choice([0, 0, 0, 1, 2, 7, 40, -1])
            close = pick.choice([None, D(0), *[D(pick.randint(1, 60)) for _ in range(8)]])
            feed.append((k, day(d), close, dt.datetime.combine(day(d + late), dt.time(pick.randint(0, 23)))))
    feed += [(1, None, D(99), dt.datetime(2000, 1, 1)), (2, day(5), D(70), None), *feed[:20]]

    want = {}
    for k, d in product((1, 2, 3), range(90)):
        midnight, known = dt.datetime.combine(day(d + 1), dt.time()), {}
        for _, at, close, received in (r for r in feed if r[0] == k and r[1] and r[1] <= day(d)):
            if received is None or received < midnight:
                known[at] = max(known.get(at, ((dt.datetime.min, D(-1)))), (received or dt.datetime.min, D(-1) if close is None else close))
        kept = {at: close for at, (_, close) in known.items() if close != 0}
        if day(d) in kept:
            before = max((c for at, c in kept.items() if at < day(d)), default=D(-1))
            want[k, day(d)] = "n" if before > 0 and kept[day(d)] <= before else "y"
    got = known_new_highs(spark.createDataFrame(feed, "k int, trade_date date, close_price decimal(8,2), received_at timestamp"), "k")
    assert {(r["k"], r["trade_date"]): r["is_new_high_yn"] for r in got.collect()} == want


def test_gap_error_matches_the_sum_over_pairs_of_days(spark):
    pick = random.Random(6)
    rows = [("X", day(pick.randrange(1500)), pick.choice("yn"), D(pick.randint(-900, 2000)) / 10_000) for _ in range(120)]
    rows += [("X", day(1), "n", None), ("only highs", day(1), "y", D("0.1")), (None, day(1), "y", D("0.1")), (None, day(9), "n", D("0.3"))]
    returns = spark.createDataFrame(rows, "g string, trade_date date, is_new_high_yn string, yr1_gain_percent decimal(14,4)")
    got = {r["g"]: r for r in timing_studies.gap_test(returns, "g", horizons=(1,)).collect()}
    assert got.keys() == {"X", None}
    for g, found in got.items():
        own = [(d, flag, float(r)) for name, d, flag, r in rows if name == g and r is not None]
        mean = {f: sum(r for _, flag, r in own if flag == f) / found[n] for f, n in (("y", "new_highs"), ("n", "other_days"))}
        z = [(d, (r - mean["y"]) / found["new_highs"] if flag == "y" else (mean["n"] - r) / found["other_days"]) for d, flag, r in own]
        variance = sum(max(0, 1 - abs((s - t).days) / 365) * x * y for (s, x), (t, y) in product(z, z))
        assert float(found["gap"]) == pytest.approx(mean["y"] - mean["n"], abs=1e-8)
        assert found["std_error"] == pytest.approx(variance**0.5, rel=1e-9, abs=1e-9)


def write_feed(spark, folder: str, closes: dict[int, list[tuple[dt.date, int | None]]], delisted: dict[int, dt.date]) -> None:
    """Writes invented closes of instruments on one exchange, as delivered each evening."""
    feed = [
        {"instrument_id": k, "trade_date": d, "close_price": None if c is None else D(c), "received_at": dt.datetime.combine(d, dt.time(20))}
        for k, rows in closes.items()
        for d, c in rows
    ]
    instruments = [{"instrument_id": k, "exchange_id": 1, "delisted_on": delisted.get(k)} for k in closes]
    for name, rows, schema in (
        ("daily_closes", feed, DAILY_CLOSES_SCHEMA),
        ("instruments", instruments, INSTRUMENTS_SCHEMA),
        ("exchanges", [{"exchange_id": 1, "exchange_code": "X"}], EXCHANGES_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_delisted_entries_end_at_the_last_close(spark, scratch):
    entry = dt.date(2001, 1, 3)
    closes = {
        1: [(entry, 10), (dt.date(2002, 1, 3), 12), (dt.date(2003, 1, 3), 12)],  # still listed: +20%, the rest isn't due or has no exit
        2: [(entry, 10), (dt.date(2001, 6, 1), 5)],  # delisted: -50%, and 0 for the last day itself
        3: [(entry, 10), (dt.date(2001, 6, 1), 8), (dt.date(2001, 6, 4), None)],  # the last close that isn't NULL: -20%, 0, none
        4: [(entry, 10), (dt.date(2001, 6, 1), 1)],  # ended without a delisting: not counted
    }
    write_feed(spark, scratch, closes, {2: dt.date(2001, 6, 2), 3: dt.date(2001, 6, 5), 1: dt.date(2009, 1, 1)})
    got = {(r["segment"], r["horizon"]): tuple(r)[3:] for r in timing_studies.delisting_bias_report(spark, scratch).collect()}
    # Ordinary 1-year returns: +20%, and 0 from 2002 to 2003.
    assert got["all_trades", 1] == (2, 4, D("0.1"), D("-0.08333333"))
    assert got["new_high_trades", 1] == (2, 2, D("0.1"), D("-0.125"))
    assert got["all_trades", 5] == (0, 0, None, None)


def test_waiting_for_a_pullback(spark, scratch):
    entry, year = dt.date(2001, 1, 3), dt.date(2002, 1, 3)
    closes = {
        1: [(entry, 100), (dt.date(2001, 2, 1), 95), (dt.date(2001, 3, 1), 80), (year, 100)],  # bought at 95, 80 and 80
        2: [(entry, 100), (dt.date(2001, 2, 1), None), (dt.date(2001, 3, 1), 96), (year, 50)],  # only the exit day is low enough: never bought
    }
    write_feed(spark, scratch, closes, {})
    got = {r["pullback_percent"]: tuple(r)[3:] for r in timing_studies.pullback_wait_report(spark, scratch).where("horizon = 1").collect()}
    assert got == {
        5: (2, 1, 2, D("-0.25"), D("0.0263")),
        10: (2, 1, 2, D("-0.25"), D("0.125")),
        20: (2, 1, 2, D("-0.25"), D("0.125")),
    }


def test_pullbacks_match_a_plain_scan(spark):
    pick = random.Random(3)
    series = {k: [pick.choice([None, *range(70, 110)]) for _ in range(500)] for k in (1, 2)} | {3: [100] * 400, 4: [None, None, 100, 90, 91, 89, *[120] * 400]}
    rows = [(k, day(i), None if c is None else D(c)) for k, closes in series.items() for i, c in enumerate(closes)]
    got = timing_studies.pullback_outcomes(spark.createDataFrame(rows, "k int, trade_date date, close_price decimal(8,2)"), ["k"], horizons=(1,))
    want = {}
    for k, closes in series.items():
        high = [max((c for c in closes[: i + 1] if c), default=None) for i in range(len(closes))]
        for i, c in enumerate(closes):
            if i and high[i] is not None and high[i] == high[i - 1]:
                continue
            target = day(i).replace(year=day(i).year + 1)
            out = min((target - START).days, len(closes) - 1)
            price = closes[out] if c and target <= day(len(closes) - 1) else None
            lower = [next((j for j in range(i + 1, len(closes)) if closes[j] and closes[j] * 100 <= high[j] * (100 - p)), out) for p in timing_studies.PULLBACKS]
            want[k, day(i)] = [price and round(price / c - 1, 4), *[closes[j] if price and j < out else None for j in lower]]
            want[k, day(i)][1:] = [b and round(price / b - 1, 4) for b in want[k, day(i)][1:]]
    found = {(r["k"], r["trade_date"]): tuple(r)[2:] for r in got.collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        if values[0] is not None:
            assert [None if v is None else float(v) for v in found[key]] == pytest.approx(values, abs=1.1e-4)


def test_known_and_final_highs_agree_without_late_rows(spark, scratch):
    write_feed(spark, scratch, {k: [(day(i), (i * k) % 17 + i // 5) for i in range(1, 60)] for k in (1, 2, 3)}, {})
    found = timing_studies.point_in_time_high_report(spark, scratch).first()
    assert found["final_highs"] == found["known_highs"] == found["confirmed_highs"] > 0


def test_empty_series(spark):
    empty = spark.createDataFrame([], "k int, trade_date date, close_price decimal(8,2), received_at timestamp")
    assert price_recoveries(empty.drop("received_at"), ["k"]).count() == 0
    assert known_new_highs(empty, "k").count() == 0
    returns = empty.select(F.col("k").alias("g"), "trade_date", F.lit("y").alias("is_new_high_yn"), F.lit(None).cast("decimal(14,4)").alias("yr1_gain_percent"))
    assert timing_studies.gap_test(returns, "g", horizons=(1,)).count() == 0
