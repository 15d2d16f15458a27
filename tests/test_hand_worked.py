"""Feed quality reports and class reports on a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from highwater.plans import panel_jobs
from highwater.sources.prices import DAILY_CLOSES_SCHEMA, INSTRUMENTS_SCHEMA, daily_closes_quarantine

FEED = "instrument_id bigint, trade_date date, close_price decimal(8,2), received_at timestamp"
EARLY, LATE = dt.datetime(2001, 1, 1, 20), dt.datetime(2001, 2, 1, 20)


def day(n: int) -> dt.date:
    return dt.date(2001, 1, 1) + dt.timedelta(days=n - 1)


def test_conflicting_revisions(spark):
    rows = [
        (1, day(1), D(10), EARLY), (1, day(1), D(10), LATE),  # the same close twice
        (1, day(2), D(10), EARLY), (1, day(2), D(11), LATE),
        (1, day(3), D(10), LATE), (1, day(3), D(12), LATE), (1, day(3), D(12), LATE),
        (1, day(4), D(9), EARLY), (1, day(4), None, LATE),
    ]
    got = panel_jobs.conflicting_revisions(spark.createDataFrame(rows, FEED)).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        (day(2), 2, 2, D(11), False),
        (day(3), 2, 3, D(12), True),
        (day(4), 2, 2, None, False),
    ]


def test_series_gaps(spark):
    rows = [(1, day(n)) for n in (1, 2, 12, 23)] + [(2, day(5))]
    got = panel_jobs.series_gaps(spark.createDataFrame(rows, "instrument_id bigint, trade_date date"), ["instrument_id"])
    assert sorted(map(tuple, got.collect())) == [(1, 4, day(1), day(23), 11, 1), (2, 1, day(5), day(5), 0, 0)]


def test_quarantine_holds_undated_rows_and_days_won_by_a_zero(spark):
    rows = [
        (1, None, D(5), EARLY),
        (1, day(1), D(10), EARLY), (1, day(1), D(0), LATE),
        (1, day(2), D(0), EARLY), (1, day(2), D(3), LATE),
    ]
    got = daily_closes_quarantine(spark.createDataFrame(rows, FEED)).select("trade_date", "close_price", "revisions", "reason")
    assert set(map(tuple, got.collect())) == {(None, D(5), 1, "null_trade_date"), (day(1), D(0), 2, "non_positive_close")}


def test_class_reports_need_no_exchanges(spark, scratch):
    instruments = [{"instrument_id": 7, "exchange_id": 99, "kind": "fund", "sector": " Tech "}]
    closes = [(dt.date(2000, 1, 3), D(10)), (dt.date(2001, 1, 3), D(12))]
    feed = [{"instrument_id": 7, "trade_date": d, "close_price": p, "received_at": LATE} for d, p in closes]
    spark.createDataFrame(instruments, INSTRUMENTS_SCHEMA).write.parquet(os.path.join(scratch, "instruments.parquet"))
    spark.createDataFrame(feed, DAILY_CLOSES_SCHEMA).write.parquet(os.path.join(scratch, "daily_closes.parquet"))
    for job, name in ((panel_jobs.kind_segment_mean_report, "fund"), (panel_jobs.sector_segment_mean_report, "tech")):
        got = sorted(map(tuple, job(spark, scratch).collect()))
        assert got == [(name, "all_trades", D("0.2"), None, None), (name, "new_high_trades", D("0.2"), None, None)]
