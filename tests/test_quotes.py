"""Quote-line classification on hand-made lines (all invented for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from highwater.sources.quotes import parse_quote_lines, reject_summary

T0 = dt.datetime(2020, 1, 1, 12, 0)

# Invented lines: (line, expected status, expected close)
LINES = [
    ("exchange_code,ticker,trade_date,close_price", None, None),
    ("  EXCHANGE_CODE ,x,y,z", None, None),
    ("", None, None),
    (" \t ", None, None),
    ("EXA,AAA,2019-03-04,12.34", "ok", "12.34"),
    (" exa,aaa\t,2019-03-05,10.005", "ok", "10.01"),
    ("EXA,AAA,2019-03-06,-10.004", "bad_price", None),
    ("EXA,AAA,2019-03-07,", "ok", None),
    ("EXA,AAA,2019-03-08,na", "ok", None),
    ("EXA,AAA,2019-03-09,0.004", "bad_price", None),
    ("EXA,AAA,2019-03-10,999999.994", "ok", "999999.99"),
    ("EXA,AAA,2019-03-11,999999.995", "bad_price", None),
    ("EXA,AAA,2019-03-12,12,50", "bad_format", None),
    ("EXA,AAA,2019-03-13", "bad_format", None),
    ("EXA,AAA,13/03/2019,1.00", "bad_date", None),
    ("EXA,AAA,2019-02-30,1.00", "bad_date", None),
    ("EXA,AAA, 2019-03-14,1.00", "bad_date", None),
    ("EXA,AAA,2019-03-15,１２.５０", "bad_price", None),
    ("EXA,AAA,2019-03-16,abc", "bad_price", None),
    ("EXA,ZZZ,2019-03-17,1.00", "unknown_instrument", None),
    ("EXB,DUP,2019-03-18,1.00", "unknown_instrument", None),
    ("EXA,AAA,2019-13-01,abc", "bad_date", None),
    ("EXA,AAA,2019-03-19,+5", "ok", "5.00"),
]


def test_statuses_and_prices(spark):
    lines = spark.createDataFrame(
        [(i + 1, "f.csv", i + 1, text, T0) for i, (text, _, _) in enumerate(LINES)],
        "line_id bigint, feed_file string, line_no int, raw_line string, received_at timestamp",
    )
    instruments = spark.createDataFrame(
        [(1, " aaa ", 10), (2, "DUP", 20), (3, "dup", 20)], "instrument_id bigint, ticker string, exchange_id bigint"
    )
    exchanges = spark.createDataFrame([(10, "EXA"), (20, "EXB")], "exchange_id bigint, exchange_code string")
    parsed = parse_quote_lines(lines, instruments, exchanges)
    got = {r["line_id"]: r for r in parsed.collect()}
    for i, (text, status, close) in enumerate(LINES):
        row = got.get(i + 1)
        if status is None:
            assert row is None, text
            continue
        assert row["status"] == status, text
        assert row["close_price"] == (None if close is None else D(close)), text
        if status == "ok":
            assert row["instrument_id"] == 1 and row["trade_date"] is not None, text
        else:
            assert row["instrument_id"] is None and row["trade_date"] is None, text
    counts = {r["status"]: r["lines"] for r in reject_summary(parsed).collect()}
    assert sum(counts.values()) == parsed.count()
