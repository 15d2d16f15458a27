"""Typed scans, stored tables and report order."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, StructType

from highwater.plans import index_jobs
from highwater.sources.prices import last_close_date, price_scan, price_scan_csv
from highwater.sources.tables import replace_table, stored_rows

CSV_SCHEMA = StructType([StructField("trade_date", DateType()), StructField("close_price", DecimalType(8, 2))])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_scan_rounds_and_fails_fast(spark, scratch):
    ok = _write(scratch, "ok.csv", "trade_date,close_price\n2020-01-02,10.005\n2020-01-03,\n")
    rows = price_scan_csv(spark, ok, CSV_SCHEMA).collect()
    assert [(r["trade_date"], r["close_price"]) for r in rows] == [
        (dt.date(2020, 1, 2), D("10.01")),
        (dt.date(2020, 1, 3), None),
    ]
    bad = _write(scratch, "bad.csv", "trade_date,close_price\n2020-01-02,1000000.00\n")
    with pytest.raises(Exception):
        price_scan_csv(spark, bad, CSV_SCHEMA).collect()


def test_parquet_scan_fails_on_schema_drift(spark, scratch):
    path = os.path.join(scratch, "drift.parquet")
    spark.createDataFrame([(1, "2020-01-02")], "instrument_id bigint, trade_date string").write.parquet(path)
    with pytest.raises(ValueError, match="trade_date"):
        price_scan(spark, path)


@pytest.mark.parametrize("odd_first", [True, False])
def test_parquet_scan_checks_every_file(spark, scratch, odd_first):
    whole = "trade_date date, close_price decimal(8,2)"
    for case, odd in {"lacks": "trade_date date", "other type": "trade_date date, close_price string", "fits": whole}.items():
        path = os.path.join(scratch, f"{case} {odd_first}.parquet")
        for schema in (odd, whole) if odd_first else (whole, odd):
            spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(path)
        if case == "fits":
            assert price_scan(spark, path, CSV_SCHEMA).count() == 0
        else:
            with pytest.raises(Exception, match="close_price: missing in .*parquet|MERGE"):
                price_scan(spark, path, CSV_SCHEMA)


def test_replace_table_keeps_one_copy(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = os.path.join(scratch, "t")
    replace_table(df, path)
    again = replace_table(df, path)
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b")]


def test_replace_table_keeps_the_old_rows_when_a_run_fails(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken input"):
        replace_table(spark.range(5).withColumn("id", F.raise_error(F.lit("broken input")).cast("long")), path)
    assert stored_rows(spark, path).count() == 3
    assert replace_table(spark.range(7), path).count() == 7
    assert replace_table(spark.range(0), path).count() == 0


def test_ordered_report_is_sorted(spark, sf001):
    keys = [(r["index_id"], r["trade_year"]) for r in index_jobs.index_ordered_report(spark, sf001).collect()]
    assert keys == sorted(keys)
    assert len(keys) == len(set(keys))


def test_latest_revision_matches_struct_order(spark):
    import datetime as dt
    import random
    from decimal import Decimal

    from highwater.sources.prices import latest_revision

    rng = random.Random(3)
    base = dt.datetime(2001, 5, 1, 18, 0)
    times = [None, base, base + dt.timedelta(microseconds=1), base + dt.timedelta(days=400), dt.datetime(1960, 1, 1)]
    closes = [None, Decimal("0.00"), Decimal("-3.50"), Decimal("999999.99"), Decimal("-999999.99"), Decimal("12.34")]
    rows = [(rng.randrange(4), dt.date(2001, 5, 1 + rng.randrange(3)), rng.choice(closes), rng.choice(times)) for _ in range(400)]
    df = spark.createDataFrame(rows, "instrument_id bigint, trade_date date, close_price decimal(8,2), received_at timestamp")

    def order(row):
        # NULL sorts below any value, field by field.
        return tuple((v is not None, v if v is not None else 0) for v in (row[3], row[2]))

    want = {}
    for row in rows:
        key = (row[0], row[1])
        want.setdefault(key, []).append(row)
    got = {(r["instrument_id"], r["trade_date"]): r for r in latest_revision(df, ["instrument_id", "trade_date"]).collect()}
    assert got.keys() == want.keys()
    for key, members in want.items():
        best = max(members, key=order)
        assert (got[key]["close_price"], got[key]["received_at"], got[key]["revisions"]) == (best[2], best[3], len(members))


@pytest.mark.parametrize(
    "feed,expected",
    [
        # The later row of day 9 withdraws its close: day 7 is the last of series 1, day 8 that of series 2.
        ([(1, 7, "5.00", 1), (1, 9, "5.00", 1), (1, 9, "0.00", 2), (2, 8, "4.00", 1)], 8),
        # The later row of day 9 corrects a close of zero.
        ([(1, 7, "5.00", 1), (1, 9, "0.00", 1), (1, 9, "5.00", 2), (2, 8, "4.00", 1)], 9),
        # A missing close is a close; no series ends with a usable row.
        ([(1, 5, None, 1), (1, 6, "0.00", 1)], 5),
        ([(1, 6, "0.00", 1), (1, None, "3.00", 1)], None),
    ],
)
def test_last_close_date_goes_by_chosen_closes(spark, feed, expected):
    rows = [(i, day and dt.date(2020, 1, day), close and D(close), dt.datetime(2020, 2, at)) for i, day, close, at in feed]
    df = spark.createDataFrame(rows, "instrument_id bigint, trade_date date, close_price decimal(8,2), received_at timestamp")
    assert [r["latest"] for r in last_close_date(df, "instrument_id").collect()] == [expected and dt.date(2020, 1, expected)]
