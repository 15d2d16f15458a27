"""Stateful jobs over tables of part files that grow between runs, in sessions of different time zones."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from highwater.plans import panel_jobs, quote_jobs
from highwater.streaming import jobs as stream_jobs


@pytest.fixture
def feed_dir(data_root, scratch, spark):
    """A copy of the smallest tables whose closes and quote lines hold only the first part of their rows."""
    source, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "tables")
    os.makedirs(target)
    for name in ("instruments", "exchanges"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), target)
    grow(spark, source, target, 0)
    return source, target


def grow(spark, source, target, part):
    """Adds the rows whose hash falls to ``part``: late and early arrivals alike."""
    for name, key in (("daily_closes", ["instrument_id", "trade_date"]), ("quote_lines", ["line_id"])):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        rows.where(F.pmod(F.xxhash64(*key), F.lit(2)) == part).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


STREAMS = [
    (stream_jobs.stream_daily_closes, panel_jobs.curated_closes),
    (stream_jobs.stream_forward_returns, panel_jobs.panel_returns),
    (stream_jobs.stream_new_high_alerts, panel_jobs.stream_new_high_alerts_job),
    (stream_jobs.stream_running_high, panel_jobs.running_high_summary_job),
    (stream_jobs.stream_exchange_segment_mean, panel_jobs.exchange_segment_mean_report),
]


@pytest.mark.parametrize("stream,batch", STREAMS, ids=[s.__name__ for s, _ in STREAMS])
def test_streams_read_part_files_later_ones_and_restart(spark, feed_dir, stream, batch):
    source, target = feed_dir
    assert stream(spark, target).count() > 0
    grow(spark, source, target, 1)
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        got = stream(spark, target)
        assert rows_of(got.collect()) == rows_of(batch(spark, target).select(*got.columns).collect())


def test_backfill_is_complete_after_growth(spark, feed_dir, data_root):
    source, target = feed_dir
    first = rows_of(quote_jobs.merge_quote_backfill(spark, target).collect())
    assert rows_of(quote_jobs.merge_quote_backfill(spark, target).collect()) == first
    grow(spark, source, target, 1)
    grown = rows_of(quote_jobs.merge_quote_backfill(spark, target).collect())
    assert grown == rows_of(quote_jobs.merge_quote_backfill(spark, source).collect())
