"""Streaming jobs over the vendor feed table, each returning its table once the feed is drained.

``tables_dir`` is the folder holding the table ``daily_closes.parquet``: a single
file, or a folder of part files to which later ones may be added. State and
checkpoints live under the shared storage folder, one set per input folder, so
a rerun resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.plans.feed_jobs import RETURNS_COLUMNS, RETURNS_SCHEMA, RETURNS_VIEW
from highwater.plans.maintain import View
from highwater.plans.panel_jobs import (
    instrument_attributes,
    instrument_return_sums,
    new_high_alerts,
    pooled_exchange_means,
    running_high_summary,
)
from highwater.sources.tables import run_scoped_path
from highwater.streaming.feed import FeedStream

# The brackets make the path a pattern: only then does the file stream accept a single file as well as a folder.
FEED_PATTERN = "daily_closes.parque[t]"

ALERTS_SCHEMA = "instrument_id bigint, trade_date date, close_price decimal(8,2), prev_high decimal(8,2)"
RUNNING_HIGH_SCHEMA = (
    "instrument_id bigint, last_trade_date date, all_time_high decimal(8,2), high_date date, new_high_days bigint"
)


def _stream(spark: SparkSession, name: str, tables_dir: str, derived=None) -> FeedStream:
    stream = FeedStream(spark, run_scoped_path(spark, name, tables_dir), derived)
    stream.run(f"{tables_dir.rstrip('/')}/{FEED_PATTERN}")
    return stream


def stream_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated closes maintained from the feed stream."""
    return _stream(spark, "stream_closes", tables_dir).curated()


def stream_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-instrument forward returns maintained from the feed stream."""
    stream = _stream(spark, "stream_returns", tables_dir, {"returns": RETURNS_VIEW})
    return stream.view("returns", RETURNS_SCHEMA).select(*RETURNS_COLUMNS)


def stream_new_high_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-high days maintained from the feed stream; late rows retract or add alerts."""
    stream = _stream(spark, "stream_alerts", tables_dir, {"alerts": View(new_high_alerts, reach=0)})
    return stream.view("alerts", ALERTS_SCHEMA).select("instrument_id", "trade_date", "close_price", "prev_high")


def stream_running_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, current all-time high, its first day and the count of new highs, from the stream."""
    stream = _stream(spark, "stream_running_high", tables_dir, {"summary": View(running_high_summary, reach=None)})
    return stream.view("summary", RUNNING_HIGH_SCHEMA).select(
        "instrument_id", "last_trade_date", "all_time_high", "high_date", "new_high_days"
    )


def stream_exchange_segment_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-exchange segment means kept current from the stream via per-instrument exact sums."""
    stream = _stream(spark, "stream_exchange_means", tables_dir, {"sums": View(instrument_return_sums, reach=None)})
    sums = stream.derived["sums"][0].read()
    if sums is None:
        return spark.createDataFrame(
            [],
            "exchange_code string, segment string, yr1_gain_perc decimal(18,8), "
            "yr3_gain_perc decimal(18,8), yr5_gain_perc decimal(18,8)",
        )
    return pooled_exchange_means(sums, instrument_attributes(spark, tables_dir))
