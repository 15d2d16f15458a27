"""Faults in the vendor feed that bias the study of new highs.

- ``missing_closes_report``: which closes does an instrument lack on days its exchange traded?
- ``price_spike_report``: which closes jump above both neighbours, and which new highs do they hide?

Both return one row per fault, to send back to the vendor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.operators.crossings import overtaken_closes
from highwater.operators.series import FLAG, PREV_HIGH, flag_new_highs, series_window
from highwater.plans.panel_jobs import BY, instrument_attributes, panel_series

#: A close this many percent of both neighbours is still no spike.
SPIKE_PERCENT = 125


def trading_calendar(days: DataFrame, market: str) -> DataFrame:
    """Per market and date with any close: whether it was a trading day, and the trading days around it.

    ``days`` has ``market``, ``trade_date``, and whether the row is its series'
    ``first`` or ``last``. A date is a trading day if at least half of the series
    active on it have a close. ``upto`` counts the market's trading days up to the
    date; ``previous`` and ``following`` are the nearest ones before and after it.
    """
    daily = days.groupBy(market, "trade_date").agg(F.count("*").alias("kept"), F.count_if("first").alias("starts"), F.count_if("last").alias("ends"))
    w = series_window([market])  # at most one row per calendar day
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    active = F.sum("starts").over(upto) - F.coalesce(F.sum("ends").over(before), F.lit(0))
    daily = daily.select(market, "trade_date", (F.col("kept") * 2 >= active).alias("traded"))
    traded = F.when(F.col("traded"), F.col("trade_date"))
    return daily.select(
        market,
        "trade_date",
        "traded",
        F.count(traded).over(upto).alias("upto"),
        F.max(traded).over(before).alias("previous"),
        F.min(traded).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("following"),
    )


def missing_closes(series: DataFrame, by: Sequence[str], market: str) -> DataFrame:
    """Runs of trading days, within a series' first and last row, on which it has no row.

    ``series`` has ``by``, ``market`` and ``trade_date``. A series' rows on other
    days, such as a Saturday on which few traded, don't split a run. The run
    between two rows follows from their places in the market's calendar, so no
    missing day is ever spelled out.
    """
    whole = Window.partitionBy(*by)
    edge = lambda f: F.col("trade_date") == f("trade_date").over(whole)
    days = series.select(*by, market, "trade_date", edge(F.min).alias("first"), edge(F.max).alias("last"))
    placed = days.join(trading_calendar(days, market), [market, "trade_date"]).where("traded OR first OR last")
    earlier = lambda c: F.lag(c).over(series_window(by))
    runs = placed.select(
        *by,
        market,
        earlier("following").alias("first_missing"),
        F.col("previous").alias("last_missing"),
        (F.col("upto") - F.col("traded").cast("long") - earlier("upto")).alias("missing_days"),
    )
    return runs.where("missing_days > 0")


def missing_closes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, the runs of its exchange's trading days without a delivered close, to request backfills.

    A delivered NULL close counts as delivered. The exchange is the one the
    instrument is listed on, whatever tag the vendor gave.
    """
    days = panel_series(spark, tables_dir).join(instrument_attributes(spark, tables_dir), BY)
    return missing_closes(days, BY, "exchange_code")


def price_spikes(series: DataFrame, by: Sequence[str], percent: int = SPIKE_PERCENT) -> DataFrame:
    """Closes above ``percent`` of both the previous and the next non-NULL close, with the new highs they hide.

    A later day is hidden by a spike if it would be a new high without that one
    close: it stays below the highest earlier close but exceeds the second
    highest. Both are running maxima, so one pass finds the hidden days of all
    spikes. ``overtaken_date`` is the first later day with a higher close. Rows
    with a NULL close are no spikes, hide nothing and are not hidden.
    """
    w = series_window(by)
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    close = F.col("close_price")
    rows = flag_new_highs(series.select(*by, "trade_date", "close_price").where(close.isNotNull()), by)
    rows = rows.select(
        "*",
        F.lag("close_price").over(w).alias("previous_close"),
        F.lead("close_price").over(w).alias("next_close"),
        F.max(F.when(F.col(PREV_HIGH).isNotNull(), F.least(close, PREV_HIGH))).over(before).alias("second_high"),
        F.max(F.when(F.col(FLAG) == "y", F.col("trade_date"))).over(upto).alias("high_since"),
    )
    hidden = (close <= F.col(PREV_HIGH)) & (close > F.col("second_high"))
    above = lambda neighbour: close * 100 > F.col(neighbour) * percent
    rows = rows.select(
        *by,
        "trade_date",
        "close_price",
        "previous_close",
        "next_close",
        FLAG,
        F.when(F.col(FLAG) == "y", F.count_if(hidden).over(Window.partitionBy(*by, "high_since"))).otherwise(0).alias("hidden_highs"),
        F.coalesce(above("previous_close") & above("next_close"), F.lit(False)).alias("spike"),
    )
    # The first higher close after a spike is above the close before it, so no other rows are searched.
    return overtaken_closes(rows.where("spike OR close_price > previous_close"), by, "spike")


def price_spike_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument's price spikes over its whole history."""
    return price_spikes(panel_series(spark, tables_dir), BY)
