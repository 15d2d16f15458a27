"""Further questions about buying at a high, asked of the same clean series.

- How deep does an entry fall before its exit? ``drawdown_after_high_report``
  compares the interim pain of new-high entries with that of all entries,
  per index; ``exchange_drawdown_report`` asks the same per exchange.
- Do streaks of new highs behave differently from single highs?
  ``new_high_streak_report`` groups runs of consecutive new-high days by
  their length and averages the returns after each run's last day, per
  index; ``exchange_new_high_streak_report`` pools the runs of an exchange's
  instruments.
- How common are new highs, year by year? ``yearly_new_high_share`` puts the
  share of new-high entry days per exchange and year next to the yearly means.

The defaults are those of the main analysis: 1-, 3- and 5-year horizons, a
10-day exit tolerance and entries from 1998-01-01, with highs taken over the
full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.functions.arithmetic import exact_mean
from highwater.plans import reports
from highwater.plans.forward import HORIZONS, START_DATE, forward_drawdowns, forward_returns
from highwater.plans.index_jobs import BY as INDEX_BY
from highwater.plans.index_jobs import index_series
from highwater.plans.panel_jobs import BY as PANEL_BY
from highwater.plans.panel_jobs import instrument_attributes, panel_returns, panel_series


def index_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and entry day from 1998-01-01: the lowest close while held and the drawdown, per horizon."""
    return forward_drawdowns(index_series(spark, tables_dir), INDEX_BY)


def drawdown_after_high_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index: mean and worst drawdown within the holding period, all entries vs. new-high entries.

    Columns: index_id, segment ('all_trades', 'new_high_trades'), then per
    horizon N ``yrN_mean_drawdown`` and ``yrN_worst_drawdown``. A drawdown
    is the fall from the entry close to the lowest close from the next day
    through the exit, as a fraction (0 when no close fell below the entry).
    """
    return reports.drawdown_report(index_drawdowns(spark, tables_dir), INDEX_BY)


def exchange_drawdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange: the drawdown report pooled over its instruments' entries.

    Columns as in ``drawdown_after_high_report`` with exchange_code in place
    of index_id. Sums, counts and worst drawdowns are taken per instrument
    (inside the series partitioning, no shuffle) and only those small partials
    are joined to the instruments and rolled up, so a hot exchange adds rows
    only to partial aggregations.
    """
    drawdowns = forward_drawdowns(panel_series(spark, tables_dir), PANEL_BY)
    sums = reports.drawdown_sums(drawdowns, PANEL_BY)
    pooled = reports.rollup_sums(sums, instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"])
    return reports.finish_drawdown_report(pooled, ["exchange_code"])


def index_new_high_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive new-high days per index whose last day is an entry from 1998-01-01.

    Runs are found over the full history, so a run that began before the
    start date keeps its full length.
    """
    returns = forward_returns(index_series(spark, tables_dir), INDEX_BY, start_date=None)
    runs = reports.new_high_runs(returns, INDEX_BY)
    return runs.where(F.col("run_end") >= F.lit(START_DATE).cast("date"))


def new_high_streak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and run length: how many runs of new highs, and the mean return after their last day.

    Columns: index_id, run_days, runs, yr1_gain_perc, yr3_gain_perc, yr5_gain_perc.
    """
    return reports.streak_report(index_new_high_runs(spark, tables_dir), INDEX_BY)


def exchange_new_high_streak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and run length: runs of new highs over its instruments and the mean return after them.

    Columns: exchange_code, run_days, runs, yr1_gain_perc, yr3_gain_perc,
    yr5_gain_perc. Runs are found per instrument over its full history and
    kept when their last day is an entry from 1998-01-01. Runs, sums and
    counts are taken per instrument and run length inside the series
    partitioning, and only those partials are rolled up to the exchange.
    """
    returns = forward_returns(panel_series(spark, tables_dir), PANEL_BY, start_date=None)
    runs = reports.new_high_runs(returns, PANEL_BY).where(F.col("run_end") >= F.lit(START_DATE).cast("date"))
    sums = reports.streak_sums(runs, PANEL_BY)
    pooled = reports.rollup_sums(
        sums, instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"], ["run_days"]
    )
    return reports.finish_streak_report(pooled, ["exchange_code"])


def yearly_new_high_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and entry year: entry days, new-high days, their share, and the yearly means.

    Columns: exchange_code, trade_year, entries, new_high_entries,
    new_high_share (4 places, half away from zero), then per horizon
    ``all_trades_yrN_gain_perc`` and ``new_high_trades_yrN_gain_perc``.
    Counts and sums are taken per instrument first and rolled up to the
    exchange, so a large exchange adds rows only to partial aggregations.
    """
    sums = reports.segment_sums(panel_returns(spark, tables_dir), PANEL_BY, yearly=True, entry_counts=True)
    pooled = reports.rollup_sums(
        sums, instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"], ["trade_year"]
    )
    yearly = reports.finish_yearly_report(pooled, ["exchange_code", "entries_n", "highs_n"], HORIZONS)
    share = exact_mean(F.col("highs_n").cast("decimal(20,0)"), F.col("entries_n"), scale=4).cast("decimal(5,4)")
    means = [c for c in yearly.columns if c.endswith("_gain_perc")]
    return yearly.select(
        "exchange_code",
        "trade_year",
        F.col("entries_n").alias("entries"),
        F.col("highs_n").alias("new_high_entries"),
        share.alias("new_high_share"),
        *means,
    )
