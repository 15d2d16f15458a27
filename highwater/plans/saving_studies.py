"""New-high buying as an investor meets it: with monthly savings, and with a whole market.

- ``monthly_saver_report``: what do savers end up with who buy at once, at new highs or after pull-backs?
- ``market_index_high_report``: does a market's own index do better when bought at its high?
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.operators.series import FLAG, HIGH, PREV_HIGH, entry_date_filter, flag_new_highs, series_window
from highwater.plans import reports
from highwater.plans.forward import HORIZONS, START_DATE, horizon_cutoff, sweep_series
from highwater.plans.panel_jobs import BY, instrument_attributes, instrument_classes, panel_series
from highwater.sources.tables import replace_table, run_scoped_path

#: Paid in on the first entry day of each month.
MONTHLY = 100
PULLBACKS = (5, 10, 20)
#: An index level counts as higher only beyond this factor, so that rounding makes no new high.
HIGHER = 1 + 1e-9


# Monthly savers


def saver_outcomes(series: DataFrame, by: Sequence[str], start_date: str | None = START_DATE, pullbacks: Sequence[int] = PULLBACKS) -> DataFrame:
    """Per series with a close, and per rule: what a monthly saver paid in, kept idle and ended up with.

    A buying day spends what was paid in since the one before it, so the shares
    bought follow from running totals in a single pass over the series. Highs use
    the whole history, savings start at ``start_date``.
    """
    close = F.col("close_price")
    rules = {"any_day": F.lit(True), "new_high": F.col(FLAG) == "y"} | {f"pullback_{p}": close * 100 <= F.col(HIGH) * (100 - p) for p in pullbacks}
    w = series_window(by)
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    entries = entry_date_filter(flag_new_highs(series, by), start_date)
    month = F.trunc("trade_date", "month")
    days = entries.select("*", F.coalesce(month != F.lag(month).over(w), F.lit(True)).alias("pays"))
    days = days.select("*", (F.count_if("pays").over(upto) * MONTHLY).alias("paid"))
    spent = {rule: F.when(close.isNotNull() & buys, F.col("paid")) for rule, buys in rules.items()}
    days = days.select(*by, "trade_date", "close_price", "paid", *[c for r, s in spent.items() for c in (s.alias(f"{r}_upto"), F.coalesce(F.max(s).over(before), F.lit(0)).alias(f"{r}_before"))])
    found = days.groupBy(*by).agg(
        F.max("paid").alias("paid_in"),
        F.max_by("close_price", F.when(close.isNotNull(), F.col("trade_date"))).cast("double").alias("last_close"),
        *[F.sum((F.col(f"{r}_upto") - F.col(f"{r}_before")) / close.cast("double")).alias(f"{r}_shares") for r in rules],
        *[F.coalesce(F.max(f"{r}_upto"), F.lit(0)).alias(f"{r}_spent") for r in rules],
    )
    value = lambda r: F.coalesce(f"{r}_shares", F.lit(0.0)) * F.col("last_close") + F.col("paid_in") - F.col(f"{r}_spent")
    rows = [F.struct(F.lit(r).alias("rule"), (F.col("paid_in") - F.col(f"{r}_spent")).alias("idle_cash"), value(r).alias("end_value"), value("any_day").alias("any_day_value")) for r in rules]
    return found.where("last_close IS NOT NULL").select(*by, "paid_in", F.inline(F.array(*rows)))


def monthly_saver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and buying rule: savers, what they paid in and ended up with, and how many beat buying at once."""
    outcomes = saver_outcomes(panel_series(spark, tables_dir), BY).join(instrument_attributes(spark, tables_dir), BY)
    return outcomes.groupBy("exchange_code", "rule").agg(
        F.count("*").alias("savers"),
        F.sum("paid_in").alias("paid_in"),
        F.sum("idle_cash").alias("idle_cash"),
        F.sum("end_value").alias("end_value"),
        F.count_if(F.col("end_value") > F.col("any_day_value") + 0.01).alias("beat_any_day"),
    )


# A market's own index


def share_index(series: DataFrame, by: Sequence[str], market: str) -> DataFrame:
    """Daily index level per market: 100 at first, then moved by the geometric mean of its shares' price changes.

    A share counts from its second close on, with the change since its previous
    close, so a listing or delisting alone never moves the level. Changes are added
    up as logarithms, per market and day before the running total.
    """
    closes = series.where("close_price IS NOT NULL").withColumn("log", F.ln(F.col("close_price").cast("double")))
    changes = closes.select(market, "trade_date", (F.col("log") - F.lag("log").over(series_window(by))).alias("change"))
    daily = changes.groupBy(market, "trade_date").agg(F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    so_far = series_window([market]).rowsBetween(Window.unboundedPreceding, 0)  # at most one row per calendar day
    return daily.select(market, "trade_date", (F.exp(F.sum("change").over(so_far)) * 100).alias("level"))


def market_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every exchange's index of its equities and stores it, replacing the earlier table."""
    equities = instrument_classes(spark, tables_dir).where("kind = 'equity'").select(*BY)
    series = panel_series(spark, tables_dir).join(instrument_attributes(spark, tables_dir).join(equities, BY), BY)
    return replace_table(share_index(series, BY, "exchange_code"), run_scoped_path(spark, "market_index_levels", tables_dir))


def market_index_high_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange: mean returns of buying its own index on any day and at its all-time high."""
    levels = market_index_levels(spark, tables_dir).withColumnRenamed("level", "close_price")
    entries = entry_date_filter(sweep_series(levels, ["exchange_code"]), START_DATE)
    level, before = F.col("close_price"), F.col(PREV_HIGH)
    high = before.isNull() | (level > before * HIGHER)
    earned = {n: F.when(F.col("trade_date") <= horizon_cutoff(F.col("last_date"), n), F.col(f"h{n}.exit_price") / level - 1) for n in HORIZONS}
    segments = ((reports.ALL_TRADES, F.lit(True)), (reports.NEW_HIGH_TRADES, high))
    found = entries.groupBy("exchange_code").agg(
        *[
            F.struct(F.lit(name).alias("segment"), F.count_if(fits).alias("entries"), *[F.avg(F.when(fits, r)).alias(f"yr{n}_gain_perc") for n, r in earned.items()]).alias(name)
            for name, fits in segments
        ]
    )
    return found.select("exchange_code", F.inline(F.array(*[name for name, _ in segments])))
