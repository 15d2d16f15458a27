"""Is a new high a good moment to buy, and can the answer be trusted?

- ``pullback_wait_report``: does waiting for a pull-back beat buying at the high?
- ``new_high_gap_test``: is the gap between new-high entries and other days more than chance?
- ``point_in_time_high_report``: how does the rule fare on what was known each evening?
- ``delisting_bias_report``: what do entries cut off by a delisting change?
- ``drawdown_recovery_days``: how long does a buyer wait to regain the entry price?

Entries, flags and returns are those of the per-instrument forward returns.
Everything is summed up per instrument, or per exchange and day, before exchanges
are pooled, so that a large exchange only adds rows to partial aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.functions.arithmetic import exact_mean, mean_from, relative_return, return_units, sum_and_count
from highwater.functions.dates import plus_years
from highwater.operators.crossings import price_recoveries
from highwater.operators.known_highs import known_new_highs
from highwater.operators.series import FLAG, HIGH, PREV_HIGH, entry_date_filter, flag_new_highs, series_window
from highwater.plans import reports
from highwater.plans.forward import HORIZONS, START_DATE, horizon_finished, sweep_series
from highwater.plans.index_jobs import BY as INDEX_BY
from highwater.plans.index_jobs import index_series
from highwater.plans.panel_jobs import BY, instrument_attributes, panel_returns, panel_series
from highwater.sources.prices import last_close_date
from highwater.sources.tables import read_table

PULLBACKS = (5, 10, 20)


def _is_high() -> Column:
    return F.col(FLAG) == "y"


# Waiting for a pull-back


def pullback_outcomes(series: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS, pullbacks: Sequence[int] = PULLBACKS) -> DataFrame:
    """Per new-high entry: the return of buying at once and of waiting for each pull-back.

    Columns: ``by``, trade_date, then per horizon N ``nowN`` (NULL without a
    return) and per pull-back P ``waitN_P``: from the first later close at least P%
    below the high of its own day, if that day comes before the exit, else NULL.
    The next such day is carried backwards through the series. After a new high it
    is always one whose day before was not low enough: only these days and the
    entries are sorted again.
    """
    backwards = Window.partitionBy(*by).orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    day = F.struct("trade_date", F.col("close_price").alias("close"))
    low_enough = lambda close, high, p: F.coalesce(F.col(close) * 100 <= F.col(high) * (100 - p), F.lit(False))
    falls = {p: low_enough("close_price", HIGH, p) & ~low_enough("prev_close", PREV_HIGH, p) for p in pullbacks}
    series = series.withColumn("prev_close", F.lag("close_price").over(series_window(by)))
    swept = sweep_series(series, by, horizons, keep=["prev_close"]).where(reduce(or_, falls.values(), _is_high()))
    swept = swept.select("*", *[F.last(F.when(fall, day), ignorenulls=True).over(backwards).alias(f"next{p}") for p, fall in falls.items()])
    entries = entry_date_filter(swept, START_DATE).where(_is_high())
    out = []
    for n in horizons:
        exit_date, exit_price = F.col(f"h{n}.exit_date"), F.when(horizon_finished(n), F.col(f"h{n}.exit_price"))
        out.append(relative_return(F.col("close_price"), exit_price).alias(f"now{n}"))
        for p in pullbacks:
            bought = F.when(F.col(f"next{p}.trade_date") < exit_date, F.col(f"next{p}.close"))
            out.append(relative_return(bought, exit_price).alias(f"wait{n}_{p}"))
    return entries.select(*by, "trade_date", *out)


def pullback_wait_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, horizon and pull-back: new-high entries, how many could be bought lower, and both mean returns.

    A waiter who never gets the pull-back before the exit earns 0.
    """
    outcomes = pullback_outcomes(panel_series(spark, tables_dir), BY)
    sums = []
    for n in HORIZONS:
        now = F.col(f"now{n}")
        sums += sum_and_count(now, f"now{n}")
        for p in PULLBACKS:
            wait = F.when(now.isNotNull(), F.col(f"wait{n}_{p}"))
            sums += sum_and_count(wait, f"wait{n}_{p}")
            sums.append(F.count_if(F.coalesce(wait, F.lit(0)) > now).alias(f"won{n}_{p}_n"))
    pooled = reports.rollup_sums(outcomes.groupBy(*BY).agg(*sums), instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"])
    rows = [
        F.struct(
            F.lit(n).alias("horizon"),
            F.lit(p).alias("pullback_percent"),
            F.col(f"now{n}_n").alias("entries"),
            F.col(f"wait{n}_{p}_n").alias("pulled_back"),
            F.col(f"won{n}_{p}_n").alias("wait_won"),
            mean_from(f"now{n}").alias("buy_now_mean"),
            exact_mean(F.coalesce(f"wait{n}_{p}_sum", F.lit(0)), F.col(f"now{n}_n")).alias("wait_mean"),
        )
        for n in HORIZONS
        for p in PULLBACKS
    ]
    return pooled.select("exchange_code", F.inline(F.array(*rows))).where("entries > 0")


# New highs against other days


def gap_test(returns: DataFrame, group: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per group and horizon: mean return of new-high entries minus that of other days, with its standard error.

    ``returns`` has ``group``, trade_date, is_new_high_yn and yrN_gain_percent.
    Holding periods of N years overlap, so returns of days less than 365·N apart
    are taken as correlated, the more the closer they are. The weighted sum over all
    such pairs of days equals the sum of squared totals over every window of
    365·N days, divided by its length. The total only changes when a day enters or
    leaves the window: no pairs are formed.
    """
    daily = returns.groupBy(group, "trade_date").agg(
        *[a for n in horizons for a in (*sum_and_count(F.when(_is_high(), F.col(f"yr{n}_gain_percent")), f"high{n}"), *sum_and_count(F.when(~_is_high(), F.col(f"yr{n}_gain_percent")), f"other{n}"))]
    )
    fields = ("high_sum", "high_n", "other_sum", "other_n")
    part = lambda n, f: F.col(f.replace("_", f"{n}_")).alias(f)
    daily = daily.select(group, "trade_date", F.inline(F.array(*[F.struct(F.lit(n).alias("horizon"), *[part(n, f) for f in fields]) for n in horizons])))

    # A group has one row per calendar day and horizon from here on.
    all_days = Window.partitionBy(group, "horizon")
    days = daily.select("*", *[F.sum(f).over(all_days).alias(f"all_{f}") for f in fields]).where("all_high_n > 0 AND all_other_n > 0")
    share = lambda kind: (F.coalesce(f"{kind}_sum", F.lit(0)).cast("double") - F.col(f"{kind}_n") * F.col(f"all_{kind}_sum").cast("double") / F.col(f"all_{kind}_n")) / F.col(f"all_{kind}_n")
    length = F.col("horizon") * 365
    enters = F.struct(F.col("trade_date").alias("at"), F.col("z").alias("change"))
    leaves = F.struct(F.date_add("trade_date", length).alias("at"), (-F.col("z")).alias("change"))
    totals = [f"all_{f}" for f in fields]
    steps = days.withColumn("z", share("high") - share("other")).select(group, "horizon", *totals, F.inline(F.array(enters, leaves)))
    steps = steps.groupBy(group, "horizon", *totals, "at").agg(F.sum("change").alias("change"))
    in_order = all_days.orderBy("at")
    steps = steps.select("*", F.sum("change").over(in_order).alias("total"), F.datediff(F.lead("at").over(in_order), "at").alias("days"))
    found = steps.groupBy(group, "horizon", *totals).agg(F.sqrt(F.sum(F.col("total") * F.col("total") * F.col("days")) / length).alias("error"))
    a, b = (F.col(f"all_{kind}_n").cast("decimal(18,0)") for kind in ("high", "other"))
    crossed = (F.col("all_high_sum") * b - F.col("all_other_sum") * a).cast("decimal(38,4)")
    return found.select(
        group,
        "horizon",
        F.col("all_high_n").alias("new_highs"),
        F.col("all_other_n").alias("other_days"),
        exact_mean(crossed, a * b).alias("gap"),
        F.when(F.col("error") < 1e-9, 0.0).otherwise(F.col("error")).alias("std_error"),
    )


def new_high_gap_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap test over the pooled entries of each exchange."""
    returns = panel_returns(spark, tables_dir).select(*BY, "trade_date", FLAG, *[f"yr{n}_gain_percent" for n in HORIZONS])
    return gap_test(returns.join(instrument_attributes(spark, tables_dir), BY), "exchange_code")


# What was known at the time


def point_in_time_high_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange: new highs in hindsight and as known each evening, and the mean returns of the known ones."""
    feed = read_table(spark, tables_dir, "daily_closes")
    known = known_new_highs(feed, "instrument_id").where(_is_high()).select(*BY, "trade_date", F.lit(True).alias("known"))
    entries = panel_returns(spark, tables_dir).join(known, [*BY, "trade_date"], "left")
    sums = [F.count_if(_is_high()).alias("final_n"), F.count("known").alias("known_n"), F.count_if(_is_high() & F.col("known").isNotNull()).alias("both_n")]
    for n in HORIZONS:
        sums += sum_and_count(F.when(F.col("known"), F.col(f"yr{n}_gain_percent")), f"yr{n}")
    pooled = reports.rollup_sums(entries.groupBy(*BY).agg(*sums), instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"])
    return pooled.select(
        "exchange_code",
        F.col("final_n").alias("final_highs"),
        F.col("known_n").alias("known_highs"),
        F.col("both_n").alias("confirmed_highs"),
        *[mean_from(f"yr{n}").alias(f"yr{n}_gain_perc") for n in HORIZONS],
    )


# Entries cut off by a delisting


def delisting_bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, segment and horizon: the mean return without and with entries that a delisting cut off.

    Those entries end at the instrument's last close. Only entries that would
    have finished by the feed's last day count, and only delistings up to then.
    """
    latest = last_close_date(read_table(spark, tables_dir, "daily_closes"), "instrument_id")
    to_the_end = series_window(BY).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    series = panel_series(spark, tables_dir, whole=True).withColumn("last_close", F.last("close_price", ignorenulls=True).over(to_the_end))
    entries = entry_date_filter(sweep_series(series, BY, keep=["last_close"]), START_DATE).crossJoin(F.broadcast(latest))
    sums = [F.max("latest").alias("latest")]
    for n in HORIZONS:
        due = F.col("trade_date") <= plus_years(F.col("latest"), -n)
        ordinary = return_units(F.col("close_price"), F.when(horizon_finished(n), F.col(f"h{n}.exit_price")))
        closing = return_units(F.col("close_price"), F.when(~horizon_finished(n) & due, F.col("last_close")))
        for name, value in (("ordinary", ordinary), ("closing", closing)):
            sums += sum_and_count(value, f"{name}_all{n}", whole=True) + sum_and_count(F.when(_is_high(), value), f"{name}_new{n}", whole=True)
    per_instrument = entries.groupBy(*BY).agg(*sums).join(read_table(spark, tables_dir, "instruments").select(*BY, "delisted_on"), BY)
    gone = F.col("delisted_on") <= F.col("latest")
    kept = [F.when(gone, F.col(c)).otherwise(0).alias(c) if c.startswith("closing") else c for c in per_instrument.columns if c not in ("latest", "delisted_on")]
    pooled = reports.rollup_sums(per_instrument.select(*kept), instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"])
    either = lambda part: F.coalesce(f"ordinary_{part}", F.lit(0)) + F.coalesce(f"closing_{part}", F.lit(0))
    rows = [
        F.struct(
            F.lit(segment).alias("segment"),
            F.lit(n).alias("horizon"),
            F.col(f"ordinary_{which}{n}_n").alias("returns"),
            F.col(f"closing_{which}{n}_n").alias("delisted_returns"),
            mean_from(f"ordinary_{which}{n}").alias("gain_perc"),
            exact_mean(either(f"{which}{n}_sum"), either(f"{which}{n}_n")).alias("gain_perc_with_delisted"),
        )
        for segment, which in ((reports.ALL_TRADES, "all"), (reports.NEW_HIGH_TRADES, "new"))
        for n in HORIZONS
    ]
    return pooled.select("exchange_code", F.inline(F.array(*rows)))


# Waiting to regain the entry price


def drawdown_recovery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and entry day from 1998-01-01: when its close was first undercut, and the trading days until it was regained."""
    flagged = flag_new_highs(index_series(spark, tables_dir), INDEX_BY).select(*INDEX_BY, "trade_date", "close_price", FLAG)
    return entry_date_filter(price_recoveries(flagged, INDEX_BY), START_DATE)
