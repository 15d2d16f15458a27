"""Forward returns: what an entry on each day earned after 1, 3 and 5 years.

For every row of a price series (the entry) this computes the running high,
the new-high flag and the ordinal, matches the exit row of each horizon with
a backward as-of search, censors horizons that have not finished by the end
of the series, and derives gain and return.

All of it runs in one window pass per series, in date order. A frame that ends
N years after the row holds every price up to the target, so its last row is
the as-of match and its row count the exit's ordinal. All frames start at the
series' first row: Spark extends them from row to row and never recomputes
them. The only shuffles are the latest-revision ``groupBy`` upstream and the
window's repartition by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.arithmetic import RETURN, absolute_gain, relative_return, return_units
from highwater.functions.dates import lookback_start, plus_years
from highwater.operators.series import FLAG, HIGH, ORDINAL, PREV_HIGH, entry_date_filter, new_high_flag, series_window
from highwater.operators.span_min import AFTER, BEHIND, span_levels, span_min, with_sparse_minima

HORIZONS = (1, 3, 5)
TOLERANCE_DAYS = 10
START_DATE = "1998-01-01"


def sweep_series(
    series: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    tolerance_days: int = TOLERANCE_DAYS,
    lows: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per series row with flags, ordinal, the series' last date and per-horizon exits.

    ``series`` holds ``by``, ``trade_date`` and ``close_price``, with one row
    per series and date. Output columns: ``by``, ``trade_date``,
    ``close_price``, the running high, previous high, ``is_new_high_yn``,
    ``row_number``, ``last_date`` and, per horizon N, a struct ``hN`` with
    ``target``, ``exit_date``, ``exit_row_number`` and ``exit_price``
    (uncensored; NULL fields when no row lies in the tolerance window).

    With ``lows`` each ``hN`` also holds ``low``: the lowest non-NULL close
    over the rows after the entry up to and including the matched exit row.
    The span minima come from a sparse table built in the same series window
    (see ``highwater.operators.span_min``): a row carries the minima that start
    after it, and the as-of match brings those that end at the exit row.

    ``keep`` names further columns of ``series`` to pass on. Spark computes
    windows over the series that they hold in the same pass as its own.
    """
    by = list(by)
    lows_from = [AFTER, BEHIND] if lows else []
    if lows:
        # A span (entry, target] holds at most one row per calendar day.
        series = with_sparse_minima(series.select(*by, "trade_date", "close_price", *keep), by, "close_price", span_levels(366 * max(horizons)))
    upto = series_window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = series_window(by).rowsBetween(Window.unboundedPreceding, -1)
    whole = series_window(by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keys = ", ".join(f"`{c}`" for c in by)

    def until(value: str, years: int) -> Column:
        """``value`` over all rows of the series dated up to ``years`` after the row."""
        return F.expr(f"{value} OVER (PARTITION BY {keys} ORDER BY trade_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {years} YEAR FOLLOWING)")

    latest = {"date": "last(trade_date)", "close": "last(close_price)", "row": "count(*)"} | ({"behind": f"last({BEHIND})"} if lows else {})
    swept = series.select(
        *by,
        "trade_date",
        "close_price",
        F.max("close_price").over(upto).alias(HIGH),
        F.max("close_price").over(before).alias(PREV_HIGH),
        F.count("*").over(upto).alias(ORDINAL),
        F.max("trade_date").over(whole).alias("last_date"),
        *[until(value, n).alias(f"h{n}_{name}") for n in horizons for name, value in latest.items()],
        *lows_from,
        *keep,
    )

    def exit_of(n: int) -> Column:
        target, date, close, row = plus_years("trade_date", n), *(F.col(f"h{n}_{name}") for name in ("date", "close", "row"))
        # The target is at most 366 days a year away: exits of most rows are settled without calendar arithmetic.
        matched = (date >= F.date_add("trade_date", 366 * n - tolerance_days)) | (date >= lookback_start(target, tolerance_days))
        fields = {"exit_date": date, "exit_row_number": row, "exit_price": close}
        if lows:
            held = row - F.col(ORDINAL)
            fields["low"] = F.when(held >= 1, span_min(F.col(AFTER), F.col(f"h{n}_behind"), held)).otherwise(close)
        return F.struct(target.alias("target"), *[F.when(matched, value).alias(name) for name, value in fields.items()])

    return swept.select(
        *by,
        "trade_date",
        "close_price",
        HIGH,
        PREV_HIGH,
        new_high_flag(F.col(HIGH), F.col(PREV_HIGH)).alias(FLAG),
        ORDINAL,
        "last_date",
        *[exit_of(n).alias(f"h{n}") for n in horizons],
        *keep,
    )


def horizon_cutoff(last_date: Column, years: int | Column) -> Column:
    """Last entry date whose horizon has finished: the series' last date minus the horizon."""
    if isinstance(years, int):
        return plus_years(last_date, -years)
    return F.add_months(last_date, years * -12)


def horizon_finished(years: int) -> Column:
    """True where the horizon of a swept row has finished by the end of its series.

    That is certain 366 days a year before the last date: only later rows need calendar arithmetic.
    """
    entry, last_date = F.col("trade_date"), F.col("last_date")
    return (F.datediff(last_date, entry) >= 366 * years) | (entry <= horizon_cutoff(last_date, years))


def forward_returns(
    series: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    tolerance_days: int = TOLERANCE_DAYS,
    start_date: str | None = START_DATE,
    whole: bool = False,
) -> DataFrame:
    """Per entry day: flag, ordinal and, per horizon, target, exit ordinal, exit close, gain and return.

    Columns: ``by``, trade_date, close_price, max_close_price_to_date,
    prev_day_max_close_price_to_date, is_new_high_yn, trade_dt_plus_Nyr…,
    row_number, yrN_row_number…, then per horizon yrN_close_price,
    yrN_gain_dollars, yrN_gain_percent. Exit ordinals are never censored;
    exit close, gain and return are NULL for an entry dated after the
    series' last date minus N years. Entries before ``start_date`` are dropped
    after highs, ordinals and cutoffs have seen the whole history.

    With ``whole``, the closes in ``series`` are whole cents. So are all prices
    and gains then, and returns are whole ten-thousandths. Work that only adds up
    returns takes them so: longs are far cheaper than decimals in every step.
    """
    swept = entry_date_filter(sweep_series(series, by, horizons, tolerance_days), start_date)
    gain_of, return_of = (lambda entry, exit_: exit_ - entry, return_units) if whole else (absolute_gain, relative_return)
    per_horizon = []
    for n in horizons:
        open_ = horizon_finished(n)
        # Prices, not results, are blanked: Spark shares common parts only of expressions that every row evaluates.
        entry, exit_price = F.when(open_, F.col("close_price")), F.when(open_, F.col(f"h{n}.exit_price"))
        per_horizon += [
            exit_price.alias(f"yr{n}_close_price"),
            gain_of(entry, exit_price).alias(f"yr{n}_gain_dollars"),
            return_of(entry, exit_price).alias(f"yr{n}_gain_percent"),
        ]
    return swept.select(
        *by,
        "trade_date",
        "close_price",
        HIGH,
        PREV_HIGH,
        FLAG,
        *[F.col(f"h{n}.target").alias(f"trade_dt_plus_{n}yr") for n in horizons],
        ORDINAL,
        *[F.col(f"h{n}.exit_row_number").alias(f"yr{n}_row_number") for n in horizons],
        *per_horizon,
    )


def resume_returns(returns: DataFrame, earlier: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """``forward_returns`` of the later part of each series, completed by the closes before that part.

    Exits lie after their entries, so the earlier closes only raise the running
    highs and move the ordinals: their maximum and number per series suffice.
    """
    before = earlier.groupBy(*by).agg(F.max("close_price").alias("_high"), F.count(F.lit(1)).alias("_rows"))
    high, prev_high = F.greatest(HIGH, "_high"), F.greatest(PREV_HIGH, "_high")
    completed = {HIGH: high, PREV_HIGH: prev_high, FLAG: new_high_flag(high, prev_high)}
    completed |= {c: F.col(c) + F.coalesce("_rows", F.lit(0)) for c in (ORDINAL, *[f"yr{n}_row_number" for n in horizons])}
    return returns.join(before, list(by), "left").select(*[completed.get(c, F.col(c)).alias(c) for c in returns.columns])


def forward_returns_long(
    series: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    tolerance_days: int = TOLERANCE_DAYS,
    start_date: str | None = START_DATE,
    censor: bool = True,
) -> DataFrame:
    """One row per entry and horizon: target, matched exit, gain, return and censoring.

    Columns: ``by``, trade_date, horizon, close_price, is_new_high_yn,
    target_date, exit_date, exit_row_number, exit_price, gain, return,
    censored, last_date. When censored (and ``censor`` is on), exit_price,
    gain and return are NULL while exit_date and exit_row_number stay.
    """
    swept = entry_date_filter(sweep_series(series, by, horizons, tolerance_days), start_date)
    items = [
        F.struct(
            F.lit(n).alias("horizon"),
            F.col(f"h{n}.target").alias("target_date"),
            F.col(f"h{n}.exit_date").alias("exit_date"),
            F.col(f"h{n}.exit_row_number").alias("exit_row_number"),
            F.col(f"h{n}.exit_price").alias("raw_exit_price"),
            (F.col("trade_date") > horizon_cutoff(F.col("last_date"), n)).alias("censored"),
        )
        for n in horizons
    ]
    long = swept.select(*by, "trade_date", "close_price", FLAG, "last_date", F.inline(F.array(*items)))
    open_ = ~F.col("censored") if censor else F.lit(True)
    close = F.col("close_price")
    return long.select(
        *by,
        "trade_date",
        "horizon",
        "close_price",
        FLAG,
        "target_date",
        "exit_date",
        "exit_row_number",
        F.when(open_, F.col("raw_exit_price")).alias("exit_price"),
        F.when(open_, absolute_gain(close, F.col("raw_exit_price"))).alias("gain"),
        F.when(open_, relative_return(close, F.col("raw_exit_price"))).alias("return"),
        "censored",
        "last_date",
    )


def forward_drawdowns(
    series: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    tolerance_days: int = TOLERANCE_DAYS,
    start_date: str | None = START_DATE,
) -> DataFrame:
    """Per entry day: the lowest close while the position is held, and the drawdown to it.

    The holding period of horizon N runs from the day after the entry through
    the matched exit row. Columns: ``by``, trade_date, close_price,
    is_new_high_yn, then per horizon ``yrN_low_price`` (lowest non-NULL close
    in the period, the exit included) and ``yrN_drawdown``: the fall from the
    entry close to that low as a fraction, rounded half away from zero to 4
    places, 0 when no close fell below the entry. Both are NULL wherever the
    horizon's return is: a censored or unmatched horizon, or a NULL entry or
    exit close. Highs use the full history; entries before ``start_date`` are
    dropped afterwards.
    """
    swept = entry_date_filter(sweep_series(series, by, horizons, tolerance_days, lows=True), start_date)
    close = F.col("close_price")
    per_horizon = []
    for n in horizons:
        h = F.col(f"h{n}")
        held = (
            ~(F.col("trade_date") > horizon_cutoff(F.col("last_date"), n))
            & close.isNotNull()
            & h["exit_price"].isNotNull()
        )
        per_horizon += [
            F.when(held, h["low"]).alias(f"yr{n}_low_price"),
            F.when(held, F.least(relative_return(close, h["low"]), F.lit(0).cast(RETURN))).alias(f"yr{n}_drawdown"),
        ]
    return swept.select(*by, "trade_date", "close_price", FLAG, *per_horizon)
