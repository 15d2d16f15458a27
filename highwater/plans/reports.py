"""Reports over per-entry forward returns: means, yearly means and medians by segment.

Every report takes the forward-returns table and the columns to group by
(an index, an instrument, an exchange, a sector, ...). Segments compare all
entry days with the subset that set a new high.

Means are one ``groupBy`` with partial aggregation of exact decimal sums and
counts, so a hot group costs no more than any other; both segments come from
the same pass and are stacked afterwards. Medians use the histogram rank
operators of ``highwater.operators.quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.arithmetic import mean_from, sum_and_count
from highwater.functions.dates import entry_year
from highwater.operators.quantiles import (
    approx_rank_median,
    join_on_keys,
    percent_rank_table,
    rank_median,
    series_rank_median,
)
from highwater.operators.series import FLAG, ORDINAL
from highwater.plans.forward import HORIZONS

ALL_TRADES = "all_trades"
NEW_HIGH_TRADES = "new_high_trades"
# The median report names the all-days segment in the singular.
ALL_TRADE = "all_trade"


def _ret(n: int) -> Column:
    return F.col(f"yr{n}_gain_percent")


def _is_new_high() -> Column:
    return F.col(FLAG) == "y"


def label_segment(returns: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Selects ``cols`` behind a constant ``segment`` column."""
    return returns.select(F.lit(label).alias("segment"), *cols)


def segment_union(returns: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All entries as 'all_trades' stacked with new-high entries as 'new_high_trades' (a new high appears twice)."""
    return label_segment(returns, ALL_TRADES, cols).unionByName(
        label_segment(returns.where(_is_new_high()), NEW_HIGH_TRADES, cols)
    )


def segment_sums(
    returns: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    yearly: bool = False,
    all_: bool = True,
    new: bool = True,
    entry_counts: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Exact partial sums and counts per group (and entry year when ``yearly``).

    Columns ``allN_sum``/``allN_n`` over all entries and ``newN_sum``/``newN_n``
    over new-high entries; with ``entry_counts`` also ``entries_n`` and
    ``highs_n``, the entry days and the new-high days among them. Sums and
    counts merge by addition, so they can be rolled up to coarser groups with
    ``rollup_sums`` before the means are finished. ``whole`` says that
    ``returns`` holds whole ten-thousandths; sums and means are the same.
    """
    aggs = []
    if entry_counts:
        aggs += [F.count(F.lit(1)).alias("entries_n"), F.count(F.when(_is_new_high(), F.lit(1))).alias("highs_n")]
    for n in horizons:
        if all_:
            aggs += sum_and_count(_ret(n), f"all{n}", whole)
        if new:
            aggs += sum_and_count(F.when(_is_new_high(), _ret(n)), f"new{n}", whole)
    keys = [F.col(k) for k in by]
    if yearly:
        keys.append(entry_year("trade_date").alias("trade_year"))
    return returns.groupBy(*keys).agg(*aggs)


def rollup_sums(sums: DataFrame, mapping: DataFrame, key: str, to_by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Re-groups partial sums from ``key`` to the coarser ``to_by`` given by ``mapping`` (key -> to_by).

    The inner join drops keys without a mapping; ``extra`` grouping columns
    (such as the entry year) are kept. Columns ending in ``_sum`` or ``_n``
    add up; columns ending in ``_worst`` keep their minimum.
    """
    measures = [F.sum(c).alias(c) for c in sums.columns if c.endswith("_sum") or c.endswith("_n")]
    measures += [F.min(c).alias(c) for c in sums.columns if c.endswith("_worst")]
    return sums.join(mapping.select(key, *to_by), key).groupBy(*to_by, *extra).agg(*measures)


def finish_segment_means(sums: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Two rows per group from ``segment_sums``: 'all_trades' and 'new_high_trades' with yrN_gain_perc."""
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("segment"),
                *[mean_from(f"{prefix}{n}").alias(f"yr{n}_gain_perc") for n in horizons],
            )
            for label, prefix in ((ALL_TRADES, "all"), (NEW_HIGH_TRADES, "new"))
        ]
    )
    return sums.select(*by, F.inline(rows))


def finish_yearly_report(sums: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per group and year from yearly ``segment_sums``: all-entry and new-high means side by side."""
    cols = []
    for n in horizons:
        cols += [
            mean_from(f"all{n}").alias(f"all_trades_yr{n}_gain_perc"),
            mean_from(f"new{n}").alias(f"new_high_trades_yr{n}_gain_perc"),
        ]
    return sums.select(*by, "trade_year", *cols)


def mean_returns(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean return per group and horizon over all entries: ``by``, yrN_gain_perc…"""
    sums = segment_sums(returns, by, horizons, new=False)
    return sums.select(*by, *[mean_from(f"all{n}").alias(f"yr{n}_gain_perc") for n in horizons])


def segment_mean_report(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS, whole: bool = False) -> DataFrame:
    """Two rows per group, 'all_trades' and 'new_high_trades', with yrN_gain_perc means.

    The new-high row exists even when the group has no new high (NULL means).
    """
    return finish_segment_means(segment_sums(returns, by, horizons, whole=whole), by, horizons)


def yearly_mean_returns(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean return of all entries per group, entry year and horizon."""
    sums = segment_sums(returns, by, horizons, yearly=True, new=False)
    return sums.select(*by, "trade_year", *[mean_from(f"all{n}").alias(f"yr{n}_gain_perc") for n in horizons])


def conditional_mean_returns(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean return of new-high entries per group and entry year; NULL for a year without any."""
    sums = segment_sums(returns, by, horizons, yearly=True, all_=False)
    return sums.select(
        *by, "trade_year", *[mean_from(f"new{n}").alias(f"new_high_trades_yr{n}_gain_perc") for n in horizons]
    )


def yearly_report(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per group and entry year, side by side: all-entry and new-high mean for each horizon."""
    return finish_yearly_report(segment_sums(returns, by, horizons, yearly=True), by, horizons)


def ordered_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sorts a finished report ascending by ``keys``, NULLs last; the order is part of the result."""
    return report.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def segment_returns_long(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per entry, segment and horizon: ``by``, segment, horizon, value.

    Every entry is in 'all_trade'; new-high entries are also in 'new_high_trades'.
    """
    items = []
    for label, member in ((ALL_TRADE, F.lit(True)), (NEW_HIGH_TRADES, _is_new_high())):
        for n in horizons:
            item = F.struct(F.lit(label).alias("segment"), F.lit(n).alias("horizon"), _ret(n).alias("value"))
            items.append(F.when(member, item))
    # A non-member item is a NULL struct, which ``inline`` turns into a row of
    # NULLs; ``segment`` is never NULL otherwise, so that row is dropped.
    return returns.select(*by, F.inline(F.array(*items))).where(F.col("segment").isNotNull())


def _wide_medians(medians: DataFrame, by: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    return medians.groupBy(*by, "segment").agg(
        *[F.max(F.when(F.col("horizon") == n, F.col("median"))).alias(f"yr{n}_median_gain") for n in horizons]
    )


def _medians(long: DataFrame, keys: Sequence[str], nulls: str, within_series: bool) -> DataFrame:
    median = series_rank_median if within_series else rank_median
    return median(long, keys, "value", "median", nulls)


def segment_median_report(
    returns: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    nulls: str = "count",
    within_series: bool = False,
) -> DataFrame:
    """Rank median per group and segment ('all_trade', 'new_high_trades'): ``by``, segment, yrN_median_gain…

    ``nulls="count"`` ranks NULL returns last and counts them, as the median
    of the analysis does; ``nulls="drop"`` gives the lower median of the
    non-NULL returns. An empty segment has no row. ``within_series`` says
    that ``by`` is the series key, so every group is bounded by one series'
    length and a window over it is safe; pooled groups use the histogram.
    """
    long = segment_returns_long(returns, by, horizons)
    medians = _medians(long, [*by, "segment", "horizon"], nulls, within_series)
    return _wide_medians(medians, by, horizons)


def median_tables(
    returns: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    nulls: str = "count",
    within_series: bool = False,
) -> dict[int, DataFrame]:
    """One median table per horizon: ``by``, segment, yrN_median_gain (``within_series`` as above)."""
    long = segment_returns_long(returns, by, horizons)
    medians = _medians(long, [*by, "segment", "horizon"], nulls, within_series)
    return {
        n: medians.where(F.col("horizon") == n).select(*by, "segment", F.col("median").alias(f"yr{n}_median_gain"))
        for n in horizons
    }


def segment_join(tables: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Inner-joins per-horizon median tables on ``by`` and segment into one wide row."""
    keys = [*by, "segment"]
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, keys, "inner")
    return out


def approx_segment_median_report(
    returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS, accuracy: int = 10000
) -> DataFrame:
    """As ``segment_median_report`` (NULLs counted), from a quantile sketch with rank error n/accuracy."""
    long = segment_returns_long(returns, by, horizons)
    medians = approx_rank_median(long, [*by, "segment", "horizon"], "value", "median", accuracy)
    return _wide_medians(medians, by, horizons)


def return_percent_rank(
    returns: DataFrame,
    by: Sequence[str],
    horizons: Sequence[int] = HORIZONS,
    within_series: bool = False,
    keep_returns: bool = False,
) -> DataFrame:
    """Per entry, the percent rank of each horizon's return within its group: ``by``, trade_date, yrN_percentile…

    With ``keep_returns`` the yrN_gain_percent columns stay beside their
    ranks. ``within_series`` says that ``by`` is the series key: each group
    then holds at most one entry per day, and Spark's ``percent_rank()``
    window ranks it inside the partitioning the returns already have. Pooled
    groups are ranked from the two-level histogram and joined back by value.
    """
    rets = [f"yr{n}_gain_percent" for n in horizons]
    if within_series:
        ranks = [
            F.percent_rank().over(Window.partitionBy(*by).orderBy(_ret(n).asc_nulls_last())).alias(f"yr{n}_percentile")
            for n in horizons
        ]
        out = returns.select(*by, "trade_date", *rets, *ranks)
    else:
        out = returns.select(*by, "trade_date", *rets)
        for n in horizons:
            table = percent_rank_table(out, by, f"yr{n}_gain_percent", f"yr{n}_percentile")
            out = join_on_keys(out, table, [*by, f"yr{n}_gain_percent"])
    return out.select(*by, "trade_date", *(rets if keep_returns else []), *[f"yr{n}_percentile" for n in horizons])


def rank_filter(ranked: DataFrame, column: str, q: float = 0.5) -> DataFrame:
    """Rows whose percent rank ``column`` is at most ``q``."""
    return ranked.where(F.col(column) <= q)


def drawdown_sums(drawdowns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Partial drawdown aggregates per group from ``forward_drawdowns``.

    Per horizon N and segment prefix (``all``, ``new``): ``{p}N_sum`` and
    ``{p}N_n`` for the mean, ``{p}N_worst`` for the deepest drawdown. All
    three merge across groups (sums add, worst takes the minimum), so they
    roll up with ``rollup_sums``.
    """
    aggs = []
    for prefix, member in (("all", F.lit(True)), ("new", _is_new_high())):
        for n in horizons:
            value = F.when(member, F.col(f"yr{n}_drawdown"))
            aggs += sum_and_count(value, f"{prefix}{n}")
            aggs.append(F.min(value).alias(f"{prefix}{n}_worst"))
    return drawdowns.groupBy(*by).agg(*aggs)


def finish_drawdown_report(sums: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Two rows per group from ``drawdown_sums``: yrN_mean_drawdown and yrN_worst_drawdown per segment."""
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("segment"),
                *[
                    col
                    for n in horizons
                    for col in (
                        mean_from(f"{prefix}{n}").alias(f"yr{n}_mean_drawdown"),
                        F.col(f"{prefix}{n}_worst").alias(f"yr{n}_worst_drawdown"),
                    )
                ],
            )
            for label, prefix in ((ALL_TRADES, "all"), (NEW_HIGH_TRADES, "new"))
        ]
    )
    return sums.select(*by, F.inline(rows))


def drawdown_report(drawdowns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Two rows per group, 'all_trades' and 'new_high_trades': mean and worst drawdown per horizon.

    Takes the output of ``forward_drawdowns``. ``yrN_mean_drawdown`` is the
    exact 8-place mean of the entries' drawdowns, ``yrN_worst_drawdown`` the
    deepest one; entries without a drawdown (NULL) are skipped. One
    aggregation with partial sums, like the mean report.
    """
    return finish_drawdown_report(drawdown_sums(drawdowns, by, horizons), by, horizons)


def new_high_runs(returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Runs of consecutive new-high rows of each series, with the returns after each run's last day.

    Takes forward returns over the full history (no start date), since a run
    is a stretch of consecutive rows of the series. Rows of one run share
    ``row_number`` minus the running count of new highs, so one window pass
    and one aggregation find all runs; both reuse the series partitioning.
    Columns: ``by``, run_start, run_end, run_days, yrN_gain_percent of the
    entry on run_end.
    """
    w = Window.partitionBy(*by).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    island = F.col(ORDINAL) - F.count(F.when(_is_new_high(), F.lit(1))).over(w)
    marked = returns.select(*by, "trade_date", ORDINAL, FLAG, *[_ret(n) for n in horizons], island.alias("_run"))
    last = F.max_by(F.struct(*[_ret(n) for n in horizons]), F.col("trade_date"))
    runs = marked.where(_is_new_high()).groupBy(*by, "_run").agg(
        F.min("trade_date").alias("run_start"),
        F.max("trade_date").alias("run_end"),
        F.count(F.lit(1)).alias("run_days"),
        last.alias("_last"),
    )
    return runs.select(*by, "run_start", "run_end", "run_days", *[F.col(f"_last.yr{n}_gain_percent") for n in horizons])


def streak_sums(runs: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Partial aggregates per group and run length: ``runs_n`` and exact sums and counts of the returns after each run."""
    aggs = [F.count(F.lit(1)).alias("runs_n")]
    for n in horizons:
        aggs += sum_and_count(_ret(n), f"all{n}")
    return runs.groupBy(*by, "run_days").agg(*aggs)


def finish_streak_report(sums: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per group and run length from ``streak_sums``: runs and yrN_gain_perc."""
    return sums.select(
        *by, "run_days", F.col("runs_n").alias("runs"), *[mean_from(f"all{n}").alias(f"yr{n}_gain_perc") for n in horizons]
    )


def streak_report(runs: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per group and run length: the number of runs and the mean return after their last day."""
    return finish_streak_report(streak_sums(runs, by, horizons), by, horizons)
