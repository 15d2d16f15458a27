"""Jobs over the benchmark index levels: each step of the analysis, and the reports.

Every function takes a Spark session and the folder holding the feed tables
and returns a DataFrame. The index history is cleaned first (latest revision
per index and day) and each index is a separate series; reports are per
index. Defaults follow the analysis: horizons of 1, 3 and 5 years, a 10-day
backward exit tolerance and entries from 1998-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.functions.arithmetic import absolute_gain, relative_return
from highwater.functions.dates import entry_year, lookback_start, plus_years
from highwater.operators.asof import asof_backward, band_join, latest_candidate
from highwater.operators.quantiles import rank_median
from highwater.operators.series import (
    FLAG,
    HIGH,
    ORDINAL,
    PREV_HIGH,
    entry_date_filter,
    flag_new_highs,
    new_high_filter,
    previous_high,
    running_high,
    trade_ordinal,
)
from highwater.plans import reports
from highwater.plans.forward import (
    HORIZONS,
    START_DATE,
    TOLERANCE_DAYS,
    forward_returns,
    forward_returns_long,
    horizon_cutoff,
)
from highwater.sources.prices import load_index_levels
from highwater.sources.tables import read_table, replace_table, run_scoped_path

BY = ["index_id"]


def index_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean index history as series rows: index_id, trade_date, close_price."""
    return load_index_levels(read_table(spark, tables_dir, "index_levels")).select(*BY, "trade_date", "close_price")


def index_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-entry forward returns of every index, entries from 1998-01-01."""
    return forward_returns(index_series(spark, tables_dir), BY)


# Loading and storing


def clean_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean index history, stored as table ``index_levels_clean`` (replaced) and read back."""
    clean = load_index_levels(read_table(spark, tables_dir, "index_levels"))
    return replace_table(clean, run_scoped_path(spark, "index_levels_clean", tables_dir))


def replace_clean_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the clean index history as a named table, replacing its contents, and reads it back."""
    clean = load_index_levels(read_table(spark, tables_dir, "index_levels"))
    return replace_table(clean, run_scoped_path(spark, "index_levels_replaced", tables_dir))


# Series steps


def index_running_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_high(index_series(spark, tables_dir), BY).select(*BY, "trade_date", "close_price", HIGH)


def index_previous_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_high(index_series(spark, tables_dir), BY).select(*BY, "trade_date", HIGH, PREV_HIGH)


def index_new_high_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_new_highs(index_series(spark, tables_dir), BY).select(*BY, "trade_date", FLAG)


def index_trade_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_ordinal(index_series(spark, tables_dir), BY).select(*BY, "trade_date", ORDINAL)


def index_entry_date_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags computed on the full history, then entries from 1998-01-01."""
    flagged = flag_new_highs(index_series(spark, tables_dir), BY)
    return entry_date_filter(flagged, START_DATE).select(*BY, "trade_date", "close_price", FLAG)


def index_horizon_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = index_series(spark, tables_dir)
    return series.select(
        *BY, "trade_date", *[plus_years("trade_date", n).alias(f"trade_dt_plus_{n}yr") for n in HORIZONS]
    )


def _per_horizon(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode(F.array(*[F.lit(n) for n in HORIZONS])).alias("horizon"))


def index_lookback_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _per_horizon(index_series(spark, tables_dir))
    target = F.add_months("trade_date", F.col("horizon") * 12)
    return rows.select(
        *BY,
        "trade_date",
        "horizon",
        target.alias("target_date"),
        lookback_start(target, TOLERANCE_DAYS).alias("window_start"),
    )


def _cutoffs(series: DataFrame) -> DataFrame:
    last = series.groupBy(*BY).agg(F.max("trade_date").alias("last_date"))
    return last.select(
        *BY, *[horizon_cutoff(F.col("last_date"), n).alias(f"max_trade_dt_{n}yr_out") for n in HORIZONS]
    )


def index_horizon_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index, the last entry date whose 1-, 3- and 5-year horizon has finished."""
    return _cutoffs(index_series(spark, tables_dir))


def index_attach_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with its index's three cutoffs (a join on the index key)."""
    series = index_series(spark, tables_dir)
    return series.select(*BY, "trade_date").join(_cutoffs(series), BY)


# Exit matching


def _ordinal_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_ordinal(index_series(spark, tables_dir), BY)


def index_band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index day paired with every day of its index in the 10 days up to one year later."""
    series = _ordinal_series(spark, tables_dir)
    entries = series.select(*BY, "trade_date", plus_years("trade_date", 1).alias("target"))
    pairs = band_join(entries, series, BY, "target", TOLERANCE_DAYS, candidate_cols=[ORDINAL])
    return pairs.select(*BY, "trade_date", "candidate_trade_date", "candidate_row_number").withColumnRenamed(
        "candidate_trade_date", "candidate_date"
    )


def index_latest_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal of the latest band-join candidate of each index day (one-year window)."""
    pairs = index_band_join(spark, tables_dir)
    return latest_candidate(pairs, [*BY, "trade_date"], "candidate_row_number", "yr1_row_number")


def _asof_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = _ordinal_series(spark, tables_dir)
    entries = _per_horizon(series.select(*BY, "trade_date", "close_price")).withColumn(
        "target_date", F.add_months("trade_date", F.col("horizon") * 12)
    )
    candidates = series.select(*BY, "trade_date", ORDINAL, "close_price")
    return asof_backward(
        entries, candidates, BY, "target_date", "trade_date", TOLERANCE_DAYS, payload=[ORDINAL, "close_price"]
    )


def index_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index day and horizon, the latest row of the index on or up to 10 days before the target."""
    exits = _asof_exits(spark, tables_dir)
    return exits.select(
        *BY,
        "trade_date",
        "horizon",
        F.col("exit_trade_date").alias("exit_date"),
        F.col("exit_row_number").alias("exit_row_number"),
        F.col("exit_close_price").alias("exit_price"),
    )


def exit_price_lookup(entries: DataFrame, prices: DataFrame, by: list[str], ordinals: dict[str, str]) -> DataFrame:
    """Left-joins the close of the row whose ordinal equals each entry ordinal column.

    ``ordinals`` maps an entry column holding an ordinal to the output name
    of the looked-up close.
    """
    out = entries
    for ordinal_col, name in ordinals.items():
        side = prices.select(*by, F.col(ORDINAL).alias(ordinal_col), F.col("close_price").alias(name))
        out = out.join(side, [*by, ordinal_col], "left")
    return out


def index_exit_price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index day, the close of the matched 1-, 3-, 5-year exit rows by ordinal, uncensored."""
    series = _ordinal_series(spark, tables_dir)
    exits = forward_returns(index_series(spark, tables_dir), BY, start_date=None)
    entries = exits.select(*BY, "trade_date", *[f"yr{n}_row_number" for n in HORIZONS])
    looked = exit_price_lookup(
        entries, series, BY, {f"yr{n}_row_number": f"yr{n}_close_price" for n in HORIZONS}
    )
    return looked.select(*BY, "trade_date", *[f"yr{n}_close_price" for n in HORIZONS])


def _uncensored_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forward_returns_long(index_series(spark, tables_dir), BY, start_date=None, censor=False)


def index_absolute_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _uncensored_long(spark, tables_dir)
    return long.select(*BY, "trade_date", "horizon", absolute_gain(F.col("close_price"), F.col("exit_price")).alias("gain"))


def index_relative_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _uncensored_long(spark, tables_dir)
    return long.select(
        *BY, "trade_date", "horizon", relative_return(F.col("close_price"), F.col("exit_price")).alias("return")
    )


def index_censor_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index day and horizon: the cutoff, whether the entry is censored, and the censored return."""
    long = _uncensored_long(spark, tables_dir)
    cutoff = F.add_months("last_date", F.col("horizon") * -12)
    return long.select(
        *BY,
        "trade_date",
        "horizon",
        cutoff.alias("cutoff"),
        "censored",
        F.when(~F.col("censored"), F.col("return")).alias("return"),
    )


# Forward returns


def index_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_returns(spark, tables_dir)


LONG_COLUMNS = ["trade_date", "horizon", FLAG, "target_date", "exit_date", "exit_price", "gain", "return", "censored"]


def index_long_horizon_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = forward_returns_long(index_series(spark, tables_dir), BY)
    return long.select(*BY, *LONG_COLUMNS)


def index_custom_horizon_returns(
    spark: SparkSession, tables_dir: str, horizons=(2, 10), tolerance_days: int = 5, start_date=None
) -> DataFrame:
    """Forward returns with user horizons (default 2 and 10 years), a 5-day tolerance and no start date."""
    long = forward_returns_long(index_series(spark, tables_dir), BY, horizons, tolerance_days, start_date)
    return long.select(*BY, *LONG_COLUMNS)


def index_entry_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_returns(spark, tables_dir).select(*BY, "trade_date", entry_year("trade_date").alias("trade_year"))


RETURN_COLUMNS = [f"yr{n}_gain_percent" for n in HORIZONS]


def index_label_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_segment(index_returns(spark, tables_dir), reports.ALL_TRADES, [*BY, "trade_date", *RETURN_COLUMNS])


def index_new_high_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_high_filter(index_returns(spark, tables_dir)).select(*BY, "trade_date", "close_price", *RETURN_COLUMNS)


def index_segment_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_union(index_returns(spark, tables_dir), [*BY, "trade_date", *RETURN_COLUMNS])


# Reports


def index_mean_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_returns(index_returns(spark, tables_dir), BY)


def index_yearly_mean_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_mean_returns(index_returns(spark, tables_dir), BY)


def index_conditional_mean_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conditional_mean_returns(index_returns(spark, tables_dir), BY)


def index_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_report(index_returns(spark, tables_dir), BY)


def index_ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly report, delivered in ascending index and year order."""
    return reports.ordered_report(index_yearly_report(spark, tables_dir), [*BY, "trade_year"])


def index_segment_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index: mean 1-, 3-, 5-year return of all entry days versus new-high days."""
    return reports.segment_mean_report(index_returns(spark, tables_dir), BY)


def index_return_percent_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_percent_rank(index_returns(spark, tables_dir), BY, within_series=True)


def index_rank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose 1-year return is at or below the 50th percent rank of their index."""
    returns = index_returns(spark, tables_dir)
    ranked = reports.return_percent_rank(returns, BY, horizons=(1,), within_series=True, keep_returns=True)
    return reports.rank_filter(ranked, "yr1_percentile", 0.5).select(*BY, "trade_date", "yr1_gain_percent", "yr1_percentile")


def index_rank_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and horizon, the rank median return over all entries, NULL returns counted."""
    returns = index_returns(spark, tables_dir)
    items = [F.struct(F.lit(n).alias("horizon"), F.col(f"yr{n}_gain_percent").alias("value")) for n in HORIZONS]
    long = returns.select(*BY, F.inline(F.array(*items)))
    return rank_median(long, [*BY, "horizon"], "value", "median_gain", "count")


def index_segment_median_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_median_report(index_returns(spark, tables_dir), BY, nulls="count", within_series=True)


def index_segment_median_report_nonnull(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_median_report(index_returns(spark, tables_dir), BY, nulls="drop", within_series=True)


def index_segment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-horizon median tables joined on index and segment into one wide row."""
    tables = reports.median_tables(index_returns(spark, tables_dir), BY, within_series=True)
    return reports.segment_join([tables[n] for n in HORIZONS], BY)


def full_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis end to end over the index levels.

    Stores the per-entry returns (every report then reads the stored copy,
    which also cuts the lineage), the yearly report, the segment mean report
    and one median table per horizon, each replacing its earlier contents,
    and returns the segment median report joined from the stored median tables.
    """
    root = run_scoped_path(spark, "full_report", tables_dir)
    returns = replace_table(index_returns(spark, tables_dir), f"{root}/forward_returns")
    replace_table(reports.yearly_report(returns, BY), f"{root}/yearly_report")
    replace_table(reports.segment_mean_report(returns, BY), f"{root}/segment_mean_report")
    medians = reports.median_tables(returns, BY, within_series=True)
    stored = [replace_table(medians[n], f"{root}/median_yr{n}") for n in HORIZONS]
    return reports.segment_join(stored, BY)
