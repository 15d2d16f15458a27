"""Jobs over the vendor feed of instrument closes: curated history, panel returns, pooled reports.

Each instrument is its own series. Reports group entries by instrument, or
pool them over the instruments of an exchange, a sector or a kind. Pooled
means first sum per instrument (the returns are already partitioned by
instrument, so this needs no shuffle), then join the small per-instrument
sums to the instrument attributes and add them up: the large table is never
joined, and a hot exchange only adds rows to a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.functions.arithmetic import whole_cents
from highwater.operators.series import FLAG, PREV_HIGH, flag_new_highs
from highwater.plans import reports
from highwater.plans.forward import forward_returns, forward_returns_long
from highwater.sources.prices import daily_closes_quarantine, latest_closes, load_daily_closes, positive_or_null, price_scan
from highwater.sources.tables import read_table, replace_table, run_scoped_path, table_path

BY = ["instrument_id"]


# Loading


def scan_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor closes read with their declared schema, rows exactly as stored."""
    return price_scan(spark, table_path(tables_dir, "daily_closes"))


def curated_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated closes (not stored): latest revision per instrument and day, non-positive days left out."""
    return load_daily_closes(read_table(spark, tables_dir, "daily_closes"))


def store_curated_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the curated closes and their quarantine, replacing both stored tables.

    Returns the curated table as read back. The quarantine holds every feed
    row without a trade date and every day whose winning close is 0.00 or less.
    """
    feed = read_table(spark, tables_dir, "daily_closes")
    replace_table(daily_closes_quarantine(feed), run_scoped_path(spark, "daily_closes_quarantine", tables_dir))
    return replace_table(load_daily_closes(feed), run_scoped_path(spark, "daily_closes_curated", tables_dir))


def panel_series(spark: SparkSession, tables_dir: str, whole: bool = False) -> DataFrame:
    """The curated closes without arrival times and revision counts, laid out for windows over each instrument.

    With ``whole``, closes are whole cents.
    """
    feed = read_table(spark, tables_dir, "daily_closes")
    closes = latest_closes(feed.withColumn("close_price", whole_cents("close_price")) if whole else feed, "instrument_id")
    return closes.where(positive_or_null(F.col("close_price")))


def panel_returns(spark: SparkSession, tables_dir: str, whole: bool = False) -> DataFrame:
    """Per instrument and entry day from 1998-01-01: flags, exits, gains and returns (see ``forward_returns`` for ``whole``)."""
    return forward_returns(panel_series(spark, tables_dir, whole), BY, whole=whole)


def instrument_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """instrument_id with the exchange_code of its listing; instruments of unknown exchanges are left out."""
    instruments = read_table(spark, tables_dir, "instruments")
    exchanges = read_table(spark, tables_dir, "exchanges")
    return instruments.join(exchanges, "exchange_id").select("instrument_id", "exchange_code")


def instrument_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """instrument_id with its kind and normalised sector (trimmed, lower case, NULL if empty)."""
    sector = F.nullif(F.lower(F.trim("sector")), F.lit(""))
    return read_table(spark, tables_dir, "instruments").select("instrument_id", "kind", sector.alias("sector"))


# Data quality


def conflicting_revisions(feed: DataFrame) -> DataFrame:
    """Instrument days whose feed rows disagree on the close (NULL counting as a value).

    Two aggregations: first per (instrument, day, close), then per day. The
    winner and the smallest close among the latest rows come from struct
    maxima, so no day's rows are ever collected.
    """
    per_value = (
        feed.where(F.col("trade_date").isNotNull())
        .groupBy("instrument_id", "trade_date", "close_price")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("latest"))
    )
    close = F.col("close_price")
    per_day = per_value.groupBy("instrument_id", "trade_date").agg(
        F.count(F.lit(1)).alias("distinct_closes"),
        F.sum("rows").alias("rows"),
        F.max(F.struct("latest", close.isNotNull().alias("present"), close.alias("close"))).alias("top"),
        F.max(F.struct("latest", close.isNull().alias("absent"), (-close).alias("neg_close"))).alias("bottom"),
    )
    bottom_close = F.when(~F.col("bottom.absent"), -F.col("bottom.neg_close"))
    return per_day.where(F.col("distinct_closes") > 1).select(
        "instrument_id",
        "trade_date",
        "distinct_closes",
        "rows",
        F.col("top.close").alias("winner"),
        (~F.col("top.close").eqNullSafe(bottom_close)).alias("same_time_conflict"),
    )


def conflicting_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_revisions(read_table(spark, tables_dir, "daily_closes"))


def series_gaps(closes: DataFrame, by: list[str], tolerance_days: int = 10) -> DataFrame:
    """Per series: kept days, first and last date, longest gap in days, gaps longer than the tolerance."""
    w = Window.partitionBy(*by).orderBy("trade_date")
    gap = F.datediff("trade_date", F.lag("trade_date").over(w))
    gapped = closes.select(*by, "trade_date", gap.alias("gap"))
    return gapped.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.count(F.when(F.col("gap") > tolerance_days, F.lit(1))).alias("gaps_over_10"),
    )


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_gaps(curated_closes(spark, tables_dir), BY)


def horizon_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and horizon: entries with a return, without an exit, censored, or with a NULL price."""
    long = forward_returns_long(panel_series(spark, tables_dir), BY)
    klass = (
        F.when(F.col("censored"), F.lit("censored"))
        .when(F.col("exit_row_number").isNull(), F.lit("unmatched"))
        .when(F.col("return").isNotNull(), F.lit("with_return"))
        .otherwise(F.lit("null_price"))
    )
    names = ["with_return", "unmatched", "censored", "null_price"]
    per_instrument = long.groupBy(*BY, "horizon").agg(
        *[F.count(F.when(klass == name, F.lit(1))).alias(f"{name}_n") for name in names]
    )
    pooled = reports.rollup_sums(
        per_instrument, instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"], ["horizon"]
    )
    return pooled.select(
        "exchange_code",
        "horizon",
        sum(F.col(f"{name}_n") for name in names).alias("entries"),
        *[F.col(f"{name}_n").alias(name) for name in names],
    )


# Per-instrument reports


def instrument_segment_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_mean_report(panel_returns(spark, tables_dir, whole=True), BY, whole=True)


def instrument_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_report(panel_returns(spark, tables_dir), BY)


def instrument_segment_median_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_median_report(panel_returns(spark, tables_dir), BY, nulls="count", within_series=True)


# Pooled reports


def _pooled_means(spark: SparkSession, tables_dir: str, group: str) -> DataFrame:
    sums = reports.segment_sums(panel_returns(spark, tables_dir, whole=True), BY, whole=True)
    attributes = instrument_attributes if group == "exchange_code" else instrument_classes
    pooled = reports.rollup_sums(sums, attributes(spark, tables_dir), "instrument_id", [group])
    return reports.finish_segment_means(pooled, [group])


def exchange_segment_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pooled_means(spark, tables_dir, "exchange_code")


def sector_segment_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pooled_means(spark, tables_dir, "sector")


def kind_segment_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pooled_means(spark, tables_dir, "kind")


def exchange_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sums = reports.segment_sums(panel_returns(spark, tables_dir, whole=True), BY, yearly=True, whole=True)
    pooled = reports.rollup_sums(
        sums, instrument_attributes(spark, tables_dir), "instrument_id", ["exchange_code"], ["trade_year"]
    )
    return reports.finish_yearly_report(pooled, ["exchange_code"])


def _exchange_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    returns = panel_returns(spark, tables_dir).select(
        *BY, "trade_date", FLAG, *[f"yr{n}_gain_percent" for n in (1, 3, 5)]
    )
    return returns.join(instrument_attributes(spark, tables_dir).select("instrument_id", "exchange_code"), BY)


def exchange_segment_median_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_median_report(_exchange_returns(spark, tables_dir), ["exchange_code"], nulls="count")


def exchange_segment_median_report_nonnull(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_median_report(_exchange_returns(spark, tables_dir), ["exchange_code"], nulls="drop")


def approx_exchange_segment_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, rank medians (NULLs counted) from a quantile sketch, rank error at most n/10000."""
    return reports.approx_segment_median_report(_exchange_returns(spark, tables_dir), ["exchange_code"])


# Views kept current by the incremental and streaming jobs


def new_high_alerts(closes: DataFrame) -> DataFrame:
    """Days that closed at a new all-time high (full history, NULL closes excluded).

    Columns: instrument_id, trade_date, close_price, prev_high (the previous
    row's running high, NULL on an instrument's first day).
    """
    flagged = flag_new_highs(closes.select(*BY, "trade_date", "close_price"), BY)
    return flagged.where((F.col(FLAG) == "y") & F.col("close_price").isNotNull()).select(
        *BY, "trade_date", "close_price", F.col(PREV_HIGH).alias("prev_high")
    )


def running_high_summary(closes: DataFrame) -> DataFrame:
    """Per instrument: last day, all-time high, the earliest day it was reached, and new-high days so far."""
    flagged = flag_new_highs(closes.select(*BY, "trade_date", "close_price"), BY)
    # Largest close first, then the earliest date (dates negated as day numbers).
    best = F.max(F.struct(F.col("close_price"), (-F.unix_date("trade_date")).alias("neg_day")))
    summary = flagged.groupBy(*BY).agg(
        F.max("trade_date").alias("last_trade_date"),
        best.alias("_best"),
        F.count(F.when(F.col(FLAG) == "y", F.lit(1))).alias("new_high_days"),
    )
    high = F.col("_best.close_price")
    return summary.select(
        *BY,
        "last_trade_date",
        high.alias("all_time_high"),
        F.when(high.isNotNull(), F.date_from_unix_date(-F.col("_best.neg_day"))).alias("high_date"),
        "new_high_days",
    )


def instrument_return_sums(closes: DataFrame) -> DataFrame:
    """Per instrument, exact sums and counts of its entries' returns, all and new-high (see ``reports.segment_sums``)."""
    series = closes.select(*BY, "trade_date", whole_cents("close_price").alias("close_price"))
    return reports.segment_sums(forward_returns(series, BY, whole=True), BY, whole=True)


def pooled_exchange_means(sums: DataFrame, attributes: DataFrame) -> DataFrame:
    """Exchange segment means from per-instrument sums."""
    pooled = reports.rollup_sums(sums, attributes, "instrument_id", ["exchange_code"])
    return reports.finish_segment_means(pooled, ["exchange_code"])


def stream_new_high_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the whole feed in one batch: new-high days of the curated closes."""
    return new_high_alerts(curated_closes(spark, tables_dir))


def running_high_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_high_summary(curated_closes(spark, tables_dir))
