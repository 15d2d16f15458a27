"""Per-series window operators: running high, previous high, new-high flag, ordinal.

Every operator takes the series keys ``by`` and windows over
``partitionBy(*by).orderBy("trade_date")``. A clean series has at most one
row per day, so one window partition is bounded by the calendar span of a
series (under 10,000 rows for 27 years of daily closes), however large the
table grows; the work spreads over as many tasks as there are series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HIGH = "max_close_price_to_date"
PREV_HIGH = "prev_day_max_close_price_to_date"
FLAG = "is_new_high_yn"
ORDINAL = "row_number"


def series_window(by: Sequence[str], order: str = "trade_date") -> WindowSpec:
    """Window over one series in date order."""
    return Window.partitionBy(*by).orderBy(order)


def _upto(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def new_high_flag(high: Column, prev_high: Column) -> Column:
    """'n' when the running high equals the previous row's, else 'y'.

    A NULL on either side is not equal, so the first row, and any row before
    which every close was NULL, is a new high; a tie with the earlier high is not.
    """
    return F.when(high == prev_high, F.lit("n")).otherwise(F.lit("y"))


def running_high(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``max_close_price_to_date``: largest non-NULL close so far, the row included."""
    w = _upto(series_window(by))
    return series.withColumn(HIGH, F.max("close_price").over(w))


def previous_high(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds the running high and ``prev_day_max_close_price_to_date``.

    The previous high is the running high of the previous row of the series
    (NULL on its first row), written as a running max whose frame stops one
    row short, so both columns come from one window pass.
    """
    w = series_window(by)
    return series.withColumn(HIGH, F.max("close_price").over(_upto(w))).withColumn(
        PREV_HIGH, F.max("close_price").over(_before(w))
    )


def flag_new_highs(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds running high, previous high and ``is_new_high_yn`` in one window pass."""
    return previous_high(series, by).withColumn(FLAG, new_high_flag(F.col(HIGH), F.col(PREV_HIGH)))


def trade_ordinal(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``row_number``: the 1-based position of the row in its series by date."""
    return series.withColumn(ORDINAL, F.row_number().over(series_window(by)).cast("bigint"))


def entry_date_filter(df: DataFrame, start_date: str | None) -> DataFrame:
    """Keeps entries on or after ``start_date`` (all rows when None).

    Apply it after the series windows: highs and ordinals need the full history.
    """
    if start_date is None:
        return df
    return df.where(F.col("trade_date") >= F.lit(start_date).cast("date"))


def new_high_filter(df: DataFrame) -> DataFrame:
    """Keeps the rows flagged as new highs."""
    return df.where(F.col(FLAG) == "y")
