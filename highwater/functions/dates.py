"""Calendar arithmetic on trade dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plus_years(date: Column | str, years: int) -> Column:
    """The same month and day ``years`` calendar years later (earlier if negative).

    ``add_months`` clamps to the last day of the month, so Feb 29 becomes
    Feb 28 in a year without one.
    """
    return F.add_months(F.col(date) if isinstance(date, str) else date, 12 * years)


def lookback_start(target: Column | str, days: int) -> Column:
    """First date of a ``days``-day tolerance window that ends on ``target``."""
    return F.date_sub(F.col(target) if isinstance(target, str) else target, days)


def entry_year(date: Column | str) -> Column:
    """Calendar year of a date, as an int."""
    return F.year(F.col(date) if isinstance(date, str) else date)
