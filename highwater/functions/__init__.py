"""Column expressions: calendar shifts and exact decimal arithmetic."""

from highwater.functions.arithmetic import (
    GAIN,
    MEAN,
    PRICE,
    RETURN,
    absolute_gain,
    exact_mean,
    mean_from,
    relative_return,
    sum_and_count,
)
from highwater.functions.dates import entry_year, lookback_start, plus_years

__all__ = [
    "GAIN",
    "MEAN",
    "PRICE",
    "RETURN",
    "absolute_gain",
    "entry_year",
    "exact_mean",
    "lookback_start",
    "mean_from",
    "plus_years",
    "relative_return",
    "sum_and_count",
]
