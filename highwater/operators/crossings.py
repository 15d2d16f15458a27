"""When a price first falls below an entry's close, when it regains it, and when it first exceeds it.

These searches look for a row whose place depends on the entry's own price, which
no window frame can express. So each series is searched as a whole, all entries
at once: minima and maxima over spans of 1, 2, 4, ... rows tell whether a span
can be skipped, and halving the spans leads to the first row that can't. A series
has at most one row per calendar day, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, StructType


def _first_reaching(values: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
    """For each entry, the first row from ``start`` on whose value is at or above ``level``; the length if none is.

    ``values`` holds -inf where a row never counts.
    """
    spans = [np.append(values, -np.inf)]  # the highest value of the 2**k rows from each row on
    while 2 ** len(spans) <= len(values):
        last, step = spans[-1], 2 ** (len(spans) - 1)
        later = np.concatenate([last[step:], np.full(min(step, len(last)), -np.inf)])
        spans.append(np.maximum(last, later))
    at = start.copy()
    for k in reversed(range(len(spans))):
        skip = spans[k][np.minimum(at, len(values))] < level
        at = np.minimum(at + skip * 2**k, len(values))
    return at


def _search(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("trade_date", ignore_index=True)
    close, dates = series["close_price"].astype(float).to_numpy(), series["trade_date"].to_numpy()
    row, n = np.arange(len(close)), len(close)
    known = ~np.isnan(close)
    entry = np.where(known, close, np.inf)
    # Below the entry's close: the negated close lies above the negated entry, by at least a hundredth.
    below = _first_reaching(np.where(known, -close, -np.inf), row + 1, np.where(known, np.nextafter(-entry, np.inf), np.inf))
    regained = _first_reaching(np.where(known, close, -np.inf), np.minimum(below + 1, n), entry)
    found = lambda at, values: np.where(at < n, np.append(values, None)[at], None)
    return series.assign(
        first_below_date=found(below, dates),
        regained_date=found(regained, dates),
        recovery_days=np.where(regained < n, (regained - row).astype(object), None),
        underwater_days=np.where(regained < n, (regained - below).astype(object), None),
    )


def price_recoveries(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds, for every row of a series, when its close was first undercut and when it was regained.

    ``series`` has ``by``, ``trade_date`` and ``close_price``, one row per series
    and date; other columns are kept. ``first_below_date`` is the first later day
    with a lower close, ``regained_date`` the first day after that with a close at
    or above the row's. ``recovery_days`` and ``underwater_days`` count rows from
    the entry, and from ``first_below_date``, to ``regained_date``. NULL closes
    count as days but are neither below nor a recovery; their own rows, and
    prices never undercut or regained, give NULL.
    """
    schema = StructType(list(series.schema.fields))
    for name, kind in (("first_below_date", DateType()), ("regained_date", DateType()), ("recovery_days", LongType()), ("underwater_days", LongType())):
        schema = schema.add(name, kind)
    return series.groupBy(*by).applyInPandas(_search, schema)


def _overtaken(series: pa.Table, wanted: str) -> pa.Table:
    series = series.sort_by("trade_date")
    close = series["close_price"].cast(pa.float64()).to_numpy()
    entries = np.flatnonzero(series[wanted].fill_null(False).to_numpy() & ~np.isnan(close))
    at = _first_reaching(np.where(np.isnan(close), -np.inf, close), entries + 1, np.nextafter(close[entries], np.inf))
    overtaken = series["trade_date"].take(pa.array(at, mask=at == len(close)))
    return series.take(pa.array(entries)).drop_columns(wanted).append_column("overtaken_date", overtaken)


def overtaken_closes(series: DataFrame, by: Sequence[str], wanted: str) -> DataFrame:
    """The rows for which the boolean column ``wanted`` holds, with the first later day of a higher close.

    ``series`` has ``by``, ``trade_date`` and ``close_price``, one row per series
    and date; other columns are kept, ``wanted`` is dropped. ``overtaken_date`` is
    NULL where no later close is higher. Rows with a NULL close are left out.
    """
    schema = StructType([f for f in series.schema.fields if f.name != wanted]).add("overtaken_date", DateType())
    return series.groupBy(*by).applyInArrow(lambda rows: _overtaken(rows, wanted), schema)
