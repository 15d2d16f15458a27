"""Lowest value over a span of rows of a series, from a sparse table of minima.

For every row and every power of two ``2**k`` a sparse table keeps the
minimum over the ``2**k`` rows that start at the row and over the ``2**k``
rows that end at it. Level ``k + 1`` is the smaller of level ``k`` and level
``k`` shifted by ``2**k`` rows, one ``lead`` or ``lag`` over the series
window, so the whole table costs a fixed number of constant-time window steps
per row. It never leaves the series' window partition: no shuffle, no sliding
frame that is recomputed row by row, and no row is paired with another.

The minimum over rows ``(i, j]`` is the smaller of two lookups that overlap
to cover the span: the level-``k`` minimum starting at row ``i + 1`` and the
level-``k`` minimum ending at row ``j``, with ``k = floor(log2(j - i))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AFTER = "_span_after"
BEHIND = "_span_behind"


def span_levels(max_rows: int) -> int:
    """Levels a sparse table needs to answer spans of up to ``max_rows`` rows."""
    return max(int(max_rows), 1).bit_length()


def with_sparse_minima(series: DataFrame, by: Sequence[str], value: str, levels: int, order: str = "trade_date") -> DataFrame:
    """Adds two arrays of ``levels`` minima of ``value`` per row (NULL values ignored).

    ``_span_after[k]``: minimum over the ``2**k`` rows after the row (rows
    ``i+1 .. i+2**k``). ``_span_behind[k]``: minimum over the ``2**k`` rows
    ending at the row (rows ``j-2**k+1 .. j``). Rows past either end of the
    series count as NULL.
    """
    w = Window.partitionBy(*by).orderBy(order)
    out = series.select("*", F.col(value).alias("_s0"), F.col(value).alias("_b0"))
    for k in range(1, levels):
        start, end, step = f"_s{k - 1}", f"_b{k - 1}", 2 ** (k - 1)
        # Both sides of a level in one select share one pass over the window.
        out = out.select("*", F.least(start, F.lead(start, step).over(w)).alias(f"_s{k}"), F.least(end, F.lag(end, step).over(w)).alias(f"_b{k}"))
    starting = F.array(*[F.col(f"_s{k}") for k in range(levels)])
    ending = F.array(*[F.col(f"_b{k}") for k in range(levels)])
    return out.select(*series.columns, F.lead(starting, 1).over(w).alias(AFTER), ending.alias(BEHIND))


def floor_log2(n: Column) -> Column:
    """``floor(log2(n))`` for a positive integer column, exactly (from its binary digits)."""
    return F.length(F.bin(n)) - 1


def span_min(after: Column, behind: Column, rows: Column) -> Column:
    """Minimum over rows ``(i, j]`` from row i's ``_span_after`` and row j's ``_span_behind``.

    ``rows`` is ``j - i`` and must be at least 1 and below ``2**levels``; an
    index past the arrays raises rather than answering wrongly.
    """
    k = floor_log2(rows) + 1
    return F.least(F.element_at(after, k), F.element_at(behind, k))
