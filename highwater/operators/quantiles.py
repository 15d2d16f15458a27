"""Rank statistics over returns: percent rank, rank median, approximate median.

Returns carry 4 decimal places, so a group's values collapse into a
histogram of (value, count). Ranks come from running sums over that
histogram rather than from a window over the raw rows: a group as large as
a third of the table still only sorts its distinct values, and the counting
itself is a partial (map-side) aggregation that spreads over all tasks.

The histogram is taken at two levels. Values first fall into coarse buckets
of width ``10 ** -bucket_scale``; a window over the buckets of a group gives
the number of rows before each bucket, and a second window inside each bucket
(at most ``10 ** (4 - bucket_scale)`` distinct values) finishes the rank. No
window partition therefore holds more than a group's distinct values.

NULL values rank after every value, as one tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.arithmetic import RETURN

# Bucket of NULL values: sorts after every real bucket.
NULL_BUCKET = 2**62
# Stands in for NULL in approximate quantiles; above any 4-place return of a decimal(8,2) price.
NULL_STAND_IN = Decimal("9999999999.9999")


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, as ``groupBy`` groups them; one copy of ``on`` is kept.

    Null-safe equality also keeps the optimizer from inferring ``IS NOT NULL``
    filters on the keys, which would make the two readers of a histogram
    differ and stop Spark from reusing its exchange.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for c in on:
        term = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = term if cond is None else cond & term
    rest = [c for c in right.columns if c not in on]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in rest])


def _bucket(value: Column, bucket_scale: int) -> Column:
    return F.coalesce(F.floor(value * F.lit(10**bucket_scale)).cast("bigint"), F.lit(NULL_BUCKET))


def value_histograms(df: DataFrame, keys: Sequence[str], value: str, bucket_scale: int = 2):
    """Fine and coarse histograms of ``value`` per group ``keys``.

    Returns ``(fine, coarse)``. ``fine``: keys, ``_v``, ``_b``, ``_cnt`` per
    distinct value. ``coarse``: keys, ``_b``, ``_cnt``, ``_before`` (rows in
    earlier buckets), ``_n`` (rows in the group) and ``_m`` (non-NULL rows).
    """
    keys = list(keys)
    fine = (
        df.groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_b", _bucket(F.col("_v"), bucket_scale))
    )
    coarse = fine.groupBy(*keys, "_b").agg(F.sum("_cnt").alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_b")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    coarse = coarse.select(
        *keys,
        "_b",
        "_cnt",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_b") != NULL_BUCKET, F.col("_cnt"))).over(whole), F.lit(0)).alias("_m"),
    )
    return fine, coarse


def percent_rank_table(df: DataFrame, keys: Sequence[str], value: str, name: str, bucket_scale: int = 2) -> DataFrame:
    """Percent rank of every distinct value of each group: keys, ``value``, ``name``.

    ``(r - 1) / (n - 1)`` with ``r`` one more than the rows strictly before the
    value and ``n`` the group's rows (NULLs included, ranked last); 0.0 for a
    one-row group. Equals ``percent_rank()`` ordered ascending with NULLs last.
    """
    keys = list(keys)
    fine, coarse = value_histograms(df, keys, value, bucket_scale)
    located = join_on_keys(fine, coarse.select(*keys, "_b", F.col("_before").alias("_bucket_before"), "_n"), [*keys, "_b"])
    inside = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_bucket_before") + F.coalesce(F.sum("_cnt").over(inside), F.lit(0))
    rank = F.when(F.col("_n") > 1, before / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return located.select(*keys, F.col("_v").alias(value), rank.cast("double").alias(name))


def median_rank(n: Column, m: Column, nulls: str) -> Column:
    """Position of the median among the sorted non-NULL values (1-based).

    ``nulls="count"``: NULLs count as rows ranked last, so the position is
    ``min(ceil(n/2), m)``; this is the largest value whose percent rank is at
    most 0.5. ``nulls="drop"``: the lower median of the ``m`` values,
    ``ceil(m/2)``. Never interpolated.
    """
    if nulls == "count":
        return F.least(F.shiftright(n + 1, 1), m)
    if nulls == "drop":
        return F.shiftright(m + 1, 1)
    raise ValueError(f"nulls must be 'count' or 'drop', not {nulls!r}")


def rank_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median", nulls: str = "count", bucket_scale: int = 2
) -> DataFrame:
    """Exact rank median of ``value`` per group: one row per group with rows, ``name`` NULL when all are NULL."""
    keys = list(keys)
    fine = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    # Each bucket carries its few distinct values, so ``df`` is read once and nothing is joined back.
    buckets = fine.groupBy(*keys, _bucket(F.col("_v"), bucket_scale).alias("_b")).agg(
        F.sum("_cnt").alias("_cnt"), F.count_if(F.col("_v").isNull()).alias("_null"), F.collect_list(F.struct("_v", "_cnt")).alias("_values")
    )
    w = Window.partitionBy(*keys).orderBy("_b")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = buckets.select(
        *keys,
        "_values",
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt")).alias("_before"),
        median_rank(F.sum("_cnt").over(whole), F.sum(F.when(F.col("_null") == 0, F.col("_cnt")).otherwise(0)).over(whole), nulls).alias("_k"),
    )

    def step(found: Column, item: Column) -> Column:
        here = F.struct((found["left"] - item["_cnt"]).alias("left"), item["_v"].alias("value"))
        return F.when(found["left"] > 0, here).otherwise(found)

    start = F.struct((F.col("_k") - F.col("_before")).alias("left"), F.get("_values", F.lit(0))["_v"].alias("value"))
    at_rank = F.aggregate(F.array_sort("_values"), start, step)["value"]
    chosen = F.when((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_upto")), at_rank)
    return ranked.groupBy(*keys).agg(F.max(chosen).cast(RETURN).alias(name))


def series_rank_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", nulls: str = "count") -> DataFrame:
    """``rank_median`` for groups that lie within one series, such as one instrument's entries.

    Such a group holds at most one row per calendar day of its series, so a
    plain window over the group is bounded however large the table grows.
    When the input is already partitioned by the series key (as forward
    returns are), the window and the pick need no shuffle at all, only a
    sort inside each partition. Pooled groups, which can be hot, belong to
    ``rank_median``.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last())
    whole = Window.partitionBy(*keys)
    ranked = df.select(
        *keys,
        value,
        F.row_number().over(ordered).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.count(value).over(whole).alias("_m"),
    )
    chosen = F.when(F.col("_pos") == median_rank(F.col("_n"), F.col("_m"), nulls), F.col(value))
    return ranked.groupBy(*keys).agg(F.max(chosen).cast(RETURN).alias(name))


def approx_rank_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median", accuracy: int = 10000
) -> DataFrame:
    """Rank median (NULLs counted, ranked last) from a mergeable quantile sketch.

    The result is a value of the group whose rank is within ``n / accuracy``
    of the exact median's. NULLs are replaced by a stand-in above every value
    so the sketch ranks them last; when the sketch lands on the stand-in the
    exact answer is the largest value. One partial-aggregation pass, no sort.
    """
    keys = list(keys)
    stood_in = F.coalesce(F.col(value), F.lit(NULL_STAND_IN).cast(RETURN))
    sketch = df.groupBy(*keys).agg(
        F.percentile_approx(stood_in, 0.5, accuracy).alias("_p"),
        F.max(value).alias("_max"),
        F.count(value).alias("_m"),
    )
    result = (
        F.when(F.col("_m") == 0, F.lit(None))
        .when(F.col("_p") == F.lit(NULL_STAND_IN), F.col("_max"))
        .otherwise(F.col("_p"))
    )
    return sketch.select(*keys, result.cast(RETURN).alias(name))
