"""Backward as-of join and the band join it replaces.

The exit of an entry is the latest row of the same series dated within
``[target - tolerance_days, target]``. Spark has no public as-of join, and a
plain range join plans as a nested loop, so two equi-key forms are used:

* ``asof_backward`` sweeps a union of both sides in date order inside each
  series partition and carries the last candidate forward: one shuffle, one
  sort, no pairs.
* ``band_join`` emits every candidate pair. It joins on the series keys plus
  a time bucket of ``tolerance_days + 1`` days and keeps the range test as a
  residual. Each candidate is copied into the at most two buckets its
  reachable targets fall in, and each entry sits in exactly one bucket, so
  every pair is produced once and an entry with no candidate yields one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.dates import lookback_start


def asof_backward(
    entries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    entry_key: str,
    candidate_key: str,
    tolerance_days: int,
    payload: Sequence[str] = (),
    prefix: str = "exit_",
) -> DataFrame:
    """Attach to each entry the latest candidate dated on or up to ``tolerance_days`` before ``entry_key``.

    Output: every entry column, plus ``{prefix}{candidate_key}`` and
    ``{prefix}{col}`` for each payload column, all NULL when the window holds
    no candidate. The latest candidate row wins even if its payload is NULL.
    ``candidates`` must have at most one row per ``by`` and ``candidate_key``.
    """
    entry_cols = entries.columns
    cand = F.struct(F.col(candidate_key).alias("key"), *[F.col(c) for c in payload])
    left = entries.select(
        *[F.col(k) for k in by],
        F.col(entry_key).alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(cand_type(candidates, candidate_key, payload)).alias("_cand"),
        F.struct(*[F.col(c) for c in entry_cols]).alias("_entry"),
    )
    right = candidates.select(
        *[F.col(k) for k in by],
        F.col(candidate_key).alias("_at"),
        F.lit(0).alias("_kind"),
        cand.alias("_cand"),
        F.lit(None).cast(entries.select(F.struct(*entry_cols)).schema[0].dataType).alias("_entry"),
    )
    # Candidates sort before entries on the same date, so an exact-date candidate matches.
    w = Window.partitionBy(*by).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = left.unionByName(right).withColumn("_last", F.last("_cand", ignorenulls=True).over(w))
    hit = F.col("_last.key") >= lookback_start(F.col("_at"), tolerance_days)
    matched = F.when(hit, F.col("_last"))
    return swept.where(F.col("_kind") == 1).select(
        "_entry.*",
        matched["key"].alias(f"{prefix}{candidate_key}"),
        *[matched[c].alias(f"{prefix}{c}") for c in payload],
    )


def cand_type(candidates: DataFrame, key: str, payload: Sequence[str]):
    """Struct type of a candidate as carried through the sweep."""
    return candidates.select(F.struct(F.col(key).alias("key"), *[F.col(c) for c in payload])).schema[0].dataType


def band_join(
    entries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    target: str,
    tolerance_days: int,
    candidate_date: str = "trade_date",
    candidate_cols: Sequence[str] = (),
    prefix: str = "candidate_",
) -> DataFrame:
    """Left band join: each entry with every candidate dated in ``[target - tolerance_days, target]``.

    Output: entry columns plus ``{prefix}{candidate_date}`` and
    ``{prefix}{col}`` per candidate column; NULL for an entry without candidates.
    """
    width = tolerance_days + 1
    e = entries.withColumn("_bucket", F.floor(F.unix_date(F.col(target)) / width)).alias("e")
    first = F.floor(F.unix_date(F.col(candidate_date)) / width)
    last = F.floor((F.unix_date(F.col(candidate_date)) + tolerance_days) / width)
    c = candidates.select(
        *[F.col(k) for k in by],
        F.col(candidate_date).alias(f"{prefix}{candidate_date}"),
        *[F.col(col).alias(f"{prefix}{col}") for col in candidate_cols],
        F.explode(F.sequence(first, last)).alias("_bucket"),
    ).alias("c")
    cdate = F.col(f"c.{prefix}{candidate_date}")
    cond = [F.col(f"e.{k}") == F.col(f"c.{k}") for k in by]
    cond += [
        F.col("e._bucket") == F.col("c._bucket"),
        cdate >= lookback_start(F.col(f"e.{target}"), tolerance_days),
        cdate <= F.col(f"e.{target}"),
    ]
    on = cond[0]
    for extra in cond[1:]:
        on = on & extra
    return e.join(c, on, "left").select(
        *[F.col(f"e.{col}") for col in entries.columns],
        cdate,
        *[F.col(f"c.{prefix}{col}") for col in candidate_cols],
    )


def latest_candidate(pairs: DataFrame, entry_keys: Sequence[str], ordinal: str, name: str) -> DataFrame:
    """Largest candidate ordinal per entry of a band join; NULL when it had none."""
    return pairs.groupBy(*entry_keys).agg(F.max(ordinal).alias(name))
