"""New highs as they looked on the evening of each day, before later deliveries and corrections.

A correction can lower an earlier close, so the highest close known so far may
fall from one evening to the next and no running maximum gives it. Each delivered
close is instead known for a span of evenings: from its arrival until a later
revision of the same day replaces it. Closes that are never replaced go into a
running maximum. Days that don't exceed it are no new highs and are set aside. Among the
rest, the few closes that are replaced spread their value over their span,
in halves of halves down to single rows, by ``lag`` and ``lead`` of fixed steps in
the series' own window. No day is paired with a revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.operators.series import FLAG, new_high_flag
from highwater.operators.span_min import floor_log2
from highwater.sources.prices import latest_revision, positive_or_null

#: A replaced close may have been known for fewer than ``2**LEVELS`` rows of its series.
LEVELS = 17


def evening_of(received_at: Column) -> Column:
    """The UTC day on which a row arrived; a row without an arrival time counts as always known."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / 86400).cast("int"))
    return F.coalesce(day, F.lit("0001-01-01").cast("date"))


def _span_level(rows: Column) -> Column:
    """The largest power of two within a span of ``rows``; NULL for an empty one."""
    too_long = F.raise_error(F.lit(f"a close was replaced after 2**{LEVELS} or more rows of its series"))
    return F.when(rows >= 2**LEVELS, too_long).when(rows > 0, floor_log2(rows))


def known_new_highs(feed: DataFrame, key: str) -> DataFrame:
    """``key``, ``trade_date`` and ``is_new_high_yn`` as known on the evening of each day.

    ``feed`` has ``key``, ``trade_date``, ``close_price`` and ``received_at``, with
    repeats, corrections and late rows. For a day D only rows received before the
    midnight (UTC) that ends D count: the latest revision of each day, without
    closes of 0.00 or less. Days without a close by then are left out.
    """
    by_day = Window.partitionBy(key).orderBy("trade_date", "evening")
    same_day = lambda shifted: F.when(shifted(F.col("trade_date")) == F.col("trade_date"), F.lit(True))
    following, preceding = lambda c: F.lead(c).over(by_day), lambda c: F.lag(c).over(by_day)
    states = latest_revision(feed.withColumn("evening", evening_of(F.col("received_at"))), [key, "trade_date", "evening"])
    states = states.select(
        key, "trade_date", "evening", "close_price", F.when(same_day(following), following(F.col("evening"))).alias("until")
    ).where("until IS NULL OR until > greatest(evening, trade_date)")

    # Rows in the order in which evenings see them: late rows come before the day on whose evening they arrive.
    in_sight = Window.partitionBy(key).orderBy(F.greatest("evening", "trade_date"), F.col("evening") <= F.col("trade_date"), "trade_date")
    lasting = F.max(F.when(F.col("until").isNull(), F.col("value"))).over(in_sight.rowsBetween(Window.unboundedPreceding, -1))
    revised = F.col("until").isNotNull() | same_day(preceding).isNotNull()
    rows = states.select("*", F.when(F.col("close_price") > 0, F.col("close_price")).alias("value"), revised.alias("revised")).withColumn("lasting", lasting)
    seen = (F.col("evening") <= F.col("trade_date")) & positive_or_null(F.col("close_price"))
    undecided = F.col("revised") | F.col("lasting").isNull() | F.coalesce(F.col("value") > F.col("lasting"), F.lit(False))
    no_highs = rows.where(seen & ~undecided).select(key, "trade_date", F.lit("n").alias(FLAG))
    rows = rows.where(undecided).withColumn("place", F.row_number().over(in_sight))
    rows = rows.select(
        "*",
        F.when(same_day(following), following(F.col("place")) - F.col("place") - 1).alias("ahead"),
        F.when(same_day(preceding), F.col("place") - preceding(F.col("place")) - 1).alias("back"),
        F.when(same_day(preceding), preceding(F.col("value"))).alias("replaced"),
    )
    # A replaced close covers its span from both ends: rows after its own, and rows before its replacement's.
    rows = rows.withColumn("_ahead", _span_level(F.col("ahead"))).withColumn("_back", _span_level(F.col("back")))
    ahead = lambda k: F.when(F.col("_ahead") == k, F.col("value"))
    back = lambda k: F.when(F.col("_back") == k, F.col("replaced"))
    rows = rows.withColumn("a", ahead(LEVELS - 1)).withColumn("b", back(LEVELS - 1))
    for k in reversed(range(LEVELS - 1)):
        rows = rows.select(
            *[c for c in rows.columns if c not in ("a", "b")],
            F.greatest(ahead(k), "a", F.lag("a", 2**k).over(in_sight)).alias("a"),
            F.greatest(back(k), "b", F.lead("b", 2**k).over(in_sight)).alias("b"),
        )
    before = F.greatest("lasting", F.lag("a").over(in_sight), F.lead("b").over(in_sight))
    decided = rows.withColumn("before", before).where(seen)
    return decided.select(key, "trade_date", new_high_flag(F.greatest("before", "close_price"), F.col("before")).alias(FLAG)).unionByName(no_highs)
