"""Mixing sources to target weights by pivotal rounding of fractional copy counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored, word_count

#: Units that one node of the reduction tree settles, on average.
FAN_IN = 32
#: Short documents of each source that wait for the last node.
WAITING = 256
_UNIT = "struct<id:bigint,size:bigint,share:double>"
_SETTLED = "array<struct<id:bigint,copies:int>>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    in code-point order (NULL last) take ``weights`` in turn and share
    ``total_share`` times the sum of all sizes. A target stops at ``most``
    times its source's size and what it leaves is shared among the others by
    weight: with sources ordered by (limit / weight), those at their limit come
    first, and running sums tell where they end.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    limit, each = F.col("source_size") * most, F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select(
        "source", "source_size", F.get(each, F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))).alias("_w"), limit.alias("_limit")
    )
    fill = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    earlier, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * total_share - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    level = weighted.withColumn("_level", left / F.sum("_w").over(later)).withColumn("_n", F.row_number().over(fill))
    at_limit = F.col("_limit") <= F.col("_level") * F.col("_w")
    free_level = F.min(F.when(~at_limit, F.struct("_n", "_level"))).over(Window.partitionBy())
    return level.select(
        "source",
        "source_size",
        F.when(at_limit, F.col("_limit")).otherwise(free_level["_level"] * F.col("_w")).cast("double").alias("target"),
    )


def _settle(held: Column, unit: Column, seed: int) -> Column:
    """Moves words between two fractional units until one of them is a whole number of copies.

    ``held`` and ``unit`` have a fractional ``share`` in (0, 1). Their expected
    words ``size * share`` together stay the same, and the draw keeps each
    unit's expected share. Returns (whole id, its copies, unit still open).
    """
    ratio = unit["size"] / held["size"]
    up = F.least(1 - held["share"], unit["share"] * ratio)
    down = F.least(held["share"], (1 - unit["share"]) * ratio)
    draw = F.pmod(F.xxhash64(F.lit(seed), held["id"], unit["id"]), F.lit(1 << 30)) / float(1 << 30)
    move = F.when(draw * (up + down) < down, up).otherwise(-down)
    a, b = held["share"] + move, unit["share"] - move / ratio
    edge = lambda x: F.least(x, 1 - x)
    a_first = edge(a) <= edge(b)
    return F.struct(
        F.struct(F.when(a_first, held["id"]).otherwise(unit["id"]).alias("id"), F.round(F.when(a_first, a).otherwise(b)).cast("int").alias("copies")).alias("whole"),
        F.struct(
            F.when(a_first, unit["id"]).otherwise(held["id"]).alias("id"),
            F.when(a_first, unit["size"]).otherwise(held["size"]).alias("size"),
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(a_first, b).otherwise(a))).alias("share"),
        ).alias("open"),
    )


def _longest_first(units: Column) -> Column:
    by_size = F.reverse(F.array_sort(F.transform(units, lambda u: F.struct(u["size"].alias("size"), u["id"].alias("id"), u["share"].alias("share")))))
    return F.transform(by_size, lambda u: F.struct(u["id"].alias("id"), u["size"].alias("size"), u["share"].alias("share")).cast(_UNIT))


def _settle_node(units: Column, seed: int) -> Column:
    """Settles a node's units, largest first, one against the next; one unit stays open."""
    first = F.struct(F.array().cast(_SETTLED).alias("settled"), F.lit(None).cast(_UNIT).alias("open"))

    def step(state: Column, unit: Column) -> Column:
        # The pair is computed once, as the only element of an array, and read by the inner function.
        pair = F.array(_settle(state["open"], unit, seed))
        joined = F.transform(pair, lambda p: F.struct(F.array_append(state["settled"], p["whole"]).alias("settled"), p["open"].alias("open")))[0]
        return F.when(state["open"].isNull(), F.struct(state["settled"].alias("settled"), unit.alias("open"))).otherwise(joined)

    return F.aggregate(_longest_first(units), first, step)


def _round_off(units: Column) -> Column:
    """Rounds all units of the last node, longest first; the shorter ones take up the words that each leaves."""
    first = F.struct(F.array().cast(_SETTLED).alias("settled"), F.lit(0.0).alias("owed"))

    def step(state: Column, unit: Column) -> Column:
        due = unit["share"] + state["owed"] / unit["size"]
        copies = F.when(due >= 0.5, 1).otherwise(0)
        whole = F.struct(unit["id"].alias("id"), copies.alias("copies"))
        return F.struct(F.array_append(state["settled"], whole).alias("settled"), ((due - copies) * unit["size"]).alias("owed"))

    return F.aggregate(_longest_first(units), first, step)


def pivotal_copies(docs: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Whole copies of each document such that every source's words meet its target.

    ``docs``: ``id`` (unique within its source), ``source``, ``size``; ``targets``: see
    :func:`source_targets`. A document is due target / source_size copies. The
    whole part is given; the fractions are settled in pairs by pivotal rounding,
    in nodes of about ``FAN_IN`` documents. Each node leaves one open fraction,
    and these meet in the next level of the tree. ``WAITING`` short documents of
    each source, or all of a small source, wait for the last node. It rounds the
    longest fraction first and lets the shorter ones take up the difference, so
    that a source misses its target by about half of a short document. All draws
    are hashes of ids: reruns agree. Documents without words get the whole part
    only. Returns ``id``, ``source``, ``copies``.
    """
    due = docs.join(targets, docs["source"].eqNullSafe(targets["source"])).select(
        docs["id"],
        docs["source"],
        docs["size"],
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("due"),
    )
    due = due.withColumn("base", F.floor("due").cast("int"))
    due = stored(due.withColumn("share", F.col("due") - F.col("base")), "mix-due")
    units = due.where("size > 0 and share > 0").select("source", F.struct("id", "size", "share").cast(_UNIT).alias("unit"))
    spans = stored(units.groupBy("source").agg(F.count("*").alias("n"), F.avg("unit.size").alias("mean")), "mix-spans")
    widest = spans.agg(F.max("n")).first()[0] or 0
    drawn = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("unit.id")), F.col("n")) < WAITING
    waits = (F.col("n") <= WAITING) | (drawn & (F.col("unit.size") <= F.col("mean")))
    marked = units.alias("u").join(spans.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source"))).select("u.source", "unit", waits.alias("waits"))
    units, last = marked.where("not waits").select("source", "unit"), marked.where("waits").select("source", "unit")
    nodes, settled = max(1, -(-widest // FAN_IN)), []
    while nodes > 1:
        node = F.pmod(F.xxhash64(F.lit(seed), F.col("unit.id")), F.lit(nodes))
        level = units.groupBy("source", node.alias("node")).agg(_settle_node(F.collect_list("unit"), seed).alias("done"))
        level = stored(level.select("source", "done.settled", "done.open"), "mix-level")
        settled.append(level.select("source", F.inline("settled")))
        units = level.select("source", F.col("open").alias("unit"))
        nodes = -(-nodes // FAN_IN)
    rest = units.unionByName(last).groupBy("source").agg(_round_off(F.collect_list("unit")).alias("done"))
    settled.append(stored(rest.select("source", F.inline("done.settled")), "mix-last"))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    d, e = due.alias("d"), extra.alias("e")
    same = F.col("d.id").eqNullSafe(F.col("e.id")) & F.col("d.source").eqNullSafe(F.col("e.source"))
    return d.join(e, same, "left").select("d.id", "d.source", (F.col("base") + F.coalesce("e.copies", F.lit(0))).alias("copies"))


def document_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Copies of each document in a mix of sources with the given weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A NULL text has no words; a NULL source is a source of its own.
    Rows that repeat a ``doc_id`` are taken or left together. Returns doc_id,
    size (words), source_size, target and copies, one row per input row. No
    rows give no rows.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most)
    targets = stored(targets, "mix-targets")
    units = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    copies = pivotal_copies(units.select(F.col("doc_id").alias("id"), "source", "size"), targets).alias("c")
    r, t = rows.alias("r"), targets.alias("t")
    same = F.col("r.doc_id").eqNullSafe(F.col("c.id")) & F.col("r.source").eqNullSafe(F.col("c.source"))
    mixed = r.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))).join(copies, same)
    return mixed.select("r.doc_id", "r.source", "r.size", "source_size", "target", "copies")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the standard mix takes from it."""
    mix = document_mix(read_input(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` repeated or dropped as the standard mix says, with unchanged columns."""
    copies = document_mix(docs).select("doc_id", "source", "copies").where("copies > 0").distinct().alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("d.source").eqNullSafe(F.col("c.source"))
    return docs.alias("d").join(copies, same).select(F.inline(F.array_repeat(F.struct("d.*"), F.col("c.copies"))))
