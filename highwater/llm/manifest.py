"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves of one hash tree per group, in order of their id; the groups'
roots are the leaves of a last tree. Nodes are dealt to aligned blocks of
``SPAN``. A block keeps each of its levels as one string of concatenated hex
digests: fixed-width substrings of a level hash to the next one, and the
substrings that flank a node in its pair are its siblings. The tops of the
blocks are the nodes of the next tier, until each group has a single one. No
task holds more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highwater.llm.shared import stored

#: Hex digits of a digest.
WIDTH = 64
#: Levels that a block covers, and the nodes on its lowest one.
LEVELS = 8
SPAN = 2**LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as UTF-8 byte count, ``:`` and text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the position in ``group`` by ``order`` (from 0), and ``size``, the nodes of the group.

    Nodes are laid out once by range; only the first row and the count of each
    group in each partition are added up across partitions.
    """
    by = ["group", *order]
    laid_out = nodes.repartitionByRange(*by).sortWithinPartitions(*by)
    laid_out = stored(laid_out.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    runs = laid_out.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = runs.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return laid_out.join(offsets, ["group", "part"]).select("group", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "row")


def _depth() -> Column:
    """Levels from the nodes of a group of ``size`` up to its root."""
    return F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)


def _parents(level: Column) -> Column:
    """The digests of each two consecutive nodes of a level, and of a last single one."""
    pair = F.lit(2 * WIDTH)
    starts = F.sequence(F.lit(1), F.length(level), pair)
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, pair), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes with their levels ``level0`` to ``level8`` (NULL above the group's root) and ``top``."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("group", "size", F.expr(f"place div {SPAN}").alias("block")).agg(members.alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", ""))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.when(_depth() > k, _parents(F.col(f"level{k}"))))
    return blocks.withColumn("top", F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)]))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, of their tops, and so on up to one block in each group."""
    tiers = [stored(_blocks(nodes), "manifest-blocks")]
    while not tiers[-1].where(F.col("size") > SPAN).isEmpty():
        tops = tiers[-1].select("group", F.ceil(F.col("size") / SPAN).alias("size"), F.col("block").alias("place"), F.col("top").alias("digest"), F.lit(0).alias("row"))
        tiers.append(stored(_blocks(tops), "manifest-blocks"))
    return tiers


def _siblings(node: Column) -> Column:
    """What stands left and right of a node, or of its ancestor, in its pair on each level of the block."""
    steps = []
    for k in range(LEVELS):
        at = F.shiftright(node["place"] % SPAN, k).cast("int")
        odd = at % 2
        left = F.substring(F.col(f"level{k}"), (at - odd) * WIDTH + 1, odd * WIDTH)
        right = F.substring(F.col(f"level{k}"), (at + 1) * WIDTH + 1, (1 - odd) * WIDTH)
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    return F.slice(F.array(*steps), 1, F.least(_depth(), F.lit(LEVELS)))


def _proven(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``group``, ``digest``, ``row`` and ``siblings`` up to the root for every node, with the columns of ``roots``.

    ``roots`` has ``group``, ``siblings`` above the group's root, and columns to hand down.
    """
    handed = [c for c in roots.columns if c not in ("group", "siblings")]
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        joined = tier.join(above.withColumnRenamed("siblings", "upper"), ["group", "block"])
        nodes = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["digest"].alias("digest"), n["row"].alias("row"), F.concat(_siblings(n), F.col("upper")).alias("siblings")))
        found = joined.select("group", *handed, F.inline(nodes))
        above = found.select("group", F.col("place").alias("block"), "siblings", *handed)
    return found


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``siblings`` to rows whose digest is in the column ``leaf``.

    The rows of a ``group`` ascend by ``order``, NULL first and ties by leaf.
    While a level has several nodes, every two consecutive ones are hashed
    together, a last single one alone. ``subroot`` is what remains of a group;
    the subroots, ordered by group (NULL first, then by UTF-8 bytes), give
    ``root`` likewise. ``siblings`` lists, level by level, the digests that
    stand ``left`` and ``right`` of the row's branch (empty if none).

    Repeated rows are leaves of their own. No rows give no rows. Other columns
    are kept, whatever their names, except for the three that are added.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    keys = [f"key{i}" for i in range(len(order))]
    leaves = rows.select(name.alias("group"), F.col(leaf).alias("digest"), kept.alias("row"), *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)])
    tiers = _tiers(_placed(leaves, [*keys, "digest"]))
    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("top").alias("digest"), F.col("group").alias("row"))
    top = _tiers(_placed(subroots, ["row"]))
    root = top[-1].select("group", F.col("top").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings"))
    groups = _proven(top, root).select(F.col("row").alias("group"), F.col("digest").alias("subroot"), "root", "siblings")
    return _proven(tiers, stored(groups, "manifest-roots")).select("row.*", "subroot", "root", "siblings")


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, level by level."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with these siblings: the manifest's root only if the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
