"""Contiguous shards of near-equal byte size, from global prefix sums of row sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored


def byte_balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Cuts ``rows``, ordered by ``order``, into ``shards`` contiguous pieces of near-equal total ``size``.

    Adds ``shard`` (from 0) and ``slot`` (position within the shard, gapless
    from 0). The global order is laid out once by range partitioning; each
    partition's byte and row totals are summed, and only those totals (one row
    per partition) are accumulated in one place. Every row's offset is then its
    partition's offset plus a running sum inside the partition. A row belongs
    to the shard that holds its middle byte, so two shards differ by at most
    the size of the rows at their borders.

    Sizes must be positive. Repeated rows keep their count and each get a slot;
    ties in ``order`` may fall either way. No rows give no rows. ``rows`` may
    have other columns, but none named ``_part``, ``_row`` or like an output.
    """
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out = stored(
        laid_out.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()),
        "shard-order",
    )
    totals = laid_out.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everywhere).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_row")
    middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    placed = laid_out.join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(inside) - 1).alias("_place"),
    )
    placed = stored(placed, "shard-places")
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def text_bytes(text: Column) -> Column:
    """UTF-8 length of ``text`` plus 8 bytes for its length prefix; 8 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document with its byte-balanced shard and its slot there.

    Documents are ordered by text checksum, so copies of a text lie together
    and unrelated documents are mixed within a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_input(spark, tables_dir, "documents").select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return byte_balanced_shards(rows, ["text_crc32", "doc_id"], "size", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
