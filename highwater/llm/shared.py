"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.sources.tables import storage_root, table_path

#: ASCII white space, as a character class body for Java and Python patterns.
BLANK = r"\x20\x09-\x0D"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one of the corpus tables (documents, pages, embeddings)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and returns it as read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and values that depend on how rows were dealt out stay fixed.
    """
    path = f"{storage_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for NULL or blank text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{BLANK}]+|[{BLANK}]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANK}]+"))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")
