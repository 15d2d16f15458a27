"""Vendor price feeds: typed scans and the latest-revision rule.

A feed delivers closes with repeats, corrections and late rows. The clean
history keeps one close per series and day: the row received last, ties
broken by the larger close with NULL lowest. Picking it is a single
``groupBy`` whose partial (map-side) aggregation collapses redeliveries
before the shuffle, so a pair or series with many copies never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

import pandas as pd
from pyarrow import ArrowInvalid, ArrowNotImplementedError, fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DAILY_CLOSES_SCHEMA = StructType(
    [
        StructField("instrument_id", LongType()),
        StructField("exchange_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("close_price", DecimalType(8, 2)),
        StructField("volume", LongType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

INDEX_LEVELS_SCHEMA = StructType(
    [
        StructField("index_id", LongType()),
        StructField("index_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("close_price", DecimalType(8, 2)),
        StructField("received_at", TimestampType()),
    ]
)

INSTRUMENTS_SCHEMA = StructType(
    [
        StructField("instrument_id", LongType()),
        StructField("ticker", StringType()),
        StructField("instrument_name", StringType()),
        StructField("exchange_id", LongType()),
        StructField("kind", StringType()),
        StructField("currency", StringType()),
        StructField("sector", StringType()),
        StructField("listed_on", DateType()),
        StructField("delisted_on", DateType()),
        StructField("updated_at", TimestampType()),
    ]
)

EXCHANGES_SCHEMA = StructType(
    [
        StructField("exchange_id", LongType()),
        StructField("exchange_code", StringType()),
        StructField("exchange_name", StringType()),
        StructField("currency", StringType()),
        StructField("utc_offset", StringType()),
        StructField("trades_saturday", BooleanType()),
        StructField("opened_on", DateType()),
    ]
)

QUOTE_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("raw_line", StringType()),
        StructField("received_at", TimestampType()),
    ]
)


def _files_lacking_columns(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """A few of the table's files that lack some of the columns, each with what it lacks.

    Tasks read the footers, so the work spreads however many files there are.
    Files in a store that pyarrow cannot open are not looked at.
    """

    def lacking(batches):
        for rows in batches:
            found = []
            for uri in rows["path"]:
                try:
                    store, name = fs.FileSystem.from_uri(quote(uri, safe=":/@"))
                except (ArrowInvalid, ArrowNotImplementedError):
                    continue
                there = parquet.read_schema(name, filesystem=store).names
                if missing := [n for n in names if n not in there]:
                    found.append(f"{', '.join(missing)}: missing in {uri}")
            yield pd.DataFrame({"problem": found}, dtype="object")

    files = spark.read.format("binaryFile").load(path).select("path")
    return [r["problem"] for r in files.mapInPandas(lacking, "problem string").limit(3).collect()]


def price_scan(spark: SparkSession, path: str, schema: StructType = DAILY_CLOSES_SCHEMA) -> DataFrame:
    """Read a Parquet table with an explicit schema, failing on any mismatch.

    Every declared column must exist in every file with the declared type;
    otherwise a ``ValueError`` names the offending columns and, where only some
    files lack them, the files. Files whose types contradict each other fail
    in Spark's own schema merge. Rows are returned as stored (repeats, NULLs and
    text untouched). Only the declared columns are read, so the scan prunes the rest.
    """
    stored = spark.read.option("mergeSchema", True).parquet(path)
    found = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} != {field.dataType.simpleString()}")
    if not problems and len(stored.inputFiles()) > 1:
        problems = _files_lacking_columns(spark, path, schema.names)
    if problems:
        raise ValueError(f"schema mismatch in {path}: " + "; ".join(problems))
    return stored.select(*[F.col(f.name) for f in schema.fields])


def price_scan_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read delimited price files with an explicit schema, failing on the first malformed value.

    ``FAILFAST`` turns a value that does not fit its declared type (such as
    a close above ``decimal(8,2)``'s maximum) into an error instead of a NULL.
    Decimals with more places are rounded half up to the declared scale.
    """
    return spark.read.schema(schema).option("header", header).option("mode", "FAILFAST").csv(path)


# Revision codes order (received_at, close_price) rows as one decimal: the
# arrival time in microseconds, then the close in cents shifted to be
# positive, with 0 for a NULL close. A missing arrival time sorts first.
_CLOSE_SPAN = 10**9
_CLOSE_SHIFT = 10**8 + 1
_NO_ARRIVAL = -(10**17)


def _arrival_micros(received_at: Column) -> Column:
    return F.coalesce(F.unix_micros(received_at), F.lit(_NO_ARRIVAL)).cast("decimal(38,0)")


def revision_code(received_at: Column, close_price: Column) -> Column:
    """A ``decimal(38,0)`` whose order is that of ``struct(received_at, close_price)``.

    NULLs sort below any value in both fields, as in a struct. The close must
    be a ``decimal(8,2)`` price. Unlike a struct, the code is a fixed-width
    value, so a ``max`` over it runs as a hash aggregation.
    """
    cents = F.coalesce((close_price * 100).cast("bigint") + F.lit(_CLOSE_SHIFT), F.lit(0))
    return _arrival_micros(received_at) * F.lit(_CLOSE_SPAN) + cents


def latest_revision(
    feed: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    date_col: str = "trade_date",
    revisions: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the close received last, ties to the larger close, NULL lowest.

    Rows with a NULL ``date_col`` are skipped. Output columns: ``keys``,
    ``carry`` (taken as their max, for attributes fixed by the key),
    ``close_price`` and ``received_at`` of the chosen row, and ``revisions``,
    the number of input rows of the key, repeats included. A row may stand for
    several: the column ``revisions`` then says for how many.

    The winner has the largest ``revision_code``, and its arrival time is the
    max of ``received_at``. All aggregates have fixed-width values, so the
    aggregation is hashed and partially applied before the shuffle.
    """
    return (
        feed.where(F.col(date_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.max_by("close_price", revision_code(F.col("received_at"), F.col("close_price"))).alias("close_price"),
            F.max("received_at").alias("received_at"),
            (F.sum(revisions) if revisions else F.count(F.lit(1))).alias("revisions"),
            *[F.max(c).alias(c) for c in carry],
        )
        .select(*keys, *carry, "close_price", "received_at", "revisions")
    )


def latest_closes(feed: DataFrame, series: str, date_col: str = "trade_date") -> DataFrame:
    """The closes that ``latest_revision`` picks, for work that goes on series by series.

    Columns: ``series``, ``date_col``, ``close_price``. Rows are shuffled and
    sorted once, by series: the winner is the last row of its day, and windows
    over the series in date order reuse the sort. Nearly every row of a feed is
    the only one of its day, so collapsing days before the shuffle would only
    fill memory with them. Sorts spill to disk, however many copies a day has.
    """
    arrivals = Window.partitionBy(series).orderBy(date_col, "received_at", "close_price")
    next_day = F.lead(date_col).over(arrivals)
    rows = feed.where(F.col(date_col).isNotNull()).select(series, date_col, "close_price", "received_at")
    last = rows.withColumn("_next", next_day).where(F.col("_next").isNull() | (F.col("_next") != F.col(date_col)))
    return last.select(series, date_col, "close_price")


def positive_or_null(close: Column) -> Column:
    """True where a chosen close is usable: NULL, or above zero."""
    return close.isNull() | (close > 0)


def last_close_date(feed: DataFrame, series: str) -> DataFrame:
    """The last day with a usable chosen close in any series, as the only row and column, ``latest``.

    If the last usable row of a series is dated after all its unusable ones, its day
    has a usable close whichever row is chosen. So the latest such day is a lower
    bound, and closes need choosing only from there on.
    """
    usable = positive_or_null(F.col("close_price"))
    last_rows = feed.groupBy(series).agg(
        F.max(F.when(usable, F.col("trade_date"))).alias("usable"), F.max(F.when(~usable, F.col("trade_date"))).alias("unusable")
    )
    bound = last_rows.where("unusable IS NULL OR usable > unusable").agg(F.max("usable"))
    recent = feed.where(F.col("trade_date") >= F.coalesce(bound.scalar(), F.lit("0001-01-01").cast("date")))
    return latest_closes(recent, series).where(usable).agg(F.max("trade_date").alias("latest"))


def load_index_levels(index_levels: DataFrame) -> DataFrame:
    """Clean daily history of each benchmark index, latest revision per day.

    Columns: index_id, index_code, trade_date, close_price (possibly NULL).
    """
    return latest_revision(index_levels, ["index_id", "trade_date"], carry=["index_code"]).select(
        "index_id", "index_code", "trade_date", "close_price"
    )


def load_daily_closes(daily_closes: DataFrame) -> DataFrame:
    """Curated closes: one row per instrument and day, latest revision wins.

    Days whose winning close is 0.00 or less are left out (see
    ``daily_closes_quarantine``); a NULL winning close stays.
    Columns: instrument_id, trade_date, close_price, received_at, revisions.
    """
    return (
        latest_revision(daily_closes, ["instrument_id", "trade_date"])
        .where(positive_or_null(F.col("close_price")))
    )


def daily_closes_quarantine(daily_closes: DataFrame) -> DataFrame:
    """Feed rows and days kept out of the curated closes, with a reason.

    ``null_trade_date``: each feed row without a date. ``non_positive_close``:
    each day whose winning close is 0.00 or less, with that winner and the
    day's revision count, so a later merge can still compare against it.
    """
    undated = daily_closes.where(F.col("trade_date").isNull()).select(
        "instrument_id",
        "trade_date",
        "close_price",
        "received_at",
        F.lit(1).cast("bigint").alias("revisions"),
        F.lit("null_trade_date").alias("reason"),
    )
    non_positive = (
        latest_revision(daily_closes, ["instrument_id", "trade_date"])
        .where(~positive_or_null(F.col("close_price")))
        .withColumn("reason", F.lit("non_positive_close"))
    )
    return undated.unionByName(non_positive)
