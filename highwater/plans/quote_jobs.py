"""Jobs over raw vendor quote lines: parse and quarantine, monitor, and backfill the curated closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.plans.maintain import KEYS, FeedTable, curated_view, replace_changed_parts
from highwater.sources.prices import latest_revision
from highwater.sources.quotes import ok_closes, parse_quote_lines, reject_summary
from highwater.sources.tables import read_table, replace_table, run_scoped_path

PARSED_COLUMNS = ["line_id", "feed_file", "line_no", "instrument_id", "trade_date", "close_price", "status"]


def parsed_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank, non-header quote line with its parse status (not stored)."""
    return parse_quote_lines(
        read_table(spark, tables_dir, "quote_lines"),
        read_table(spark, tables_dir, "instruments"),
        read_table(spark, tables_dir, "exchanges"),
    )


def ingest_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parses the quote lines, stores ok rows as typed closes and rejected lines in quarantine.

    The classified lines are stored once and both outputs are cut from the
    stored copy; all three tables are replaced on every run. Returns the
    classified lines.
    """
    parsed = replace_table(parsed_quote_lines(spark, tables_dir), run_scoped_path(spark, "quote_lines_parsed", tables_dir))
    replace_table(ok_closes(parsed), run_scoped_path(spark, "quote_closes", tables_dir))
    replace_table(
        parsed.where(F.col("status") != "ok").select("line_id", "feed_file", "line_no", "status", "received_at"),
        run_scoped_path(spark, "quote_lines_quarantine", tables_dir),
    )
    return parsed.select(*PARSED_COLUMNS)


def quote_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed quote lines counted by status."""
    return reject_summary(parsed_quote_lines(spark, tables_dir))


def merge_quote_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges valid quote lines into the curated closes as revisions by arrival time.

    Candidates are all feed rows and all ok quote lines, whenever they arrived
    and whatever earlier runs have seen: a grown feed, a late file or an
    instrument that has since become known change the result as a fresh run
    would. Only partitions whose rows change are rewritten, so a rerun
    with the same inputs writes nothing. Returns the curated closes.
    """
    closes = FeedTable(spark, run_scoped_path(spark, "quote_backfill_closes", tables_dir))
    feed = read_table(spark, tables_dir, "daily_closes").select("instrument_id", "trade_date", "close_price", "received_at")
    candidates = feed.unionByName(ok_closes(parsed_quote_lines(spark, tables_dir)))
    replace_changed_parts(closes, latest_revision(candidates, KEYS))
    return curated_view(closes.read(), spark)
