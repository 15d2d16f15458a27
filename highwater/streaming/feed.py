"""Structured Streaming over the vendor feed: curated closes and views kept current.

The feed is read with the file stream source (new Parquet files of a table,
optionally narrowed by a file-name glob). Each micro-batch goes through
``foreachBatch``:

1. its rows are merged into the closes table (latest revision wins, revisions
   summed), a commutative merge, so late rows and corrections of any age
   apply whenever they arrive and no watermark drops them;
2. each derived view (forward returns, new-high alerts, running highs,
   per-instrument return sums) is rewritten from the first year that the batch
   can affect, so a late row revises every entry it reaches and retracts alerts
   it invalidates.

Tables record the last micro-batch they have seen. After a restart Spark replays
the last unfinished batch from its checkpoint; what already holds that batch
skips it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.plans.maintain import FeedTable, View, buckets_for, curated_view, merge_closes, read_or_empty, refresh_view, touched_parts
from highwater.sources.prices import DAILY_CLOSES_SCHEMA

FEED_COLUMNS = ["instrument_id", "trade_date", "close_price", "received_at"]


class FeedStream:
    """Keeps a closes table and derived views under ``root`` current from a feed stream."""

    def __init__(self, spark: SparkSession, root: str, derived: dict[str, View] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.closes = FeedTable(spark, f"{self.root}/closes")
        self.derived = {name: (FeedTable(spark, f"{self.root}/{name}"), view) for name, view in (derived or {}).items()}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merges one micro-batch and refreshes the derived views it affects (idempotent per batch id)."""
        rows = batch.select(*FEED_COLUMNS)
        done, buckets = self.closes.progress() or (-1, buckets_for(rows.count()))
        pending = [(t, view) for t, view in self.derived.values() if (t.progress() or (-1,))[0] < batch_id]
        if done >= batch_id and not pending:
            return
        changed = touched_parts(rows, buckets)
        if done < batch_id:
            merge_closes(self.closes, rows, batch_id, buckets, changed)
            self.closes.advance(batch_id, buckets)
        for table, view in pending:
            refresh_view(self.closes, table, view, changed, buckets)
            table.advance(batch_id, buckets)

    def run(self, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
        """Processes every feed file available now under ``source_dir``, then returns."""
        reader = self.spark.readStream.schema(DAILY_CLOSES_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source_dir)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def curated(self) -> DataFrame:
        """The curated closes: latest revision per instrument and day, non-positive days left out."""
        return curated_view(self.closes.read(), self.spark)

    def view(self, name: str, empty_schema: str) -> DataFrame:
        """Rows of derived view ``name`` (an empty frame with ``empty_schema`` before any batch)."""
        return read_or_empty(self.derived[name][0], empty_schema)
