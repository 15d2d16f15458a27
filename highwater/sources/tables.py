"""Reading the feed tables and storing results.

Stored tables live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), or its warehouse folder when no checkpoint folder
is set; a cluster points both at storage every executor can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highwater.sources.prices import (
    DAILY_CLOSES_SCHEMA,
    EXCHANGES_SCHEMA,
    INDEX_LEVELS_SCHEMA,
    INSTRUMENTS_SCHEMA,
    QUOTE_LINES_SCHEMA,
    price_scan,
)

SCHEMAS: dict[str, StructType] = {
    "daily_closes": DAILY_CLOSES_SCHEMA,
    "index_levels": INDEX_LEVELS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "exchanges": EXCHANGES_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of feed table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads feed table ``name`` with its declared schema (fails on a mismatch)."""
    return price_scan(spark, table_path(tables_dir, name), SCHEMAS[name])


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables.

    ``<spark.checkpoint.dir>/tables`` when the session names a checkpoint
    folder, else ``<spark.sql.warehouse.dir>/highwater``: both are folders the
    cluster configures for every executor to reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return f"{root.rstrip('/')}/tables"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/highwater"


def run_scoped_path(spark: SparkSession, name: str, source: str) -> str:
    """Stored-table location for state derived from ``source``: one table per input folder."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{name}/{digest}"


#: False on the one row that stands for a partition without rows.
LIVE = "_live"


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, written by ``overwrite_partitions``; None if there is none yet."""
    try:
        return spark.read.parquet(path).where(LIVE).drop(LIVE)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_partitions(rows: DataFrame, path: str, parts: DataFrame, gather: bool = False) -> None:
    """Replaces the partitions listed in ``parts`` by ``rows``; all others stay as they are.

    ``parts`` has the partition columns, ``rows`` has them among its own. Spark
    writes the new files beside the old ones and swaps the partitions once all
    are written, so a failed run leaves the old rows. A partition left without
    rows keeps a single row that readers skip. With ``gather``, the rows of a
    partition meet in few tasks, so that files follow the data.
    """
    by = parts.columns
    marks = parts.withColumn(LIVE, F.lit(False))
    written = rows.withColumn(LIVE, F.lit(True)).unionByName(marks, allowMissingColumns=True)
    if gather:
        written = written.hint("rebalance", *by)
    written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df`` as the table at ``path``, replacing earlier contents, and returns the table as read back.

    The new rows take over only once all of them are written; a failed run
    leaves the earlier contents.
    """
    only = df.sparkSession.range(1).select(F.lit(0).alias("_part"))
    overwrite_partitions(df.withColumn("_part", F.lit(0)), path, only)
    return stored_rows(df.sparkSession, path).select(*[F.col(f"`{c}`") for c in df.columns])
