"""The load ledger: an append-only Parquet table of load outcomes.

Each row records one outcome of a calendar run (``tic_load``), a history
backfill (``initial_load``) or a refresh (``current_load``). Rows are never
changed; a ticker's state is read from all rows, so a later ERROR never
undoes an earlier OK.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOGGER = "parse_logger"
LEDGER_SCHEMA = (
    "logged_at timestamp_ntz, logger string, ticker string, step string, status string, "
    "description string, snapshot_date date"
)
LEDGER_COLUMNS = ["logged_at", "logger", "ticker", "step", "status", "description", "snapshot_date"]


def ledger_rows(outcomes: DataFrame, logged_at: Column | dt.datetime) -> DataFrame:
    """Outcomes ``(snapshot_date, ticker, step, status, description)`` as ledger rows.

    Commas in the description become semicolons, as in the original CSV ledger.
    """
    # A wall-clock time is passed as text so that no time zone is applied to it.
    at = logged_at if isinstance(logged_at, Column) else F.to_timestamp_ntz(F.lit(logged_at.isoformat(sep=" ")))
    return outcomes.select(
        at.cast("timestamp_ntz").alias("logged_at"),
        F.lit(LOGGER).alias("logger"),
        F.col("ticker").cast("string"),
        F.col("step").cast("string"),
        F.col("status").cast("string"),
        F.translate(F.coalesce(F.col("description"), F.lit("")), ",", ";").alias("description"),
        F.col("snapshot_date").cast("date"),
    )


def append_ledger(outcomes: DataFrame, path: str, logged_at: Column | dt.datetime) -> None:
    """Append one row per outcome; existing rows are never touched."""
    ledger_rows(outcomes, logged_at).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended so far (an empty table if nothing was appended yet)."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:  # the ledger folder does not exist before the first append
        return spark.createDataFrame([], LEDGER_SCHEMA)


def with_snapshot_date(load_log: DataFrame) -> DataFrame:
    """A ledger table written without ``snapshot_date`` (older runs) gets NULL there."""
    if "snapshot_date" in load_log.columns:
        return load_log.select(*LEDGER_COLUMNS)
    return load_log.withColumn("snapshot_date", F.lit(None).cast("date")).select(*LEDGER_COLUMNS)
