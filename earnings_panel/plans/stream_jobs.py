"""Streaming jobs over a folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

Each job runs its stream over everything available, with its checkpoint and
output tables in a new folder below the shared checkpoint folder, and returns
the published result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.plans.calendar_jobs import sector_build
from earnings_panel.sources.tables import ESTIMATE_PAGES, new_work_dir, read_table
from earnings_panel.streaming import calendar_stream as CS
from earnings_panel.streaming import ledger_stream as LS
from earnings_panel.streaming import refresh as R

AS_OF = dt.datetime(2026, 2, 1)


def ledger_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LS.run_ledger_status_stream(spark, tables_dir, new_work_dir(spark, "ledger-stream"))


def calendar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CS.run_calendar_stream(spark, tables_dir, new_work_dir(spark, "calendar-stream"))


def daily_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = R.run_refresh_stream(spark, tables_dir, new_work_dir(spark, "refresh-stream"))
    return R.current_history(cells, sector_build(spark, tables_dir).rows)


def history_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The current history as known at ``as_of``: only fetches and calendar days before it."""
    instant = F.to_timestamp_ntz(F.lit(as_of.isoformat(sep=" ")))  # wall-clock time, no zone applied
    pages = read_table(spark, tables_dir, ESTIMATE_PAGES).where(F.col("fetched_at") < instant)
    cells = R.newest_cells(R.fetch_cells(R.parsed_fetches(pages)))
    calendar = sector_build(spark, tables_dir).rows.where(F.col("snapshot_date") < F.lit(as_of.date()))
    return R.current_history(cells, calendar)
