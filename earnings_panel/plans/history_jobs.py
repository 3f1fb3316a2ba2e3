"""Estimate-page and history jobs over a folder of input tables.

``job(spark, tables_dir) -> DataFrame``. The history jobs build the calendar
first (by sector, good days only) and then the aligned history of its tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.operators import estimates as E
from earnings_panel.plans import history as H
from earnings_panel.plans.calendar_jobs import latest_calendar, sector_calendar
from earnings_panel.sources import ledger
from earnings_panel.sources.tables import ESTIMATE_PAGES, new_work_dir, read_table


def _estimate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ESTIMATE_PAGES)


def history_build(spark: SparkSession, tables_dir: str, latest_only: bool = False,
                  persist_pages: bool = False, calendar: DataFrame | None = None) -> H.HistoryBuild:
    """History stages over the sector calendar (all good days, or the latest one)."""
    if calendar is None:
        calendar = latest_calendar(spark, tables_dir) if latest_only else sector_calendar(spark, tables_dir)
    return H.history_build(calendar, _estimate_pages(spark, tables_dir), persist_pages=persist_pages)


def latest_history_with_calendar(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """History rows of the latest good snapshot day, and that day's calendar, from one build."""
    calendar = latest_calendar(spark, tables_dir)
    return history_build(spark, tables_dir, calendar=calendar).history, calendar


def latest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of the latest good snapshot day only."""
    return latest_history_with_calendar(spark, tables_dir)[0]


# --- page extraction -----------------------------------------------------------------


def extract_page_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.extract_page_blocks(_estimate_pages(spark, tables_dir))


def extract_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.metric_rows(E.estimate_tables(_estimate_pages(spark, tables_dir)))


def qualify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.qualified_sources(E.estimate_tables(_estimate_pages(spark, tables_dir)))


def unpivot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.unpivot_cells(E.estimate_tables(_estimate_pages(spark, tables_dir)))


def estimate_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed estimate page fetches, written to a quarantine table."""
    quarantine = E.page_quarantine(E.estimate_tables(_estimate_pages(spark, tables_dir)))
    path = new_work_dir(spark, "estimate-quarantine")
    quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- history stages ------------------------------------------------------------------


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per requested ticker; the malformed pages go to a quarantine table with their reason."""
    build = history_build(spark, tables_dir, persist_pages=True)
    H.quarantined_pages(build.request_pages).write.parquet(new_work_dir(spark, "history-quarantine"))
    return build.requested_outcomes


def dedupe_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_build(spark, tables_dir).cells.select(
        "snapshot_date", "ticker", "metric", "source", "fiscal_qidx", "page_rank", "value"
    )


def align_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.align_quarters(history_build(spark, tables_dir).cells).select(
        "snapshot_date", "ticker", "metric", "source", "fiscal_qidx", "calendar_qidx", "value"
    )


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_build(spark, tables_dir).history


def log_outcomes(build: H.HistoryBuild, ledger_path: str) -> None:
    """Append one ``initial_load`` row per history outcome, logged at 23:00 of the day."""
    outcomes = build.outcomes.select(
        "snapshot_date", "ticker", F.lit("initial_load").alias("step"), "status", "description"
    )
    logged_at = F.to_timestamp_ntz(F.concat(F.col("snapshot_date").cast("string"), F.lit(" 23:00:00")))
    ledger.append_ledger(outcomes, ledger_path, logged_at)


def build_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every calendar ticker; its outcome, OK or the reason it failed, goes to a ledger."""
    build = history_build(spark, tables_dir, persist_pages=True)
    log_outcomes(build, new_work_dir(spark, "history-ledger"))
    return build.history


def ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after the outcomes of a history build were appended."""
    path = new_work_dir(spark, "ledger")
    log_outcomes(history_build(spark, tables_dir), path)
    return ledger.read_ledger(spark, path)
