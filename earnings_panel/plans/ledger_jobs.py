"""Ledger jobs over a folder of input tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnings_panel.operators import ledger_ops as LO
from earnings_panel.plans.calendar_jobs import sector_calendar
from earnings_panel.sources.tables import LOAD_LOG, new_work_dir, read_table

FRESHNESS_DAYS = 3


def _load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAD_LOG)


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.load_status(sector_calendar(spark, tables_dir), _load_log(spark, tables_dir), FRESHNESS_DAYS)


def pending_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.pending_tickers(sector_calendar(spark, tables_dir), _load_log(spark, tables_dir), FRESHNESS_DAYS)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.load_summary(load_status(spark, tables_dir))


def last_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.last_load_report(_load_log(spark, tables_dir))


def ledger_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the ledger and store the cleaned table."""
    cleaned = LO.ledger_clean(_load_log(spark, tables_dir))
    path = new_work_dir(spark, "ledger-clean")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ledger_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.ledger_error_summary(_load_log(spark, tables_dir))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.failure_streaks(_load_log(spark, tables_dir))


# Reference SQL (DuckDB, input tables as views under their names), used by the tests.

LEDGER_CLEAN_SQL = """
SELECT logged_at, logger,
       CASE WHEN ticker IS NULL OR ticker = '' THEN NULL ELSE ticker END AS ticker,
       CASE WHEN step = 'initial_report' THEN 'initial_load' ELSE step END AS step,
       status,
       coalesce(description, '') AS description,
       (ticker IS NULL OR ticker = '') AS run_level,
       count(*)::BIGINT AS occurrences
FROM load_log
GROUP BY logged_at, logger, ticker, step, status, description
"""

LEDGER_ERROR_SUMMARY_SQL = """
SELECT step,
       regexp_replace(split_part(split_part(coalesce(description, ''), chr(10), 1), ':', 1),
                      '^\\s+|\\s+$', '', 'g') AS kind,
       count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN ticker <> '' THEN ticker END)::BIGINT AS tickers,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at
FROM load_log
WHERE status = 'ERROR'
GROUP BY ALL
"""

LAST_LOAD_REPORT_SQL = """
SELECT ticker,
       max(CASE WHEN status = 'OK' AND step = 'tic_load' THEN logged_at END) AS last_tic_load,
       max(CASE WHEN status = 'OK' AND step = 'initial_load' THEN logged_at END) AS last_initial_load,
       max(CASE WHEN status = 'OK' AND step = 'current_load' THEN logged_at END) AS last_current_load
FROM load_log
WHERE ticker IS NOT NULL AND ticker <> ''
GROUP BY ticker
"""

FAILURE_STREAKS_SQL = """
WITH r AS (
    SELECT DISTINCT logged_at, logger, ticker, step, status, description
    FROM load_log
    WHERE step IN ('initial_load', 'initial_report') AND ticker IS NOT NULL AND ticker <> ''
), o AS (
    SELECT ticker, status,
           row_number() OVER (PARTITION BY ticker
                              ORDER BY logged_at, CASE WHEN status = 'ERROR' THEN 0 ELSE 1 END, status) AS seq
    FROM r
), islands AS (
    SELECT ticker, seq - row_number() OVER (PARTITION BY ticker ORDER BY seq) AS grp
    FROM o WHERE status = 'ERROR'
), longest AS (
    SELECT ticker, max(n) AS longest_error_run
    FROM (SELECT ticker, grp, count(*) AS n FROM islands GROUP BY ticker, grp) GROUP BY ticker
), summary AS (
    SELECT ticker, count(*) AS attempts, count(*) FILTER (WHERE status = 'ERROR') AS errors,
           coalesce(max(seq) FILTER (WHERE status = 'OK'), 0) AS last_ok, arg_max(status, seq) AS last_status
    FROM o GROUP BY ticker
), tail_errors AS (
    SELECT o.ticker, count(*) FILTER (WHERE o.status = 'ERROR' AND o.seq > s.last_ok) AS trailing_errors
    FROM o JOIN summary s USING (ticker) GROUP BY o.ticker
)
SELECT s.ticker, s.attempts::BIGINT AS attempts, s.errors::BIGINT AS errors,
       l.longest_error_run::BIGINT AS longest_error_run, t.trailing_errors::BIGINT AS trailing_errors,
       s.last_status
FROM summary s JOIN longest l USING (ticker) JOIN tail_errors t USING (ticker)
WHERE s.errors > 0
"""
