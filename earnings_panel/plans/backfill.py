"""Resumable history backfill, one calendar snapshot day at a time.

A run for day D:

1. reads D's stored calendar (a missing date is an error);
2. finds pending tickers: no ``initial_load`` OK row logged since midnight of
   D minus the freshness window, counting the input ledger and every row
   appended by earlier runs;
3. builds the history of the pending tickers only;
4. replaces the successful tickers' rows in D's stored history, rewriting only
   the buckets that hold these tickers;
5. appends one ``initial_load`` OK or ERROR ledger row per pending ticker;
6. appends the counts of the run to the store's reports.

Publishing comes before the ledger append, so a run stopped in between
repeats an idempotent merge. A second run finds only the failed tickers
pending, and they fail again without touching the history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.operators import ledger_ops as LO
from earnings_panel.plans import history as H
from earnings_panel.plans.calendar import CALENDAR_COLUMNS, fiscal_shift, history_requests
from earnings_panel.sources import ledger, snapshots
from earnings_panel.sources.parts import BucketedTable

HISTORY_STORE = "history"
CALENDAR_STORE = "tickers"


REPORT_SCHEMA = "snapshot_date date, pending long, loaded long, failed long, finished_at timestamp_ntz"


@dataclass
class BackfillStore:
    """Where a backfill keeps its state: calendar snapshots, histories, ledger, run reports."""

    root: str
    buckets: int = 64  # of each day's history; counts only when a day is new

    @property
    def calendar_root(self) -> str:
        return f"{self.root}/store"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    def history(self, spark: SparkSession, day: dt.date) -> BucketedTable:
        return BucketedTable(spark, f"{self.root}/{HISTORY_STORE}/snapshot_date={day.isoformat()}", "ticker", self.buckets)

    def reports(self, spark: SparkSession) -> DataFrame:
        """Pending, loaded and failed tickers of every run that came to its end."""
        return spark.read.schema(REPORT_SCHEMA).parquet(self.reports_path)


@dataclass
class BackfillReport:
    snapshot_date: dt.date
    pending: int
    loaded: int
    failed: int


def _empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "snapshot_date date, ticker string, calendar_qidx int, source string, fiscal_qidx int, "
        "eps double, revenue double",
    )


def backfill_day(
    spark: SparkSession,
    store: BackfillStore,
    input_ledger: DataFrame,
    estimate_pages: DataFrame,
    day: dt.date,
    window_days: int = 3,
    parsed_pages: DataFrame | None = None,
) -> BackfillReport:
    """One backfill run for ``day``; ``parsed_pages`` may hold pages parsed once for all days."""
    return _backfill_round(spark, store, input_ledger, estimate_pages, day, window_days, parsed_pages)[0]


def _backfill_round(
    spark: SparkSession,
    store: BackfillStore,
    input_ledger: DataFrame,
    estimate_pages: DataFrame,
    day: dt.date,
    window_days: int,
    parsed_pages: DataFrame | None,
) -> tuple[BackfillReport, DataFrame]:
    """The report of one run, and the parsed pages of its failed tickers: all that a next run for ``day`` asks for."""
    calendar = snapshots.read_snapshot(spark, store.calendar_root, CALENDAR_STORE, day).select(
        *CALENDAR_COLUMNS
    )
    seen = input_ledger.unionByName(ledger.read_ledger(spark, store.ledger_path))
    pending = LO.pending_tickers(calendar, seen, window_days)
    build = H.history_build(
        calendar.join(pending, ["snapshot_date", "ticker"], "left_semi"),
        estimate_pages,
        persist_pages=True,
        parsed_pages=parsed_pages,
    )
    outcomes = build.outcomes.checkpoint()
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("status") == "OK").alias("loaded"),
        F.count_if(F.col("status") == "ERROR").alias("failed"),
    ).first()
    if counts["loaded"]:
        ok = outcomes.where(F.col("status") == "OK").select("ticker")

        def replaced(old: DataFrame | None, new: DataFrame) -> DataFrame:
            return new if old is None else old.join(ok, "ticker", "left_anti").unionByName(new).select(*H.HISTORY_COLUMNS)

        store.history(spark, day).merge(build.history.select(*H.HISTORY_COLUMNS), ok, replaced)
    if counts["pending"]:
        ledger.append_ledger(
            outcomes.select(
                "snapshot_date", "ticker", F.lit(LO.INITIAL_LOAD).alias("step"), "status", "description"
            ),
            store.ledger_path,
            dt.datetime.combine(day, dt.time(23, 0)),
        )
    report = BackfillReport(day, counts["pending"], counts["loaded"], counts["failed"])
    spark.createDataFrame(
        [(day, report.pending, report.loaded, report.failed, dt.datetime.now())], REPORT_SCHEMA
    ).coalesce(1).write.mode("append").parquet(store.reports_path)
    failed = outcomes.where(F.col("status") == "ERROR").select("ticker")
    left = build.request_pages.where(F.col("page_id").isNotNull()).join(failed, "ticker", "left_semi")
    return report, left.select(*H.PARSED_COLUMNS).dropDuplicates(["url"])


def stored_history(spark: SparkSession, store: BackfillStore, days: list[dt.date]) -> DataFrame:
    """The current history of each day, as one table."""
    parts = [t for t in (store.history(spark, d).read() for d in days) if t is not None]
    result = _empty_history(spark)
    for part in parts:
        result = result.unionByName(part)
    return result


def backfill_until_done(
    spark: SparkSession,
    store: BackfillStore,
    input_ledger: DataFrame,
    estimate_pages: DataFrame,
    day: dt.date,
    window_days: int = 3,
    parsed_pages: DataFrame | None = None,
) -> list[BackfillReport]:
    """Repeat backfill runs for one day until nothing is pending or a run loads nothing.

    Pages do not change between runs, so a later run reads only those of the tickers that failed.
    """
    reports = []
    while True:
        report, parsed_pages = _backfill_round(
            spark, store, input_ledger, estimate_pages, day, window_days, parsed_pages
        )
        reports.append(report)
        if report.pending == 0 or report.loaded == 0:
            return reports


def parse_pages_once(calendar: DataFrame, estimate_pages: DataFrame) -> DataFrame:
    """Parse the newest fetch of every URL any calendar day may request, once.

    Checkpointed, so the per-day runs and their rounds read parsed pages
    instead of parsing again, and a lost executor does not repeat the work.
    """
    requests = history_requests(fiscal_shift(calendar))
    return H.parsed_newest_pages(requests, estimate_pages).checkpoint()
