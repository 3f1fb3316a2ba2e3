"""Daily earnings calendars from listing pages.

For each snapshot day D (a date with listing fetches) and each requested
sector page (or industry page), the last fetch of every cursor URL on D is
used. A requested path with no fetch, a non-200 last fetch or a page without
a listing table fails the whole day: such a day gives no calendar rows and
one ERROR ledger row with an empty ticker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnings_panel.functions.quarters import date_qidx, qidx_url_part
from earnings_panel.operators import listings as L
from earnings_panel.operators.taxonomy import industry_taxonomy, sector_dimension

ESTIMATE_URL_TEMPLATE = "https://estimates.example/{ticker}/{anchor}?metric_name={metric}&chart=table"
METRICS = ("eps", "revenue")
# Anchor pages lie 6, 18, ..., 66 fiscal quarters before the next one to report.
ANCHOR_PAGES = 6
ANCHOR_OFFSET = 6
ANCHOR_STEP = 12

CALENDAR_COLUMNS = [
    "snapshot_date", "ticker", "fiscal_qidx", "report_date", "session", "sector", "industry",
]


@dataclass
class CalendarBuild:
    """The pieces of one calendar build; all are lazy DataFrames."""

    kind: str
    requests: DataFrame
    days: DataFrame
    quarantine: DataFrame
    good_days: DataFrame
    rows: DataFrame


def listing_request_table(outline_lines: DataFrame) -> DataFrame:
    return L.listing_requests(sector_dimension(outline_lines), industry_taxonomy(outline_lines))


def calendar_build(outline_lines: DataFrame, listing_pages: DataFrame, kind: str) -> CalendarBuild:
    """Calendar rows, failing pages and good days for ``kind`` 'sector' or 'industry'.

    The request list and the parsed last fetches are each read by several
    branches (day checks, quarantine, rows), so both are checkpointed once:
    the pages are parsed a single time, where they are read, and a lost executor
    does not repeat the parsing.
    """
    requests = listing_request_table(outline_lines).checkpoint()
    fetches = L.requested_fetches(listing_pages, requests, kind)
    parsed = L.last_fetch_per_day(L.parse_listing_pages(fetches, opened_only=(kind == L.INDUSTRY))).checkpoint()
    days = L.snapshot_days(listing_pages)
    quarantine = L.day_quarantine(days, requests, parsed, kind)
    good = days.join(quarantine.select("snapshot_date"), "snapshot_date", "left_anti")
    rows = L.calendar_rows(parsed, good, kind)
    return CalendarBuild(kind, requests, days, quarantine, good, rows)


def one_row_per_ticker(calendar: DataFrame, *more_keys: str) -> DataFrame:
    """Each ticker once per day (and value of ``more_keys``): its row of the smallest (sector, industry)."""
    first = Window.partitionBy("snapshot_date", "ticker", *more_keys).orderBy(
        F.col("sector").asc_nulls_last(), F.col("industry").asc_nulls_first()
    )
    return calendar.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def fiscal_shift(calendar: DataFrame) -> DataFrame:
    """``q_shift = fiscal_qidx - (qidx(snapshot_date) - 1)`` per (day, ticker).

    The next quarter to report is taken to be the calendar quarter before the
    snapshot's; the snapshot date is used, never the report date.
    """
    one = one_row_per_ticker(calendar)
    return one.select(
        "snapshot_date",
        "ticker",
        "fiscal_qidx",
        (F.col("fiscal_qidx") - (date_qidx(F.col("snapshot_date")) - F.lit(1))).cast("int").alias("q_shift"),
        "sector",
    )


def history_requests(shifts: DataFrame, url_template: str = ESTIMATE_URL_TEMPLATE) -> DataFrame:
    """Six anchor pages times two metrics per (day, ticker), newest page first.

    This is the one intended expansion: 12 rows per calendar ticker.
    """
    ranked = shifts.where(F.col("fiscal_qidx").isNotNull()).select(
        "snapshot_date", "ticker", "fiscal_qidx", "q_shift",
        F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_PAGES - 1))).alias("page_rank"),
    ).select(
        "*", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"),
    )
    anchor = (F.col("fiscal_qidx") - F.lit(ANCHOR_OFFSET) - F.lit(ANCHOR_STEP) * F.col("page_rank")).cast("int")
    fmt = url_template.replace("%", "%%").format(ticker="%s", anchor="%s", metric="%s")
    return ranked.select(
        "snapshot_date", "ticker",
        F.col("page_rank").cast("int").alias("page_rank"),
        "metric",
        anchor.alias("anchor_qidx"),
        F.format_string(fmt, F.col("ticker"), qidx_url_part(anchor), F.col("metric")).alias("url"),
        "q_shift",
    )


def run_report(build: CalendarBuild, ledger: DataFrame) -> DataFrame:
    """Per snapshot day: its tickers, those the ledger has as loaded that day, and duplicates."""
    group = F.concat_ws(".", "sector", "industry")
    listed = build.rows.groupBy("snapshot_date", "ticker").agg((F.count_distinct(group) > 1).alias("twice"))
    loaded = ledger.where((F.col("step") == "tic_load") & (F.col("status") == "OK")).select(
        F.to_date("logged_at").alias("snapshot_date"), "ticker", F.lit(True).alias("found")
    ).distinct()
    counts = listed.join(loaded, ["snapshot_date", "ticker"], "left").groupBy("snapshot_date").agg(
        F.count("*").alias("tickers"), F.count("found").alias("loaded"), F.count_if("twice").alias("duplicates")
    )
    failed = build.quarantine.select("snapshot_date").distinct().withColumn("failed", F.lit(True))
    none = F.lit(0).cast("bigint")
    return build.days.join(failed, "snapshot_date", "left").join(counts, "snapshot_date", "left").select(
        "snapshot_date", F.when(F.col("failed"), "ERROR").otherwise("OK").alias("status"),
        F.coalesce("tickers", none).alias("tickers"), F.coalesce("loaded", none).alias("loaded"),
        F.coalesce(F.col("tickers") - F.col("loaded"), none).alias("not_loaded"), F.coalesce("duplicates", none).alias("duplicates"),
    )


def repeated_tickers(rows: DataFrame, kind: str) -> DataFrame:
    """Tickers that one day's calendar lists in several groups: sectors, or industries of a sector."""
    return rows.groupBy("snapshot_date", F.lit(kind).alias("kind"), "ticker").agg(
        F.count(F.lit(1)).alias("groups"),
        F.array_sort(F.collect_set(F.concat_ws(".", "sector", "industry"))).alias("members"),
    ).where(F.col("groups") > 1)


def ledger_outcomes(build: CalendarBuild, step: str = "tic_load") -> DataFrame:
    """Outcomes of a calendar run: OK per ticker of a good day, one ERROR per failed day."""
    ok = build.rows.select("snapshot_date", "ticker").distinct().select(
        "snapshot_date", "ticker", F.lit(step).alias("step"), F.lit("OK").alias("status"),
        F.lit("").alias("description"),
    )
    failed = build.quarantine.groupBy("snapshot_date").agg(
        F.concat(
            F.lit(f"{build.kind} pages failed: "),
            F.array_join(F.array_sort(F.collect_set(F.concat_ws(" ", "reason", "path"))), "; "),
        ).alias("description")
    ).select(
        "snapshot_date", F.lit("").alias("ticker"), F.lit(step).alias("step"),
        F.lit("ERROR").alias("status"), "description",
    )
    return ok.unionByName(failed)
