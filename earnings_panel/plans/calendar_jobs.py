"""Calendar jobs over a folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

Jobs that store data write below a new folder in the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnings_panel.operators import listings as L
from earnings_panel.operators import taxonomy as TX
from earnings_panel.plans import calendar as C
from earnings_panel.sources import ledger, lines, snapshots
from earnings_panel.sources.tables import (
    LISTING_PAGES,
    OUTLINE_LINES,
    new_work_dir,
    read_table,
)

CALENDAR_SNAPSHOT = "tickers"
RUN_REPORT = "run_report"
REPEATED_TICKERS = "repeated_tickers"


def _outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OUTLINE_LINES)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_PAGES)


def sector_build(spark: SparkSession, tables_dir: str) -> C.CalendarBuild:
    return C.calendar_build(_outline(spark, tables_dir), _pages(spark, tables_dir), L.SECTOR)


def industry_build(spark: SparkSession, tables_dir: str) -> C.CalendarBuild:
    return C.calendar_build(_outline(spark, tables_dir), _pages(spark, tables_dir), L.INDUSTRY)


def sector_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows of every good day, by sector (no writes)."""
    return sector_build(spark, tables_dir).rows


def latest_good_day(build: C.CalendarBuild) -> DataFrame:
    """A one-row table holding the latest good snapshot day."""
    return build.good_days.agg(F.max("snapshot_date").alias("snapshot_date"))


def latest_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = sector_build(spark, tables_dir)
    return build.rows.join(latest_good_day(build), "snapshot_date", "left_semi")


# --- dimensions and line files -------------------------------------------------------


def sector_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.sector_dimension(_outline(spark, tables_dir))


def industry_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.industry_taxonomy(_outline(spark, tables_dir))


def stripped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip the outline files' lines, store them as text and read them back."""
    stripped = TX.stripped_lines(_outline(spark, tables_dir)).dropDuplicates(["file", "line_no"])
    path = new_work_dir(spark, "lines")
    lines.write_lines(stripped, path, mode="overwrite")
    return lines.read_lines(spark, path)


# --- listings ------------------------------------------------------------------------


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_listings(_pages(spark, tables_dir))


def extract_industry_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_industry_listings(_pages(spark, tables_dir))


def first_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = L.extract_listings(_pages(spark, tables_dir))
    return L.first_listing(rows).select(
        "page_id", "ticker", "row_pos", "row_class", "reports_text", "quarter_text"
    )


def type_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.type_calendar(_pages(spark, tables_dir))


def listing_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_union(_pages(spark, tables_dir))


def listing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    outline = _outline(spark, tables_dir)
    return L.request_fetch_counts(C.listing_request_table(outline), _pages(spark, tables_dir))


# --- calendars -----------------------------------------------------------------------


def run_calendar(build: C.CalendarBuild, store_root: str, ledger_path: str, logged_at_hour: int = 23) -> DataFrame:
    """Store every good day's calendar, log outcomes, and store the report of the run.

    All good days are replaced in one commit, those without rows included, and
    failed days keep what they had. The snapshot is published before the ledger
    rows are appended, so a run stopped in between only repeats a replacement.
    The report, returned as stored, counts per day the tickers that the ledger
    has as loaded; the tickers listed more than once are stored beside it.
    """
    spark = build.rows.sparkSession
    good = [row["snapshot_date"] for row in build.good_days.collect()]
    snapshots.write_snapshots(build.rows.select(*C.CALENDAR_COLUMNS), store_root, CALENDAR_SNAPSHOT, good)
    outcomes = C.ledger_outcomes(build)
    logged_at = F.to_timestamp_ntz(
        F.concat(F.col("snapshot_date").cast("string"), F.lit(f" {logged_at_hour:02d}:00:00"))
    )
    ledger.append_ledger(outcomes, ledger_path, logged_at)
    days = [row["snapshot_date"] for row in build.days.collect()]
    snapshots.write_snapshots(C.repeated_tickers(build.rows, build.kind), store_root, REPEATED_TICKERS, days)
    snapshots.write_snapshots(C.run_report(build, ledger.read_ledger(spark, ledger_path)), store_root, RUN_REPORT, days)
    return snapshots.read_snapshots(spark, store_root, RUN_REPORT)


def _build_and_store(spark: SparkSession, build: C.CalendarBuild, name: str) -> DataFrame:
    root = new_work_dir(spark, name)
    run_calendar(build, f"{root}/store", f"{root}/ledger")
    stored = snapshots.read_snapshots(spark, f"{root}/store", CALENDAR_SNAPSHOT)
    if stored is None:  # no good day at all
        return build.rows.select(*C.CALENDAR_COLUMNS).limit(0)
    return stored.select(*C.CALENDAR_COLUMNS)


def build_calendar_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build_and_store(spark, sector_build(spark, tables_dir), "calendar-by-sector")


def build_calendar_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build_and_store(spark, industry_build(spark, tables_dir), "calendar-by-industry")


def listing_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested listing pages that fail their day, written to a quarantine table."""
    outline, pages = _outline(spark, tables_dir), _pages(spark, tables_dir)
    by_sector = C.calendar_build(outline, pages, L.SECTOR).quarantine
    by_industry = C.calendar_build(outline, pages, L.INDUSTRY).quarantine
    quarantine = by_sector.unionByName(by_industry)
    path = new_work_dir(spark, "listing-quarantine")
    quarantine.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select(
        "snapshot_date", "kind", "path", "url", "page_id", "status", "reason"
    )


def listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sector_calendar(spark, tables_dir)
    counted = rows.rollup("snapshot_date", "sector").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("distinct_tickers"),
        F.grouping_id().alias("_g"),
    )
    return counted.where(F.col("_g") < 3).select("snapshot_date", "sector", "rows", "distinct_tickers")


def industry_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = industry_build(spark, tables_dir).rows
    counted = rows.rollup("snapshot_date", "sector", "industry").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("distinct_tickers"),
        F.grouping_id().alias("_g"),
    )
    return counted.where(F.col("_g") < 7).select(
        "snapshot_date", "sector", "industry", "rows", "distinct_tickers"
    )


def duplicate_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_sector = C.repeated_tickers(sector_build(spark, tables_dir).rows, L.SECTOR)
    return by_sector.unionByName(C.repeated_tickers(industry_build(spark, tables_dir).rows, L.INDUSTRY))


def calendar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = sector_build(spark, tables_dir)
    # The list of good days is tiny (one row per day): pair each with the previous one.
    order = Window.orderBy("snapshot_date")
    pairs = build.good_days.select(
        "snapshot_date", F.lag("snapshot_date").over(order).alias("prev_snapshot_date")
    ).where(F.col("prev_snapshot_date").isNotNull())
    rows = build.rows.select("snapshot_date", "sector", "ticker", "report_date", "session", "fiscal_qidx")
    new = rows.join(F.broadcast(pairs), "snapshot_date")
    old = rows.select(
        F.col("snapshot_date").alias("prev_snapshot_date"), "sector", "ticker",
        F.col("report_date").alias("old_report_date"), F.col("session").alias("old_session"),
        F.col("fiscal_qidx").alias("old_fiscal_qidx"),
    ).join(F.broadcast(pairs), "prev_snapshot_date")
    new = new.withColumn("_new_present", F.lit(True))
    old = old.withColumn("_old_present", F.lit(True))
    joined = new.join(old, ["snapshot_date", "prev_snapshot_date", "sector", "ticker"], "full")
    change = (
        F.when(F.col("_old_present").isNull(), F.lit("added"))
        .when(F.col("_new_present").isNull(), F.lit("removed"))
        .when(
            ~F.col("report_date").eqNullSafe(F.col("old_report_date"))
            | ~F.col("session").eqNullSafe(F.col("old_session"))
            | ~F.col("fiscal_qidx").eqNullSafe(F.col("old_fiscal_qidx")),
            F.lit("changed"),
        )
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "snapshot_date", "prev_snapshot_date", "sector", "ticker", "change",
        "old_report_date", F.col("report_date").alias("new_report_date"),
        "old_session", F.col("session").alias("new_session"),
        "old_fiscal_qidx", F.col("fiscal_qidx").alias("new_fiscal_qidx"),
    )


def upcoming_reports(spark: SparkSession, tables_dir: str, days_ahead: int = 13) -> DataFrame:
    one = C.one_row_per_ticker(sector_calendar(spark, tables_dir))
    ahead = F.datediff("report_date", "snapshot_date")
    return one.where(F.col("report_date").isNotNull() & ahead.between(0, days_ahead)).select(
        "snapshot_date", "ticker", "sector", "report_date", "session", "fiscal_qidx",
        ahead.cast("int").alias("days_ahead"),
    )


def report_day_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    one = C.one_row_per_ticker(sector_calendar(spark, tables_dir))
    return one.where(F.col("report_date").isNotNull()).groupBy("snapshot_date", "report_date").agg(
        F.count_if(F.col("session") == "BMO").alias("bmo"),
        F.count_if(F.col("session") == "AMC").alias("amc"),
        F.count(F.lit(1)).alias("total"),
    )


def sector_industry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_sector = sector_build(spark, tables_dir)
    by_industry = industry_build(spark, tables_dir)
    both = by_sector.good_days.join(by_industry.good_days, "snapshot_date")

    def side(build: C.CalendarBuild, tag: str) -> DataFrame:
        rows = build.rows.join(both, "snapshot_date", "left_semi")
        first = Window.partitionBy("snapshot_date", "ticker").orderBy(
            F.col("sector").asc_nulls_first(), F.col("industry").asc_nulls_first()
        )
        return rows.withColumn("_n", F.row_number().over(first)).groupBy(
            "snapshot_date", "ticker"
        ).agg(
            F.array_sort(F.collect_set("sector")).alias(f"sectors_{tag}"),
            F.first(F.when(F.col("_n") == 1, F.struct("report_date", "session", "fiscal_qidx")),
                    ignorenulls=True).alias(f"first_{tag}"),
        )

    joined = side(by_sector, "a").join(side(by_industry, "b"), ["snapshot_date", "ticker"], "full")
    same = F.when(
        F.col("first_a").isNotNull() & F.col("first_b").isNotNull(),
        F.col("first_a.report_date").eqNullSafe(F.col("first_b.report_date"))
        & F.col("first_a.session").eqNullSafe(F.col("first_b.session"))
        & F.col("first_a.fiscal_qidx").eqNullSafe(F.col("first_b.fiscal_qidx")),
    )
    sectors_a = F.coalesce("sectors_a", F.array().cast("array<string>"))
    sectors_b = F.coalesce("sectors_b", F.array().cast("array<string>"))
    return joined.select(
        "snapshot_date", "ticker", sectors_a.alias("sectors_a"), sectors_b.alias("sectors_b"),
        same.alias("same_report"),
    ).where((F.col("sectors_a") != F.col("sectors_b")) | ~F.coalesce(F.col("same_report"), F.lit(False)))


def fiscal_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fiscal_shift(sector_calendar(spark, tables_dir)).select(
        "snapshot_date", "ticker", "fiscal_qidx", "q_shift"
    )


def history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.history_requests(C.fiscal_shift(sector_calendar(spark, tables_dir))).select(
        "snapshot_date", "ticker", "page_rank", "metric", "anchor_qidx", "url"
    )



# Reference SQL (DuckDB, input tables as views under their names), used by the tests.

SECTOR_DIMENSION_SQL = """
WITH l AS (SELECT DISTINCT line_no, regexp_replace(line, '\\s+$', '') AS name
           FROM outline_lines WHERE file = 'sectors.txt')
SELECT line_no, name, replace(lower(name), ' ', '-') AS slug FROM l WHERE name <> ''
"""

INDUSTRY_TAXONOMY_SQL = """
WITH l AS (
    SELECT DISTINCT line_no, regexp_replace(line, '\\s+$', '') AS text
    FROM outline_lines WHERE file = 'industries.txt'
), t AS (
    SELECT line_no, text,
           list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '') AS toks
    FROM l
), h AS (
    SELECT *, CASE WHEN list_contains(toks, '»') THEN array_to_string(toks[1:len(toks) - 1], ' ') END AS header
    FROM t
), s AS (
    SELECT *, last_value(header IGNORE NULLS) OVER (ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sector_name
    FROM h
), w AS (
    SELECT line_no,
           list_filter(regexp_split_to_array(replace(replace(lower(sector_name), ',', ''), '.', ' dot'), '\\s+'),
                       lambda x: x <> '') AS sector_toks,
           list_filter(regexp_split_to_array(replace(replace(lower(text), ',', ''), '.', ' dot'), '\\s+'),
                       lambda x: x <> '') AS industry_toks
    FROM s WHERE header IS NULL AND len(toks) > 0 AND sector_name IS NOT NULL
)
SELECT array_to_string(sector_toks, '-') AS sector,
       array_to_string(list_transform(industry_toks, lambda x: CASE WHEN x = '&' THEN 'and' ELSE x END), '-') AS industry,
       line_no
FROM w
"""
