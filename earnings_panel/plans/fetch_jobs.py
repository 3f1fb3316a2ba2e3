"""Fetch-level jobs: health, newest fetch per URL, duplicates, revisions, orphans.

These read the page tables directly. Counts of distinct fetches are exact
(``count_distinct`` on page_id; repeated deliveries of a fetch count once),
and grouping by URL is safe for a URL fetched very often: distinct counts are
planned as a two-level aggregation keyed first by (url, page_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnings_panel.functions.text import parse_decimal, sector_slug, strip_ws, url_first_segment
from earnings_panel.operators import estimates as E
from earnings_panel.plans.calendar_jobs import industry_build, latest_calendar, sector_build
from earnings_panel.sources.tables import ESTIMATE_PAGES, LISTING_PAGES, read_table

CONSENSUS_SOURCES = ("Crowd", "Wall_St.")


def _estimate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ESTIMATE_PAGES)


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    def summary(pages: DataFrame, kind: str) -> DataFrame:
        return pages.select(
            F.lit(kind).alias("kind"),
            F.to_date("fetched_at").alias("fetch_date"),
            "status", "page_id", "url",
            F.col("html").isNull().alias("_no_html"),
        )

    both = summary(read_table(spark, tables_dir, LISTING_PAGES), "listing").unionByName(
        summary(_estimate_pages(spark, tables_dir), "estimate")
    )
    return both.groupBy("kind", "fetch_date", "status").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.count_distinct(F.when(F.col("_no_html"), F.col("page_id"))).alias("null_html"),
        F.count_distinct("url").alias("urls"),
    )


def latest_fetch_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _estimate_pages(spark, tables_dir).select("page_id", "url", "fetched_at", "status")
    newest = F.struct("fetched_at", "page_id")
    return pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "status"), newest).alias("_n"),
        F.count_distinct("page_id").alias("fetches"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("page_id"))).alias("ok_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        "url", "_n.page_id", "_n.fetched_at", "_n.status", "fetches", "ok_fetches", "first_fetched_at"
    )


def duplicate_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _estimate_pages(spark, tables_dir).select("page_id", "url", "fetched_at")
    return pages.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("url").alias("url"), F.min("fetched_at").alias("fetched_at")
    ).where(F.col("copies") > 1)


def approx_tickers_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per fetch day (HyperLogLog++, ``rsd`` relative error)."""
    pages = _estimate_pages(spark, tables_dir).select(
        F.to_date("fetched_at").alias("fetch_date"), url_first_segment(F.col("url")).alias("ticker"), "page_id"
    )
    return pages.groupBy("fetch_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers"),
        F.count_distinct("page_id").alias("exact_fetches"),
    )


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with fetched estimate pages that no good calendar day lists.

    Fetches are summarised per ticker first (map-side combine), so a ticker
    fetched very often is reduced before any shuffle, and the anti join then
    runs on one row per ticker.
    """
    calendared = sector_build(spark, tables_dir).rows.select("ticker").unionByName(
        industry_build(spark, tables_dir).rows.select("ticker")
    ).distinct()
    pages = _estimate_pages(spark, tables_dir).select(
        url_first_segment(F.col("url")).alias("ticker"), "page_id", "fetched_at"
    )
    per_ticker = pages.groupBy("ticker").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_ticker.join(calendared, "ticker", "left_anti")


def counted_fetch_cells(estimate_pages: DataFrame) -> DataFrame:
    """Cells of every counted fetch (200, with a table, not malformed), one per (source, quarter)."""
    blocks = E.parse_estimate_pages(
        estimate_pages.select("page_id", "url", "fetched_at", "status", "html")
    ).dropDuplicates(["page_id"])
    tables = E.with_metric_table(E.with_page_keys(blocks)).withColumn("metric", F.col("table_metric"))
    cells = E.explode_cells(tables, ["page_id", "url", "fetched_at", "ticker", "metric"], first_only=True)
    return cells.withColumn("value", parse_decimal(F.col("token"))).drop("token")


def revisions(cells: DataFrame) -> DataFrame:
    """How values of one page URL change across its fetches.

    Input: cells with ``url, source, fiscal_qidx, ticker, metric, fetched_at,
    page_id, value`` (non-NULL values). Per (url, source, fiscal quarter),
    ordered by (fetched_at, page_id): the number of fetches, first and last
    value and the number of neighbouring pairs that differ. To keep a URL
    that is refetched all season from landing in one task, the sequence is
    cut into fetch-day chunks: each chunk is summarised on its own (first,
    last, internal changes), and the chunks are then chained in day order,
    adding one change wherever a chunk starts with a value other than the
    previous chunk's last.
    """
    cells = cells.withColumn("fetch_date", F.to_date("fetched_at"))
    key = ["url", "source", "fiscal_qidx"]
    within = Window.partitionBy(*key, "fetch_date").orderBy("fetched_at", "page_id")
    order = F.struct("fetched_at", "page_id")
    chunks = cells.withColumn(
        "_changed", (F.lag("value").over(within) != F.col("value")).cast("int")
    ).groupBy(*key, "fetch_date").agg(
        F.first("ticker").alias("ticker"),
        F.first("metric").alias("metric"),
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.coalesce(F.sum("_changed"), F.lit(0)).alias("changes"),
    )
    days = Window.partitionBy(*key).orderBy("fetch_date")
    chained = chunks.withColumn(
        "_boundary", (F.lag("last_value").over(days) != F.col("first_value")).cast("int")
    )
    return chained.groupBy(*key).agg(
        F.min("ticker").alias("ticker"),
        F.min("metric").alias("metric"),
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.min_by("first_value", "fetch_date").alias("first_value"),
        F.max_by("last_value", "fetch_date").alias("last_value"),
        (F.sum("changes") + F.coalesce(F.sum("_boundary"), F.lit(0))).cast("bigint").alias("changes"),
    ).select("url", "source", "fiscal_qidx", "ticker", "metric", "fetches", "first_value", "last_value", "changes")


def estimate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus (Crowd, Wall Street) values of each page URL seen in at least two counted fetches."""
    cells = counted_fetch_cells(_estimate_pages(spark, tables_dir)).where(
        F.col("source").isin(*CONSENSUS_SOURCES) & F.col("value").isNotNull()
    )
    return revisions(cells).where(F.col("fetches") >= 2)


def top_revised_tickers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` tickers whose consensus values changed most often (a top-k report)."""
    per_ticker = estimate_revisions(spark, tables_dir).groupBy("ticker").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.count_distinct("url").alias("urls")
    )
    # One row per ticker; a global top-k keeps only ``top`` rows per task before merging.
    ranked = per_ticker.orderBy(F.col("changes").desc(), F.col("ticker").asc()).limit(top)
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("ticker").asc())).cast("int")
    ).select("rank", "ticker", "changes", "urls")


def breadcrumb_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar tickers whose newest estimate page breadcrumb names another sector.

    Pages are parsed where they are read (no HTML is shuffled), the newest
    fetch with a breadcrumb per ticker is kept with a per-task top-1 before
    the exchange, and only that one row per ticker meets the calendar.
    """
    calendar = latest_calendar(spark, tables_dir)
    sectors = calendar.groupBy("ticker").agg(F.array_sort(F.collect_set("sector")).alias("calendar_sectors"))
    pages = _estimate_pages(spark, tables_dir).select("page_id", "url", "fetched_at", "status", "html")
    crumbs = E.parse_estimate_pages(pages).where(F.col("breadcrumb").isNotNull()).select(
        url_first_segment(F.col("url")).alias("ticker"), "page_id", "fetched_at", "breadcrumb"
    )
    newest = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = crumbs.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
    page_sector = sector_slug(strip_ws(F.substring_index(F.col("breadcrumb"), " » ", 1)))
    return latest.select("ticker", page_sector.alias("page_sector")).join(sectors, "ticker").where(
        ~F.array_contains("calendar_sectors", F.col("page_sector"))
    ).select("ticker", "page_sector", "calendar_sectors")


# Reference SQL (DuckDB, input tables as views under their names), used by the tests.

FETCH_HEALTH_SQL = """
WITH f AS (
    SELECT 'listing' AS kind, page_id, url, status, fetched_at, html IS NULL AS no_html FROM listing_pages
    UNION ALL
    SELECT 'estimate', page_id, url, status, fetched_at, html IS NULL FROM estimate_pages
)
SELECT kind, CAST(fetched_at AS DATE) AS fetch_date, status,
       count(DISTINCT page_id)::BIGINT AS fetches,
       count(DISTINCT CASE WHEN no_html THEN page_id END)::BIGINT AS null_html,
       count(DISTINCT url)::BIGINT AS urls
FROM f GROUP BY ALL
"""

LATEST_FETCH_PER_URL_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at, status FROM estimate_pages),
n AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM d),
a AS (SELECT url, count(*)::BIGINT AS fetches, (count(*) FILTER (WHERE status = 200))::BIGINT AS ok_fetches,
             min(fetched_at) AS first_fetched_at FROM d GROUP BY url)
SELECT n.url, n.page_id, n.fetched_at, n.status, a.fetches, a.ok_fetches, a.first_fetched_at
FROM n JOIN a USING (url) WHERE n.rn = 1
"""

DUPLICATE_FETCHES_SQL = """
SELECT page_id, count(*)::BIGINT AS copies, min(url) AS url, min(fetched_at) AS fetched_at
FROM estimate_pages GROUP BY page_id HAVING count(*) > 1
"""
