"""Earnings-calendar listing pages: extraction, typing and daily calendars.

A listing page is ``https://{host}/sectors/{sector}[/{industry}]?per=N&cursor=C``.
One sector or industry may span several cursor pages, and every snapshot day
fetches them again. A calendar for day D uses, for each requested URL, its
last fetch on D; one bad or missing page fails the whole day.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnings_panel.functions.quarters import fiscal_label_qidx
from earnings_panel.functions.text import url_path
from earnings_panel.operators import html_blocks
from earnings_panel.operators.estimates import spread_for_python

cloudpickle.register_pickle_by_value(html_blocks)

SECTOR = "sector"
INDUSTRY = "industry"
OPENED = "linked-row opened"
CLOSED = "linked-row closed"

_LISTING_PATH = r"^/sectors/([^/]+)(?:/([^/]+))?/?$"

_LISTING_ROW = T.StructType(
    [
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("row_class", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("reports_text", T.StringType()),
        T.StructField("quarter_text", T.StringType()),
    ]
)


def with_listing_path(pages: DataFrame) -> DataFrame:
    """Add ``path``, ``kind`` ('sector' or 'industry'), ``sector`` and ``industry`` from the URL."""
    path = url_path(F.col("url"))
    sector = F.regexp_extract(path, _LISTING_PATH, 1)
    industry = F.regexp_extract(path, _LISTING_PATH, 2)
    is_listing = path.rlike(_LISTING_PATH)
    return (
        pages.withColumn("path", path)
        .withColumn("sector", F.when(is_listing, sector))
        .withColumn("industry", F.when(is_listing & (industry != ""), industry))
        .withColumn(
            "kind",
            F.when(is_listing & (industry != ""), F.lit(INDUSTRY)).when(is_listing, F.lit(SECTOR)),
        )
    )


def parse_listing_pages(pages: DataFrame, opened_only: bool) -> DataFrame:
    """Parse every fetch with HTML once.

    Input columns: ``page_id, url, fetched_at, status, html`` plus the columns
    of :func:`with_listing_path`. Output: one row per input row with
    ``has_table`` (NULL without HTML), ``season`` and ``rows``, an array of
    ``(row_pos, row_class, ticker, reports_text, quarter_text)``.
    """
    row_classes = frozenset({OPENED} if opened_only else {OPENED, CLOSED})
    keys = ["page_id", "url", "fetched_at", "status", "path", "kind", "sector", "industry"]
    source = spread_for_python(
        pages.select(*keys, F.when(F.col("status") == 200, F.col("html")).alias("html"))
    )
    key_fields = [f for f in source.schema.fields if f.name != "html"]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("has_table", T.BooleanType()),
            T.StructField("season", T.StringType()),
            T.StructField("rows", T.ArrayType(_LISTING_ROW)),
        ]
    )
    body = functools.partial(html_blocks.listing_batches, row_classes=row_classes)
    return source.mapInArrow(body, schema)


def listing_rows(parsed: DataFrame) -> DataFrame:
    """One row per listing row of the parsed pages."""
    return parsed.select(
        "page_id", "url", "fetched_at", "path", "kind", "sector", "industry", "season",
        F.inline("rows"),
    )


def good_page_rows(listing_pages: DataFrame, kind: str) -> DataFrame:
    """All listing rows of the status-200 pages of one kind; industry pages give open rows only."""
    pages = with_listing_path(listing_pages).where((F.col("status") == 200) & (F.col("kind") == kind))
    return listing_rows(parse_listing_pages(pages, opened_only=(kind == INDUSTRY)))


def extract_listings(listing_pages: DataFrame) -> DataFrame:
    """Open and closed rows of every status-200 sector page, with position and season."""
    return good_page_rows(listing_pages, SECTOR).select(
        "page_id", "row_pos", "sector", "season", "row_class", "ticker",
        "reports_text", "quarter_text",
    )


def extract_industry_listings(listing_pages: DataFrame) -> DataFrame:
    """Open rows of every status-200 industry page, tagged ``sector.industry``."""
    return good_page_rows(listing_pages, INDUSTRY).select(
        "page_id", "row_pos", "sector", "industry",
        F.concat_ws(".", "sector", "industry").alias("tag"),
        "season", "ticker", "reports_text", "quarter_text",
    )


def listing_union(listing_pages: DataFrame) -> DataFrame:
    """All listing rows of sector and industry pages in one table, with the day of their fetch."""
    by_industry = good_page_rows(listing_pages, INDUSTRY).withColumn("row_class", F.lit("opened"))
    return good_page_rows(listing_pages, SECTOR).unionByName(by_industry).select(
        "kind", "page_id", "row_pos", F.to_date("fetched_at").alias("fetch_date"), "sector", "industry",
        "row_class", "ticker", "reports_text", "quarter_text",
    )


def first_listing(rows: DataFrame) -> DataFrame:
    """Each ticker's first row on each page, in page order."""
    first = Window.partitionBy("page_id", "ticker").orderBy("row_pos")
    return (
        rows.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def typed_listing_columns() -> list[F.Column]:
    """Report date, session and fiscal quarter from a listing row's raw text."""
    text = F.col("reports_text")
    return [
        F.try_to_date(
            F.concat_ws(
                " ",
                F.trim(F.substring(text, F.lit(1), F.greatest(F.length(text) - 3, F.lit(0)))),
                F.get(F.split(F.col("season"), " "), 1),
            ),
            "MMM d yyyy",
        ).alias("report_date"),
        F.right(text, F.lit(3)).alias("session"),
        fiscal_label_qidx(F.col("quarter_text")).alias("fiscal_qidx"),
    ]


def type_calendar(listing_pages: DataFrame) -> DataFrame:
    """Typed view of every sector listing row."""
    return good_page_rows(listing_pages, SECTOR).select(
        "page_id", "row_pos", F.to_date("fetched_at").alias("snapshot_date"), "sector",
        "ticker", *typed_listing_columns(),
    )


def listing_requests(sectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The listing path needed for each sector and for each (sector, industry)."""
    by_sector = sectors.select(
        F.concat(F.lit("/sectors/"), "slug").alias("path"),
        F.lit(SECTOR).alias("kind"),
        F.col("slug").alias("sector"),
        F.lit(None).cast("string").alias("industry"),
    )
    by_industry = taxonomy.select(
        F.concat(F.lit("/sectors/"), "sector", F.lit("/"), "industry").alias("path"),
        F.lit(INDUSTRY).alias("kind"),
        "sector",
        "industry",
    )
    return by_sector.unionByName(by_industry).dropDuplicates(["path"])


def request_fetch_counts(requests: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Fetches, OK fetches and distinct fetch days of each requested path."""
    fetched = with_listing_path(listing_pages).groupBy("path").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("page_id"))).alias("ok_fetches"),
        F.count_distinct(F.to_date("fetched_at")).alias("snapshot_days"),
    )
    # The requests come from the fixed-size outline: broadcasting them is bounded.
    return F.broadcast(requests).join(fetched, "path", "left").select(
        "path", "kind", "sector", "industry",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("fetches", "ok_fetches", "snapshot_days")],
    )


def requested_fetches(pages: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """The fetches of requested paths of ``kind``.

    ``requests`` is the fixed-size request list, so the semi join broadcasts it.
    """
    wanted = F.broadcast(requests.where(F.col("kind") == kind).select("path"))
    return with_listing_path(pages).join(wanted, "path", "left_semi")


def last_fetch_per_day(parsed: DataFrame) -> DataFrame:
    """For each day and URL, its last fetch that day.

    Takes parsed pages, so that listing rows are shuffled here and never HTML.
    """
    fetches = parsed.withColumn("snapshot_date", F.to_date("fetched_at"))
    last = Window.partitionBy("snapshot_date", "url").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc()
    )
    return fetches.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")


def snapshot_days(listing_pages: DataFrame) -> DataFrame:
    """Every date on which listing pages were fetched."""
    return listing_pages.select(F.to_date("fetched_at").alias("snapshot_date")).distinct()


def day_quarantine(days: DataFrame, requests: DataFrame, parsed_last: DataFrame, kind: str) -> DataFrame:
    """Requested pages that make a day fail, with the reason.

    ``reason`` is 'status' (last fetch not 200), 'no table' (200 without a
    listing table) or 'missing' (no fetch of the path that day; url NULL).
    The day x request grid is bounded: days times the fixed outline.
    """
    wanted = requests.where(F.col("kind") == kind).select("path")
    grid = days.crossJoin(F.broadcast(wanted))
    seen = parsed_last.select("snapshot_date", "path").distinct()
    missing = grid.join(seen, ["snapshot_date", "path"], "left_anti").select(
        "snapshot_date",
        F.lit(kind).alias("kind"),
        "path",
        F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("status"),
        F.lit("missing").alias("reason"),
    )
    bad = parsed_last.where((F.col("status") != 200) | ~F.coalesce("has_table", F.lit(False))).select(
        "snapshot_date",
        F.lit(kind).alias("kind"),
        "path",
        "url",
        "page_id",
        "status",
        F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("no table")).alias("reason"),
    )
    return missing.unionByName(bad)


def calendar_rows(parsed_last: DataFrame, good_days: DataFrame, kind: str) -> DataFrame:
    """Typed calendar rows of the good days: each ticker's first row per group.

    The group is the sector (by sector) or (sector, industry) (by industry);
    across cursor pages the earlier fetch wins, then page order.
    """
    rows = listing_rows(parsed_last.join(good_days, "snapshot_date", "left_semi")).withColumn(
        "snapshot_date", F.to_date("fetched_at")
    )
    group = ["snapshot_date", "sector", "ticker"] + (["industry"] if kind == INDUSTRY else [])
    first = Window.partitionBy(*group).orderBy("fetched_at", "page_id", "row_pos")
    chosen = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return chosen.select(
        "snapshot_date",
        "ticker",
        *typed_listing_columns(),
        "sector",
        (F.col("industry") if kind == INDUSTRY else F.lit(None).cast("string")).alias("industry"),
    ).select(
        "snapshot_date", "ticker", "fiscal_qidx", "report_date", "session", "sector", "industry"
    )
