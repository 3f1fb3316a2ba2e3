"""Aligned estimate history from stored estimate pages.

For each calendar day D and ticker (its row of the smallest sector slug):

1. expand to 12 requested pages (6 anchor quarters x EPS and revenue);
2. take each URL's newest fetch in the whole page table;
3. parse and validate the estimate table of those fetches only;
4. fail a ticker if any used page is malformed or none has a table; failed
   tickers give an ERROR outcome and no rows, the others carry on;
5. keep one cell per (metric, source, fiscal quarter), the newest page
   winning even when its value is missing;
6. move fiscal quarters to the calendar axis with the ticker's shift and
   put EPS and revenue side by side.

Pages are parsed once, in the tasks that read them, so HTML is never shuffled:
the newest fetch is chosen among the extracted rows, and one row per page joins
the requests. A ticker's pages (12 at most) are then gathered in one row, which
gives both its outcome and, if that is OK, the cells of its history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.functions.text import parse_decimal
from earnings_panel.operators import estimates as E
from earnings_panel.plans.calendar import (
    ESTIMATE_URL_TEMPLATE,
    fiscal_shift,
    history_requests,
)

HISTORY_COLUMNS = [
    "snapshot_date", "ticker", "calendar_qidx", "source", "fiscal_qidx", "eps", "revenue",
]
PARSED_COLUMNS = ["url", "page_id", "usable", "malformed", "error", "table"]


@dataclass
class HistoryBuild:
    requests: DataFrame
    request_pages: DataFrame
    requested_outcomes: DataFrame
    outcomes: DataFrame
    cells: DataFrame
    history: DataFrame


def compact_table() -> F.Column:
    """A good table's metric, quarters and lines of ``source value value ...``, each source and quarter once.

    As text it is a fraction of its arrays, which matters as a page is sent to every day that asks for it.
    A repeated quarter is NULL, and so is the first one, which stands above the sources.
    """
    rows = F.filter(F.arrays_zip(F.col("body").alias("b"), F.col("sources").alias("s"), F.col("first_row").alias("k")), lambda r: r["k"])
    return F.struct(
        "table_metric",
        F.concat(
            F.array(F.lit(None).cast("int")), F.zip_with("quarters", "first_col", lambda quarter, first: F.when(first, quarter))
        ).alias("quarters"),
        F.array_join(F.transform(rows, lambda r: F.concat_ws(" ", r["s"], F.array_join(r["b"]["tokens"], " "))), "\n").alias("lines"),
    )


def parsed_newest_pages(requests: DataFrame, estimate_pages: DataFrame) -> DataFrame:
    """The newest fetch of every URL that ``requests`` asks for, as ``(url, usable, malformed, error, table)``."""
    blocks = E.parse_estimate_pages(estimate_pages.select("page_id", "url", "fetched_at", "status", "html"))
    newest = E.newest_fetch_per_url(blocks).join(requests.select("url").distinct(), "url", "left_semi")
    usable = (F.col("status") == 200) & F.col("table_text").isNotNull()
    tables = E.with_metric_table(E.with_page_keys(newest))
    return tables.select(
        "url", "page_id", usable.alias("usable"), (usable & F.col("error").isNotNull()).alias("malformed"), "error",
        F.when(usable & F.col("error").isNull(), compact_table()).alias("table"),
    )


def request_pages(requests: DataFrame, estimate_pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every request with the parsed newest fetch of its URL (NULLs when never fetched).

    ``parsed`` may hold pages parsed earlier by :func:`parsed_newest_pages`
    for a superset of these requests (pages do not change between runs).
    """
    if parsed is None:
        parsed = parsed_newest_pages(requests, estimate_pages)
    return requests.join(parsed, "url", "left")


def ticker_pages(pages: DataFrame) -> DataFrame:
    """One row per (day, ticker): its outcome, with a reason free of commas, and its good pages."""
    usable = F.coalesce(F.col("usable"), F.lit(False))
    malformed = F.coalesce(F.col("malformed"), F.lit(False))
    reason = F.when(
        malformed,
        F.concat(F.col("metric"), F.lit(" page "), F.col("page_rank").cast("string"),
                 F.lit(": "), F.col("error")),
    )
    counted = pages.groupBy("snapshot_date", "ticker").agg(
        F.sum(usable.cast("int")).cast("int").alias("usable_pages"),
        F.sum(malformed.cast("int")).cast("int").alias("rejected_pages"),
        F.array_sort(F.collect_set(reason)).alias("_reasons"),
        F.collect_list(F.when(usable & ~malformed, F.struct("q_shift", "page_rank", "table"))).alias("pages"),
    )
    failed = (F.col("rejected_pages") > 0) | (F.col("usable_pages") == 0)
    description = F.when(F.col("rejected_pages") > 0, F.concat(
        F.lit("malformed estimate table: "), F.array_join("_reasons", "; ")
    )).when(F.col("usable_pages") == 0, F.lit("no estimate page with a table")).otherwise(F.lit(""))
    return counted.select(
        "snapshot_date",
        "ticker",
        F.when(failed, F.lit("ERROR")).otherwise(F.lit("OK")).alias("status"),
        "usable_pages",
        "rejected_pages",
        F.translate(description, ",", ";").alias("description"),
        "pages",
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """The malformed pages among the requested ones, with their reason."""
    return pages.where("malformed").select(
        "snapshot_date", "ticker", "metric", "page_rank", "url", "page_id", F.col("error").alias("reason")
    )


def unreadable_tickers(shifts: DataFrame) -> DataFrame:
    """ERROR outcomes of calendar tickers without a fiscal quarter, for which no page can be requested."""
    return shifts.where(F.col("fiscal_qidx").isNull()).select(
        "snapshot_date", "ticker", F.lit("ERROR").alias("status"),
        F.lit(0).alias("usable_pages"), F.lit(0).alias("rejected_pages"),
        F.lit("unreadable fiscal quarter").alias("description"),
    )


def page_lines(pages: F.Column) -> F.Column:
    """The lines of a ticker's good pages, the newest page first."""
    def lines(page: F.Column) -> F.Column:
        table = page["table"]
        return F.transform(F.split(table["lines"], "\n", -1), lambda line: F.struct(
            table["table_metric"].alias("metric"), F.substring_index(line, " ", 1).alias("source"),
            page["page_rank"].alias("page_rank"), table["quarters"].alias("quarters"), F.split(line, " ", -1).alias("words"),
        ))

    return F.flatten(F.transform(F.sort_array(pages), lines))


def joined_lines(lines: F.Column) -> F.Column:
    """The cells of some lines, one line after the other, as equally long arrays. A short line has NULL for its last quarters."""
    missing = F.lit(None).cast("string")
    return F.struct(
        F.flatten(lines["quarters"]).alias("quarters"),
        F.flatten(F.transform(lines, lambda line: F.array_repeat(line["page_rank"], F.size(line["quarters"])))).alias("page_ranks"),
        F.flatten(F.transform(lines, lambda line: F.concat(
            line["words"], F.array_repeat(missing, F.size(line["quarters"]) - F.size(line["words"]))
        ))).alias("tokens"),
    )


def grouped_lines(tickers: DataFrame, group: Callable[[F.Column], F.Column]) -> DataFrame:
    """One row per group that ``group`` makes of the lines of each OK ticker.

    A ticker's pages are in one row, so its cells are matched there. Aggregating them
    would hold every cell of every ticker in a task's memory, or spill them.
    """
    # An array of one element names the lines, so that they are made once and not for every group.
    groups = F.flatten(F.transform(F.array(page_lines(F.col("pages"))), group))
    return tickers.where(F.col("status") == "OK").select(
        "snapshot_date", "ticker", F.get("pages", F.lit(0))["q_shift"].alias("q_shift"), F.explode_outer(groups).alias("_group")
    )


def ticker_cells(tickers: DataFrame) -> DataFrame:
    """One cell per (day, OK ticker, metric, source, fiscal quarter): the newest page wins.

    Within a page the cells are already one per (source, quarter); across
    pages the smallest page_rank wins even when its value is NULL.
    """
    def by_metric_and_source(lines: F.Column) -> F.Column:
        keys = F.array_distinct(F.transform(lines, lambda line: F.struct(line["metric"], line["source"])))
        own = F.transform(keys, lambda key: F.filter(lines, lambda line: F.struct(line["metric"], line["source"]) == key))
        return F.transform(own, lambda found: F.struct(
            F.get(found, F.lit(0))["metric"].alias("metric"), F.get(found, F.lit(0))["source"].alias("source"),
            joined_lines(found).alias("cells"),
        ))

    cells = grouped_lines(tickers, by_metric_and_source).select(
        "*", F.posexplode_outer("_group.cells.quarters").alias("_at", "fiscal_qidx")
    )
    first = F.array_position("_group.cells.quarters", F.col("fiscal_qidx")) == F.col("_at") + 1
    return cells.where(F.col("fiscal_qidx").isNotNull() & first).select(
        "snapshot_date", "ticker", "q_shift", F.get("_group.cells.page_ranks", F.col("_at")).alias("page_rank"),
        "_group.metric", "_group.source", "fiscal_qidx", parse_decimal(F.get("_group.cells.tokens", F.col("_at"))).alias("value"),
    )


def ticker_history(tickers: DataFrame) -> DataFrame:
    """The cells of :func:`ticker_cells` with EPS and revenue side by side, on the calendar axis."""
    def by_source(lines: F.Column) -> F.Column:
        def of(metric: str, source: F.Column) -> F.Column:
            return F.filter(lines, lambda line: (line["metric"] == metric) & (line["source"] == source))

        own = F.transform(F.array_distinct(lines["source"]), lambda source: F.struct(
            source.alias("source"), of("eps", source).alias("eps"), of("revenue", source).alias("revenue")
        ))
        return F.transform(own, lambda found: F.struct(
            found["source"].alias("source"), joined_lines(found["eps"]).alias("eps"), joined_lines(found["revenue"]).alias("revenue")
        ))

    quarters = F.array_distinct(F.concat("_group.eps.quarters", "_group.revenue.quarters"))
    rows = grouped_lines(tickers, by_source).select("*", F.explode_outer(quarters).alias("fiscal_qidx"))

    def newest(metric: str) -> F.Column:
        # The position is 0 for a quarter without a cell, which gives NULL.
        at = F.array_position(f"_group.{metric}.quarters", F.col("fiscal_qidx")).cast("int") - 1
        return parse_decimal(F.get(f"_group.{metric}.tokens", at))

    merged = rows.where(F.col("fiscal_qidx").isNotNull()).select(
        "snapshot_date", "ticker", "q_shift", "_group.source", "fiscal_qidx", newest("eps").alias("eps"), newest("revenue").alias("revenue")
    )
    return align_quarters(merged).select(*HISTORY_COLUMNS)


def align_quarters(deduped: DataFrame) -> DataFrame:
    """``calendar_qidx = fiscal_qidx - q_shift``; one shift for the whole history."""
    return deduped.withColumn(
        "calendar_qidx", (F.col("fiscal_qidx") - F.col("q_shift")).cast("int")
    )


def merge_metrics(cells: DataFrame) -> DataFrame:
    """EPS and revenue side by side per (day, ticker, calendar quarter, source).

    For each metric the value of the smallest page_rank is taken (NULL kept),
    and a metric with no cell gives NULL.
    """
    def newest(metric: str) -> F.Column:
        return F.min_by("value", F.when(F.col("metric") == metric, F.col("page_rank")))

    merged = cells.where(F.col("metric").isin("eps", "revenue")).groupBy(
        "snapshot_date", "ticker", "q_shift", "source", "fiscal_qidx"
    ).agg(newest("eps").alias("eps"), newest("revenue").alias("revenue"))
    return align_quarters(merged).select(*HISTORY_COLUMNS)


def history_build(
    calendar: DataFrame,
    estimate_pages: DataFrame,
    url_template: str = ESTIMATE_URL_TEMPLATE,
    persist_pages: bool = False,
    parsed_pages: DataFrame | None = None,
) -> HistoryBuild:
    """All stages of the history build for every day of ``calendar``.

    With ``persist_pages`` the parsed per-request pages are checkpointed to
    the shared checkpoint folder, so that outcomes and history (or several
    consumers) read them once and a lost executor does not re-run parsing.
    """
    shifts = fiscal_shift(calendar)
    requests = history_requests(shifts, url_template)
    pages = request_pages(requests, estimate_pages, parsed_pages)
    if persist_pages:
        pages = pages.checkpoint()
    tickers = ticker_pages(pages)
    requested = tickers.drop("pages")
    outcomes = requested.unionByName(unreadable_tickers(shifts))
    return HistoryBuild(requests, pages, requested, outcomes, ticker_cells(tickers), ticker_history(tickers))
