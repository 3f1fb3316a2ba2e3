"""Estimate pages: block extraction, metric tables, sources and numeric cells.

An estimate page ``https://{host}/{ticker}/fq{q}-{yyyy}?metric_name={metric}&chart=table``
shows one metric for the 13 fiscal quarters around its anchor quarter, as a
table of source rows (``Crowd``, ``Wall St.``, ``Actual`` with ``High``,
``Low`` or ``Mean`` statistic rows under some of them).

Only the HTML walk runs in Python (:mod:`html_blocks`). The table text is
split, validated, source-qualified and unpivoted with built-in array
functions inside each page's row, so no shuffle is needed until pages are
joined to the tickers that requested them.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnings_panel.functions.quarters import fiscal_label_qidx, url_anchor_qidx
from earnings_panel.functions.text import (
    STATISTIC_LABELS,
    parse_decimal,
    url_first_segment,
    url_query_param,
)
from earnings_panel.operators import html_blocks

cloudpickle.register_pickle_by_value(html_blocks)

TABLE_CLASS = "rel-chart-tbl"
BREADCRUMB_CLASS = "release-header-information-breadcrumb"

# Reasons a table is rejected, in the order they are checked.
HEADER_ERROR = "header"
LONG_ROW_ERROR = "long row"
NO_FULL_ROW_ERROR = "no full row"


def with_page_keys(pages: DataFrame) -> DataFrame:
    """Add ``ticker``, ``metric`` and ``anchor_qidx`` parsed from the page URL."""
    return (
        pages.withColumn("ticker", url_first_segment(F.col("url")))
        .withColumn("metric", url_query_param(F.col("url"), "metric_name"))
        .withColumn("anchor_qidx", url_anchor_qidx(F.col("url")))
    )


PARSE_PARTITIONS = "earningsPanel.parsePartitions"


def spread_for_python(df: DataFrame) -> DataFrame:
    """Deals pages out to as many tasks as the session setting ``earningsPanel.parsePartitions`` says.

    Without the setting, pages are parsed in the tasks that read them and their
    HTML is never shuffled. Set it only for inputs stored as one small file,
    which would otherwise be parsed by one task.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def parse_estimate_pages(
    pages: DataFrame,
    table_class: str = TABLE_CLASS,
    breadcrumb_class: str = BREADCRUMB_CLASS,
) -> DataFrame:
    """Add ``table_text`` and ``breadcrumb``; both are NULL for a non-200 fetch.

    Only ``html`` and the other selected columns cross into Python, so select
    the columns you need before calling this.
    """
    source = pages.withColumn(
        "html", F.when(F.col("status") == 200, F.col("html"))
    )
    key_fields = [f for f in source.schema.fields if f.name != "html"]
    source = spread_for_python(source.select(*[f.name for f in key_fields], "html"))
    schema = T.StructType(
        key_fields
        + [
            T.StructField("table_text", T.StringType()),
            T.StructField("breadcrumb", T.StringType()),
        ]
    )
    body = functools.partial(
        html_blocks.estimate_batches, table_class=table_class, breadcrumb_class=breadcrumb_class
    )
    return source.mapInArrow(body, schema)


def extract_page_blocks(estimate_pages: DataFrame) -> DataFrame:
    """Table text and breadcrumb of every distinct fetch.

    Copies of a fetch are identical, so they are parsed as they come and
    deduplicated on the much smaller extracted rows.
    """
    parsed = parse_estimate_pages(
        estimate_pages.select("page_id", "url", "fetched_at", "status", "html")
    ).dropDuplicates(["page_id"])
    return with_page_keys(parsed).select(
        "page_id", "url", "fetched_at", "status", "ticker", "metric", "anchor_qidx",
        "table_text", "breadcrumb",
    )


def _labels_before(values: Column, i: Column) -> Column:
    return F.slice(values, 1, i)


def with_metric_table(blocks: DataFrame) -> DataFrame:
    """Split ``table_text`` into metric, quarters and body rows, and validate it.

    Adds, for rows with a table:

    * ``table_metric``: first word of the header, lower-cased;
    * ``quarters``: the header labels after the metric as quarter indexes;
    * ``body``: array of ``(label, tokens)`` for every line but the first,
      second and last, with ``Wall St.`` joined into one token;
    * ``sources``: the source name of each body row (statistic rows named
      after the nearest source row above them, as in ``W_high``);
    * ``first_row`` / ``first_col``: whether a row is the first with its
      source and a column the first with its quarter, so that a page yields
      one cell per (source, quarter);
    * ``error``: NULL, or 'header', 'long row' or 'no full row'.
    """
    lines = F.split(F.col("table_text"), "\n", -1)
    header = F.get(F.col("_lines"), 0)
    labels = F.transform(
        F.slice(F.split(header, " F", -1), 2, F.greatest(F.size(F.split(header, " F", -1)) - 1, F.lit(0))),
        lambda p: F.concat(F.lit("F"), p),
    )
    body_lines = F.slice(F.col("_lines"), 3, F.greatest(F.size(F.col("_lines")) - 3, F.lit(0)))
    body = F.transform(
        body_lines,
        lambda line: F.split(F.replace(line, F.lit("Wall St."), F.lit("Wall_St.")), " ", -1),
    )
    body = F.transform(
        body,
        lambda parts: F.struct(
            F.get(parts, 0).alias("label"),
            F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("tokens"),
        ),
    )
    n_quarters = F.size(F.col("quarters"))
    error = (
        F.when(F.exists("quarters", lambda q: q.isNull()), F.lit(HEADER_ERROR))
        .when(F.exists("body", lambda r: F.size(r["tokens"]) > n_quarters), F.lit(LONG_ROW_ERROR))
        .when(~F.exists("body", lambda r: F.size(r["tokens"]) == n_quarters), F.lit(NO_FULL_ROW_ERROR))
    )
    def name_sources(labels: Column) -> Column:
        # One left fold over the row labels: the first row and every label
        # other than Mean/High/Low become the base; a statistic row is named
        # after the base's initial, as in W_high.
        start = F.struct(
            F.array().cast("array<string>").alias("out"), F.lit(None).cast("string").alias("base")
        )

        def step(acc: Column, label: Column) -> Column:
            statistic = (F.size(acc["out"]) > 0) & label.isin(*STATISTIC_LABELS)
            source = F.when(
                statistic, F.concat(F.substring(acc["base"], 1, 1), F.lit("_"), F.lower(label))
            ).otherwise(label)
            return F.struct(
                F.concat(acc["out"], F.array(source)).alias("out"),
                F.when(statistic, acc["base"]).otherwise(label).alias("base"),
            )

        return F.aggregate(labels, start, step, lambda acc: acc["out"])

    with_table = F.col("table_text").isNotNull()
    return (
        blocks.withColumn("_lines", F.when(with_table, lines))
        .withColumn("table_metric", F.lower(F.get(F.split(header, " "), 0)))
        .withColumn("quarters", F.when(with_table, F.transform(labels, fiscal_label_qidx)))
        .withColumn("body", F.when(with_table, body))
        .withColumn("error", F.when(with_table, error))
        .withColumn("_labels", F.transform("body", lambda r: r["label"]))
        .withColumn("sources", name_sources(F.col("_labels")))
        .withColumn(
            "first_row",
            F.transform(
                "sources",
                lambda s, i: ~F.exists(_labels_before(F.col("sources"), i), lambda t: t == s),
            ),
        )
        .withColumn(
            "first_col",
            F.transform(
                "quarters",
                lambda q, i: ~F.exists(_labels_before(F.col("quarters"), i), lambda t: t == q),
            ),
        )
        .drop("_lines", "_labels")
    )


def explode_cells(tables: DataFrame, keep: list[str], first_only: bool, keep_pages: bool = False) -> DataFrame:
    """One row per (page, body row, column) of the good tables in ``tables``.

    Columns: ``keep`` plus ``row_pos, col_pos, source, fiscal_qidx, token``;
    the token is NULL past a short row's end. With ``first_only`` a page keeps
    one cell per (source, quarter): the first column holding the quarter and,
    in it, the upper row with the source. With ``keep_pages`` every other
    input row (no table, malformed, or no cells) is kept once with NULL cell
    columns, so page-level columns can travel on the same rows.

    Rows and then columns are exploded with outer generators, which run as
    generated code and, unlike plain generators, do not make the optimizer
    infer a ``size(array) > 0`` predicate that it would push below the
    projections that build the arrays.
    """
    good = F.col("table_text").isNotNull() & F.col("error").isNull()
    # Each generator's input is zipped per page (or per row), so that after
    # exploding only struct fields are referenced. Referring to a page-level
    # array built by a lambda would let the optimizer inline its construction
    # into predicates evaluated once per exploded row.
    row_items = F.arrays_zip(
        F.col("body").alias("b"), F.col("sources").alias("s"), F.col("first_row").alias("k")
    )
    rows = tables.select(
        *keep,
        F.arrays_zip(F.col("quarters").alias("q"), F.col("first_col").alias("f")).alias("_cols"),
        F.posexplode_outer(F.when(good, row_items)).alias("_r", "_row"),
    )
    col_items = F.arrays_zip(
        F.col("_cols.q").alias("q"), F.col("_cols.f").alias("f"), F.col("_row.b.tokens").alias("t")
    )
    cells = rows.select(
        *keep,
        "_r",
        F.col("_row.s").alias("_source"),
        F.col("_row.k").alias("_first_row"),
        F.posexplode_outer(F.when(F.col("_r").isNotNull(), col_items)).alias("_c", "_cell"),
    )
    is_cell = F.col("_c").isNotNull() & F.col("_cell.q").isNotNull()
    wanted = is_cell
    if first_only:
        wanted = wanted & F.col("_first_row") & F.col("_cell.f")
    if keep_pages:
        placeholder = F.col("_c").isNull() & (F.col("_r").isNull() | (F.col("_r") == 0))
        cells = cells.where(wanted | placeholder)
    else:
        cells = cells.where(wanted)
    return cells.select(
        *keep,
        F.when(is_cell, F.col("_r") + 1).cast("int").alias("row_pos"),
        F.when(is_cell, F.col("_c") + 1).cast("int").alias("col_pos"),
        F.when(is_cell, F.col("_source")).alias("source"),
        F.when(is_cell, F.col("_cell.q")).alias("fiscal_qidx"),
        F.when(is_cell, F.col("_cell.t")).alias("token"),
    )


# Arrays built by the expressions above are exploded with outer generators
# followed by a NULL filter. A plain generator makes the optimizer infer a
# ``size(array) > 0`` predicate and push it below the projections, which
# re-expands the array's whole construction (and, inside the per-cell
# lambdas, the quarter and source arrays) for every row.


def metric_rows(tables: DataFrame) -> DataFrame:
    """Rows of ``extract_metric_rows``: body rows of good tables, one row per bad table."""
    good = tables.where(F.col("table_text").isNotNull() & F.col("error").isNull()).select(
        "page_id", "ticker", F.col("table_metric").alias("metric"), "anchor_qidx",
        F.posexplode_outer("body").alias("_pos", "_row"), "quarters",
    ).where(F.col("_pos").isNotNull()).select(
        "page_id", "ticker", "metric", "anchor_qidx",
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        F.col("_row.label").alias("label"),
        "quarters",
        F.col("_row.tokens").alias("tokens"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = tables.where(F.col("error").isNotNull()).select(
        "page_id", "ticker", F.col("table_metric").alias("metric"), "anchor_qidx",
        F.lit(0).alias("row_pos"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("array<int>").alias("quarters"),
        F.lit(None).cast("array<string>").alias("tokens"),
        "error",
    )
    return good.unionByName(bad)


def qualified_sources(tables: DataFrame) -> DataFrame:
    """``(page_id, row_pos, label, source)`` for every body row of good tables."""
    good = tables.where(F.col("table_text").isNotNull() & F.col("error").isNull())
    return good.select(
        "page_id",
        F.posexplode_outer(F.arrays_zip(F.transform("body", lambda r: r["label"]).alias("label"),
                                        F.col("sources").alias("source"))).alias("_pos", "_z"),
    ).where(F.col("_pos").isNotNull()).select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        F.col("_z.label").alias("label"),
        F.col("_z.source").alias("source"),
    )


def unpivot_cells(tables: DataFrame, first_only: bool = False) -> DataFrame:
    """One numeric cell per (page, row, column) of good tables; missing values stay."""
    cells = explode_cells(
        tables.withColumn("metric", F.col("table_metric")),
        ["page_id", "ticker", "metric", "anchor_qidx"],
        first_only,
    )
    return cells.select(
        "page_id", "ticker", "metric", "anchor_qidx", "row_pos", "col_pos", "source",
        "fiscal_qidx", parse_decimal(F.col("token")).alias("value"),
    )


def estimate_tables(estimate_pages: DataFrame) -> DataFrame:
    """Every distinct fetch with its parsed, validated table."""
    return with_metric_table(extract_page_blocks(estimate_pages))


def newest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The newest fetch of every URL (ties: larger page_id), whatever its status.

    ``row_number() = 1`` is planned as a window group limit that keeps one row
    per URL within each map task before the shuffle, so a URL fetched very
    often does not move all of its fetches to one task.
    """
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def page_quarantine(tables: DataFrame) -> DataFrame:
    """Malformed fetches with their reason."""
    return tables.where(F.col("error").isNotNull()).select(
        "page_id", "url", "ticker", "metric", "anchor_qidx", "fetched_at",
        F.col("error").alias("reason"),
    )
