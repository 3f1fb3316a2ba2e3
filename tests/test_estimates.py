"""Metric table parsing, source names, cells and page rejection."""

from __future__ import annotations

from pyspark.sql import functions as F

from earnings_panel.operators import estimates as E


def tables(spark, texts):
    blocks = spark.createDataFrame(
        [(i + 1, "XA", "eps", 8075, t) for i, t in enumerate(texts)],
        "page_id long, ticker string, metric string, anchor_qidx int, table_text string",
    )
    return E.with_metric_table(blocks)


GOOD = "\n".join([
    "EPS FQ4 '18 FQ1 '19",
    "You - -",
    "Mean 1 2",
    "High 3 4",
    "Wall St. 5",
    "Low -3.5 (1)",
    "Crowd 7 8",
    "High 9 10",
    "Calls 11 12",
    "High 13 14",
    "YoY Growth 4% 6%",
])


def test_sources_follow_the_row_above(spark):
    rows = E.qualified_sources(tables(spark, [GOOD])).orderBy("row_pos").collect()
    assert [(r.label, r.source) for r in rows] == [
        ("Mean", "Mean"), ("High", "M_high"), ("Wall_St.", "Wall_St."), ("Low", "W_low"),
        ("Crowd", "Crowd"), ("High", "C_high"), ("Calls", "Calls"), ("High", "C_high"),
    ]


def test_cells_keep_missing_values(spark):
    cells = E.unpivot_cells(tables(spark, [GOOD])).where(F.col("source") == "W_low").orderBy("col_pos").collect()
    assert [(c.fiscal_qidx, c.value) for c in cells] == [(8075, -3.5), (8076, None)]
    short = E.unpivot_cells(tables(spark, [GOOD])).where(F.col("source") == "Wall_St.").orderBy("col_pos")
    assert [(c.col_pos, c.value) for c in short.collect()] == [(1, 5.0), (2, None)]


def test_one_cell_per_source_and_quarter_keeps_the_upper_row(spark):
    first = E.unpivot_cells(tables(spark, [GOOD]), first_only=True).where(F.col("source") == "C_high")
    assert sorted((c.fiscal_qidx, c.value) for c in first.collect()) == [(8075, 9.0), (8076, 10.0)]
    assert E.unpivot_cells(tables(spark, [GOOD])).where(F.col("source") == "C_high").count() == 4


def test_rejections_in_order(spark):
    texts = [
        "EPS FQ4 '18 FQ3\nYou - -\nCrowd 1 2\nYoY 1 2",            # quarter label without a year
        "EPS FQ4 '18 FQ1 '19\nYou - -\nBuy Side 1 2\nYoY 1 2",    # two-word label makes a long row
        "EPS FQ4 '18 FQ1 '19\nYou - -\nCrowd 1\nYoY 1 2",         # no row as wide as the header
        "EPS FQ4 '18 FQ1 '19\nYou - -\nYoY 1 2",                  # no body row at all
    ]
    got = {r.page_id: r.error for r in tables(spark, texts).select("page_id", "error").collect()}
    assert got == {1: "header", 2: "long row", 3: "no full row", 4: "no full row"}
    rows = E.metric_rows(tables(spark, texts)).collect()
    assert all(r.row_pos == 0 and r.label is None and r.error for r in rows)


def test_metric_rows_of_good_table(spark):
    rows = E.metric_rows(tables(spark, [GOOD])).orderBy("row_pos").collect()
    assert rows[0].metric == "eps" and rows[0].quarters == [8075, 8076]
    assert [r.row_pos for r in rows] == list(range(1, 9))
    assert rows[3].label == "Low" and rows[3].tokens == ["-3.5", "(1)"]
