"""Column expressions: quarter spellings, slugs, numbers, URL parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from earnings_panel.functions import quarters as Q
from earnings_panel.functions import text as X


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fiscal_labels_accept_three_quotes(spark):
    got = one_column(spark, ["FQ4 ‘18", "FQ4 '18", "FQ1 ’19", "FQ3", "FQ5 '18", "fq4 '18", None],
                     Q.fiscal_label_qidx)
    assert got == [8075, 8075, 8076, None, None, None, None]


def test_calendar_labels_and_back(spark):
    got = one_column(spark, ["2018Q4", "2019Q1", "2019", ""], Q.calendar_label_qidx)
    assert got == [8075, 8076, None, None]
    assert one_column(spark, [8075, 8076], Q.qidx_label, "int") == ["2018Q4", "2019Q1"]
    assert one_column(spark, [8069], Q.qidx_url_part, "int") == ["fq2-2017"]


def test_date_quarter_index(spark):
    got = one_column(spark, ["2019-03-31", "2019-04-01"], lambda c: Q.date_qidx(c.cast("date")))
    assert got == [8076, 8077]


def test_url_anchor(spark):
    urls = ["https://estimates.example/XA/fq2-2017?metric_name=eps&chart=table",
            "https://estimates.example/XA/fq2-17?metric_name=eps"]
    assert one_column(spark, urls, Q.url_anchor_qidx) == [8069, None]
    assert one_column(spark, urls, X.url_first_segment) == ["XA", "XA"]
    assert one_column(spark, urls, lambda c: X.url_query_param(c, "metric_name")) == ["eps", "eps"]


def test_decimal_cells(spark):
    tokens = ["-", "12%", "(0.5)", "1d", "-0.12", "1,234.5", "—", "inf", "NaN", "1e3", None, "+3"]
    got = one_column(spark, tokens, X.parse_decimal)
    assert got == [None, None, None, None, -0.12, 1234.5, None, None, None, None, None, 3.0]


def test_slugs(spark):
    assert one_column(spark, ["Health Care", "Raw Materials"], X.sector_slug) == ["health-care", "raw-materials"]
    industries = ["Hotels, Restaurants & Leisure", "Building Products 1", "Electronic Equip., Instruments",
                  "Multi-Utilities"]
    assert one_column(spark, industries, lambda c: X.outline_slug(c, industry=True)) == [
        "hotels-restaurants-and-leisure", "building-products-1", "electronic-equip-dot-instruments",
        "multi-utilities",
    ]
    assert one_column(spark, ["Oil & Gas"], lambda c: X.outline_slug(c, industry=False)) == ["oil-&-gas"]


def test_strip(spark):
    assert one_column(spark, ["  a b \r\n", "\t", "x»  "], X.strip_ws) == ["a b", "", "x»"]
    assert one_column(spark, ["  a b \r"], X.rstrip_ws) == ["  a b"]
