"""Jobs run over a small folder of made-up tables written by the test."""

from __future__ import annotations

import pytest

from earnings_panel.plans import fetch_jobs
from tests.pages import OUTLINE, PAGE_SCHEMA, at, estimate_html, estimate_url, history_scenario, listing_html

D1 = "2019-01-23"


def listing(path):
    return f"https://calendar.example/sectors/{path}?per=100&cursor=0"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(OUTLINE, "file string, line_no int, line string").write.parquet(
        f"{folder}/outline_lines.parquet")
    energy = listing_html([("opened", "XA", "Feb 14BMO", "FQ4 ‘18"), ("opened", "XB", "Feb 1AMC", "FQ4 ‘18")])
    raw = listing_html([("opened", "XA", "Feb 3BMO", "FQ4 ‘18")])
    industry = listing_html([("opened", "XA", "Feb 3BMO", "FQ4 ‘18")])
    spark.createDataFrame([
        (1, listing("energy-supply"), 200, at(D1, 9), energy),
        (2, listing("raw-materials"), 200, at(D1, 9), raw),
        (3, listing("energy-supply/oil-drilling"), 200, at(D1, 9), industry),
        (4, listing("raw-materials/metals-and-mining"), 200, at(D1, 9), industry),
        (5, listing("energy-supply/coal-gas"), 200, at(D1, 9), industry),
    ], PAGE_SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
    _, pages = history_scenario(spark)
    # A newer page of XB whose breadcrumb names another sector, and pages of a ticker on no calendar.
    moved = estimate_html("EPS", [], [], crumb="Raw Materials &raquo; Metals &raquo; XB")
    extra = spark.createDataFrame([
        (20, estimate_url("XB", 8069, "eps"), 200, at("2019-01-22", 12), moved),
        (21, estimate_url("ORPH", 8069, "eps"), 404, at("2019-01-05"), None),
        (22, estimate_url("ORPH", 8069, "eps"), 404, at("2019-01-07"), None),
    ], PAGE_SCHEMA)
    pages.unionByName(extra).write.parquet(f"{folder}/estimate_pages.parquet")
    return folder


def test_orphan_pages(spark, tables):
    got = [(r.ticker, r.fetches) for r in fetch_jobs.orphan_pages(spark, tables).collect()]
    # TRUE has a page in the shared scenario but is on none of these listings.
    assert sorted(got) == [("ORPH", 2), ("TRUE", 1), ("ZZ", 1)]


def test_breadcrumb_mismatch(spark, tables):
    got = [(r.ticker, r.page_sector, r.calendar_sectors) for r in fetch_jobs.breadcrumb_mismatch(spark, tables).collect()]
    assert got == [("XB", "raw-materials", ["energy-supply"])]
