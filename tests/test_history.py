"""History build from estimate pages built for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earnings_panel.operators import estimates as E
from earnings_panel.plans import history as H
from tests.pages import CALENDAR_SCHEMA, PAGE_SCHEMA, SCENARIO_DAY as DAY, history_scenario

@pytest.fixture(scope="module")
def build(spark):
    calendar, pages = history_scenario(spark)
    return H.history_build(calendar, pages)


def test_outcomes_isolate_failed_tickers(build):
    got = {r.ticker: (r.status, r.usable_pages, r.rejected_pages) for r in build.outcomes.collect()}
    assert got == {"XA": ("OK", 3, 0), "XB": ("ERROR", 2, 1), "TRUE": ("ERROR", 0, 0)}
    for r in build.outcomes.collect():
        assert "," not in r.description
        assert (r.description == "") == (r.status == "OK")


def test_history_rows(build):
    rows = {(r.ticker, r.calendar_qidx, r.source): (r.fiscal_qidx, r.eps, r.revenue)
            for r in build.history.collect()}
    assert rows == {
        # the newest page wins even where its value is missing
        ("XA", 8063, "Crowd"): (8063, None, None),
        ("XA", 8064, "Crowd"): (8064, 1.10, 1204.5),
        ("XA", 8063, "C_high"): (8063, 1.2, None),
        ("XA", 8064, "C_high"): (8064, 1.3, None),
        ("XA", 8063, "Actual"): (8063, 1.00, None),
        ("XA", 8064, "Actual"): (8064, None, 1211.0),
        ("XA", 8062, "Crowd"): (8062, 0.90, None),
        ("XA", 8062, "Actual"): (8062, 0.95, None),
    }


def test_shift_moves_quarters(spark, build):
    calendar = spark.createDataFrame([(DAY, "XA", 8076, DAY, "BMO", "energy-supply", None)], CALENDAR_SCHEMA)
    shifted = H.history_build(calendar, build.request_pages.sparkSession.createDataFrame([], PAGE_SCHEMA))
    assert shifted.history.count() == 0
    assert [r.status for r in shifted.outcomes.collect()] == ["ERROR"]


def test_pages_are_parsed_once_and_html_is_not_shuffled(build):
    plan = build.history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("MapInArrow") == 1
    assert not [line for line in plan.splitlines() if "Exchange" in line and "html" in line]


def test_quarantine_and_unreadable_quarter(spark, build):
    assert [(r.ticker, bool(r.reason)) for r in H.quarantined_pages(build.request_pages).collect()] == [("XB", True)]
    calendar = spark.createDataFrame([(DAY, "XQ", None, DAY, "BMO", "energy-supply", None)], CALENDAR_SCHEMA)
    odd = H.history_build(calendar, spark.createDataFrame([], PAGE_SCHEMA))
    assert [(r.ticker, r.status) for r in odd.outcomes.collect()] == [("XQ", "ERROR")]
    assert odd.requested_outcomes.count() == 0


def test_pages_travel_as_text_and_give_the_same_cells(spark, build):
    """A made-up table with a repeated quarter and source, a short line and one without values."""
    text = "\n".join(["EPS FQ1 '20 FQ2 '20 FQ2 '20", "x", "Crowd 1 2 3", "High 4 - 6", "Wall St. 7", "Actual", "Crowd 8 9 10", "x"])
    assert build.request_pages.schema["table"].dataType.names == ["table_metric", "quarters", "lines"]
    tables = E.with_metric_table(spark.createDataFrame([(text,)], "table_text string"))
    assert tables.where("error is null").count() == 1
    tickers = tables.select(
        F.lit(DAY).alias("snapshot_date"), F.lit("XA").alias("ticker"), F.lit("OK").alias("status"),
        F.array(F.struct(F.lit(0).alias("q_shift"), F.lit(0).alias("page_rank"), H.compact_table().alias("table"))).alias("pages"),
    )
    columns = ["metric", "source", "fiscal_qidx", "value"]
    expected = E.explode_cells(tables, ["table_metric"], first_only=True).select(
        F.col("table_metric").alias("metric"), "source", "fiscal_qidx", H.parse_decimal(F.col("token")).alias("value")
    ).collect()
    assert len(expected) == 8
    assert sorted(map(str, H.ticker_cells(tickers).select(*columns).collect())) == sorted(map(str, expected))


def test_cells_are_matched_within_each_ticker(build):
    """No aggregation holds single cells, whose number would fill a task's memory."""
    cells = {(r.ticker, r.metric, r.source, r.fiscal_qidx): (r.page_rank, r.value) for r in build.cells.collect()}
    assert len(cells) == build.cells.count()
    assert cells["XA", "eps", "Crowd", 8063] == (0, None)  # an older page has a value
    for table in (build.cells, build.history):
        plan = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert not [line for line in plan.splitlines() if "Aggregate" in line and "fiscal_qidx" in line and "source" in line]
