"""History reports on a few made-up history rows."""

from __future__ import annotations

import datetime as dt

from earnings_panel.plans import report_jobs as R

DAY = dt.date(2019, 1, 23)
SCHEMA = ("snapshot_date date, ticker string, calendar_qidx int, source string, fiscal_qidx int, "
          "eps double, revenue double")


def history(spark, rows):
    return spark.createDataFrame([(DAY, *r) for r in rows], SCHEMA)


def test_revenue_growth_needs_the_quarter_four_steps_back(spark):
    rows = [
        ("XA", 8070, "Actual", 8070, 1.0, 100.0),
        ("XA", 8074, "Actual", 8074, 1.0, 150.0),   # year ago 8070 -> +50%
        ("XA", 8075, "Actual", 8075, 1.0, 90.0),    # 8071 missing -> no row
        ("XA", 8071, "Crowd", 8071, 1.0, 80.0),     # not Actual
        ("XB", 8066, "Actual", 8066, 1.0, 0.0),
        ("XB", 8070, "Actual", 8070, 1.0, 10.0),    # year ago is zero -> no row
        ("XB", 8074, "Actual", 8074, 1.0, None),
    ]
    got = [(r.ticker, r.calendar_qidx, r.revenue_year_ago, round(r.growth, 9))
           for r in R.revenue_growth(history(spark, rows)).collect()]
    assert got == [("XA", 8074, 100.0, 0.5)]


def test_surprise_skips_zero_consensus(spark):
    rows = [
        ("XA", 8074, "Actual", 8075, 1.10, 100.0),
        ("XA", 8074, "Crowd", 8075, 1.00, 0.0),
        ("XA", 8074, "Wall_St.", 8075, None, 80.0),
        ("XA", 8075, "Crowd", 8076, 2.0, None),
    ]
    got = {(r.metric): (r.actual, r.crowd, r.wall_st, r.crowd_surprise, r.wall_surprise)
           for r in R.surprise(history(spark, rows)).collect()}
    assert got["eps"][:3] == (1.10, 1.00, None) and abs(got["eps"][3] - 0.1) < 1e-9 and got["eps"][4] is None
    assert got["revenue"][3] is None and abs(got["revenue"][4] - 0.25) < 1e-9
    assert set(got) == {"eps", "revenue"}


def test_wide_panel_keeps_listed_tickers_columns(spark):
    rows = [("QVRN", 8074, "Crowd", 8075, 1.0, 2.0), ("OTHER", 8074, "Crowd", 8075, 3.0, 4.0)]
    panel = R.wide_panel(history(spark, rows))
    assert panel.columns[:6] == ["snapshot_date", "calendar_qrt", "source", "QVRN_qrt", "QVRN_eps", "QVRN_revenue"]
    row = panel.collect()[0]
    assert (row.calendar_qrt, row.QVRN_qrt, row.QVRN_eps, row.TRUE_eps, row.NA_qrt) == ("2018Q3", "2018Q4", 1.0, None, None)
