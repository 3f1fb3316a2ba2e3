"""Ledger freshness, cleaning and failure streaks on rows built for the tests."""

from __future__ import annotations

import datetime as dt

from earnings_panel.operators import ledger_ops as LO

SCHEMA = "logged_at timestamp_ntz, logger string, ticker string, step string, status string, description string"
T = dt.datetime


def ledger(spark, rows):
    return spark.createDataFrame([(t, "parse_logger", k, s, st, d) for t, k, s, st, d in rows], SCHEMA)


def test_load_status_window_is_inclusive_and_any_ok_counts(spark):
    rows = [
        (T(2019, 3, 13, 0, 0), "XA", "initial_load", "OK", ""),
        (T(2019, 3, 14, 9, 0), "XA", "initial_load", "ERROR", "bad header; page 2"),
        (T(2019, 3, 12, 23, 59, 59, 999000), "XB", "initial_load", "OK", ""),
        (T(2019, 3, 15, 9, 0), "XC", "tic_load", "OK", ""),
        (T(2019, 3, 15, 9, 0), "XE", "initial_report", "OK", ""),
        (T(2019, 4, 1, 9, 0), "XF", "initial_load", "OK", ""),
        (T(2019, 4, 1, 9, 0), "XF", "initial_load", "OK", ""),
    ]
    tickers = spark.createDataFrame(
        [(dt.date(2019, 3, 16), t) for t in ["XA", "XB", "XC", "XD", "XE", "XF", "XA"]],
        "snapshot_date date, ticker string",
    )
    got = {r.ticker: (r.loaded, r.ok_rows) for r in LO.load_status(tickers, ledger(spark, rows), 3).collect()}
    assert got == {"XA": (True, 1), "XB": (False, 0), "XC": (False, 0), "XD": (False, 0),
                   "XE": (False, 0), "XF": (True, 2)}
    summary = LO.load_summary(LO.load_status(tickers, ledger(spark, rows), 3)).collect()[0]
    assert (summary.loaded, summary.not_loaded, summary.total) == (2, 4, 6)


def test_failure_streaks(spark):
    rows = [
        (T(2019, 1, 1), "XA", "initial_load", "ERROR", "a"),
        (T(2019, 1, 2), "XA", "initial_report", "ERROR", "b"),
        (T(2019, 1, 2), "XA", "initial_report", "ERROR", "b"),   # identical repeat counts once
        (T(2019, 1, 3), "XA", "initial_load", "OK", ""),
        (T(2019, 1, 4), "XA", "initial_load", "ERROR", "c"),
        (T(2019, 1, 5), "XB", "initial_load", "OK", ""),
        (T(2019, 1, 5), "XB", "initial_load", "ERROR", "same time: error first"),
        (T(2019, 1, 6), "XC", "initial_load", "OK", ""),
        (T(2019, 1, 6), "", "initial_load", "ERROR", "run level"),
    ]
    got = {r.ticker: (r.attempts, r.errors, r.longest_error_run, r.trailing_errors, r.last_status)
           for r in LO.failure_streaks(ledger(spark, rows)).collect()}
    assert got == {"XA": (4, 3, 2, 1, "ERROR"), "XB": (2, 1, 1, 0, "OK")}


def test_clean_and_reports(spark):
    rows = [
        (T(2019, 1, 1), "XA", "initial_report", "ERROR", None),
        (T(2019, 1, 1), "XA", "initial_report", "ERROR", None),
        (T(2019, 1, 2), "", "tic_load", "ERROR", "Timeout: page\nTraceback, line 3"),
        (T(2019, 1, 3), "XA", "tic_load", "OK", ""),
        (T(2019, 1, 4), "XA", "current_load", "OK", ""),
    ]
    cleaned = {(r.step, r.ticker, r.description, r.run_level, r.occurrences)
               for r in LO.ledger_clean(ledger(spark, rows)).collect()}
    assert ("initial_load", "XA", "", False, 2) in cleaned
    assert ("tic_load", None, "Timeout: page\nTraceback, line 3", True, 1) in cleaned
    kinds = {(r.step, r.kind): (r.rows, r.tickers) for r in LO.ledger_error_summary(ledger(spark, rows)).collect()}
    assert kinds == {("initial_report", ""): (2, 1), ("tic_load", "Timeout"): (1, 0)}
    last = LO.last_load_report(ledger(spark, rows)).collect()
    assert [(r.ticker, r.last_tic_load, r.last_initial_load, r.last_current_load) for r in last] == [
        ("XA", T(2019, 1, 3), None, T(2019, 1, 4))
    ]
