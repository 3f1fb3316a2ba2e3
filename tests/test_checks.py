"""Checks of calendar runs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from earnings_panel.plans import calendar as C
from earnings_panel.plans import check_jobs
from tests.pages import CALENDAR_SCHEMA

DAYS = [dt.date(2026, 5, day) for day in (4, 11, 18, 25)]


def listed(day: int, ticker: str, report: dt.date | None, session: str | None = "AMC", sector: str = "toys", quarter: int | None = 8100):
    return (DAYS[day], ticker, quarter, report, session, sector, None)


def test_dates_settle_after_the_last_other_listing(spark):
    early, late = dt.date(2026, 5, 20), dt.date(2026, 5, 22)
    calendar = spark.createDataFrame([
        listed(0, "AB", early), listed(1, "AB", late, None), listed(1, "AB", early, sector="zinc"), listed(3, "AB", late),
        listed(0, "CD", early), listed(2, "CD", early), listed(3, "EF", None), listed(3, "GH", dt.date(2026, 6, 1)),
        listed(3, "IJ", early, quarter=None),
    ], CALENDAR_SCHEMA)
    good = spark.createDataFrame([(day,) for day in DAYS], "snapshot_date date")
    assert sorted(map(tuple, check_jobs.settled_dates(calendar, good).collect())) == [
        ("AB", 8100, late, "AMC", DAYS[1], DAYS[3], 11, -3), ("CD", 8100, early, "AMC", DAYS[0], DAYS[0], 16, 16),
    ]


def test_run_report_counts_what_the_ledger_has(spark):
    rows = spark.createDataFrame(
        [listed(0, "AB", None), listed(0, "AB", None, sector="zinc"), listed(0, "CD", None), listed(0, "TRUE", None)], CALENDAR_SCHEMA
    )
    days = spark.createDataFrame([(DAYS[0],), (DAYS[1],)], "snapshot_date date")
    bad = days.where(days.snapshot_date == DAYS[1])
    build = C.CalendarBuild("sector", rows, days, bad, days.subtract(bad), rows)
    log = spark.createDataFrame([
        (dt.datetime(2026, 5, 4, 9), "AB", "tic_load", "OK"), (dt.datetime(2026, 5, 4, 10), "AB", "tic_load", "ERROR"),
        (dt.datetime(2026, 5, 4, 9), "AB", "tic_load", "OK"), (dt.datetime(2026, 5, 5, 9), "CD", "tic_load", "OK"),
        (dt.datetime(2026, 5, 4, 9), "TRUE", "initial_load", "OK"),
    ], "logged_at timestamp_ntz, ticker string, step string, status string")
    assert sorted(map(tuple, C.run_report(build, log).collect())) == [
        (DAYS[0], "OK", 3, 1, 2, 1), (DAYS[1], "ERROR", 0, 0, 0, 0),
    ]
