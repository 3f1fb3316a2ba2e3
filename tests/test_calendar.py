"""Daily calendars from listing pages built for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from earnings_panel.operators import taxonomy as TX
from earnings_panel.plans import calendar as C
from tests.pages import CALENDAR_HOST, OUTLINE, PAGE_SCHEMA, at, listing_html

D1, D2 = "2019-01-23", "2019-02-06"


def url(path, cursor="0"):
    return f"{CALENDAR_HOST}/sectors/{path}?per=100&cursor={cursor}"


@pytest.fixture(scope="module")
def outline(spark):
    return spark.createDataFrame(OUTLINE, "file string, line_no int, line string")


@pytest.fixture(scope="module")
def pages(spark):
    energy_a = listing_html([
        ("closed", "XA", "Feb 14BMO", "FQ4 ‘18"),
        ("opened", "XA", "Jan 9AMC", "FQ1 ‘19"),
        ("opened", "XB", "Feb 1AMC", "FQ4 ‘18"),
    ])
    energy_b = listing_html([("opened", "XB", "Feb 5BMO", "FQ4 ‘18"), ("opened", "TRUE", "Feb 2BMO", "FQ3 '18")])
    raw = listing_html([("opened", "XA", "Feb 03BMO", "FQ4 ‘18"), ("closed", "NA", "bad dateAMC", "FQ9 ‘18")])
    rows = [
        (1, url("energy-supply", "a"), 200, at(D1, 9, 0), energy_a),
        (2, url("energy-supply", "b"), 200, at(D1, 9, 5), energy_b),
        (3, url("raw-materials"), 503, at(D1, 9, 10), None),
        (4, url("raw-materials"), 200, at(D1, 9, 20), raw),
        (5, url("energy-supply/oil-drilling"), 200, at(D1, 10), listing_html([("opened", "XA", "Jan 9AMC", "FQ1 ‘19")])),
        (6, url("raw-materials/metals-and-mining"), 200, at(D1, 10),
         listing_html([("closed", "XC", "Jan 2AMC", "FQ4 ‘18"), ("opened", "XA", "Feb 3BMO", "FQ4 ‘18")])),
        (7, url("energy-supply/coal-gas"), 200, at(D1, 10), listing_html([("opened", "XD", "Mar 1AMC", "FQ1 ‘19")])),
        (8, url("energy-supply", "a"), 200, at(D2, 9), "<html><body>maintenance</body></html>"),
        (9, url("raw-materials"), 200, at(D2, 9), raw),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_taxonomy(spark, outline):
    got = [tuple(r) for r in TX.industry_taxonomy(outline).orderBy("line_no").collect()]
    assert got == [
        ("energy-supply", "oil-drilling", 3),
        ("raw-materials", "metals-and-mining", 6),
        ("energy-supply", "coal-gas", 8),
    ]
    dims = [tuple(r) for r in TX.sector_dimension(outline).collect()]
    assert dims == [(1, "Energy Supply", "energy-supply"), (2, "Raw Materials", "raw-materials")]


def test_calendar_by_sector(spark, outline, pages):
    build = C.calendar_build(outline, pages, "sector")
    rows = {(r.snapshot_date.isoformat(), r.sector, r.ticker): (r.report_date, r.session, r.fiscal_qidx)
            for r in build.rows.collect()}
    assert rows == {
        (D1, "energy-supply", "XA"): (dt.date(2019, 2, 14), "BMO", 8075),
        (D1, "energy-supply", "XB"): (dt.date(2019, 2, 1), "AMC", 8075),
        (D1, "energy-supply", "TRUE"): (dt.date(2019, 2, 2), "BMO", 8074),
        (D1, "raw-materials", "XA"): (dt.date(2019, 2, 3), "BMO", 8075),
        (D1, "raw-materials", "NA"): (None, "AMC", None),
    }
    quarantine = [(r.snapshot_date.isoformat(), r.path, r.reason) for r in build.quarantine.collect()]
    assert quarantine == [(D2, "/sectors/energy-supply", "no table")]
    assert [r.snapshot_date.isoformat() for r in build.good_days.collect()] == [D1]


def test_calendar_by_industry_fails_a_day_with_a_missing_page(spark, outline, pages):
    build = C.calendar_build(outline, pages, "industry")
    rows = {(r.snapshot_date.isoformat(), r.sector, r.industry, r.ticker) for r in build.rows.collect()}
    assert rows == {
        (D1, "energy-supply", "oil-drilling", "XA"),
        (D1, "raw-materials", "metals-and-mining", "XA"),
        (D1, "energy-supply", "coal-gas", "XD"),
    }
    reasons = {(r.snapshot_date.isoformat(), r.path, r.reason) for r in build.quarantine.collect()}
    assert (D2, "/sectors/energy-supply/oil-drilling", "missing") in reasons


def test_shift_and_requests(spark, outline, pages):
    build = C.calendar_build(outline, pages, "sector")
    shifts = {r.ticker: r.q_shift for r in C.fiscal_shift(build.rows).collect()}
    assert shifts == {"XA": 0, "XB": 0, "TRUE": -1, "NA": None}
    requests = C.history_requests(C.fiscal_shift(build.rows)).where("ticker = 'XA'").collect()
    assert len(requests) == 12
    first = [r for r in requests if r.page_rank == 0 and r.metric == "eps"][0]
    assert first.anchor_qidx == 8069
    assert first.url == "https://estimates.example/XA/fq2-2017?metric_name=eps&chart=table"
    assert sorted({r.anchor_qidx for r in requests}) == [8009, 8021, 8033, 8045, 8057, 8069]


def test_calendar_run_stores_days_and_logs_outcomes(spark, outline, pages, work_dir):
    from earnings_panel.plans.calendar_jobs import CALENDAR_SNAPSHOT, REPEATED_TICKERS, run_calendar
    from earnings_panel.sources import snapshots
    from earnings_panel.sources.ledger import read_ledger

    build = C.calendar_build(outline, pages, "sector")
    report = {r.snapshot_date.isoformat(): tuple(r)[1:] for r in
              run_calendar(build, f"{work_dir}/store", f"{work_dir}/ledger").select(
                  "snapshot_date", "status", "tickers", "loaded", "not_loaded", "duplicates").collect()}
    assert report == {D1: ("OK", 4, 4, 0, 1), D2: ("ERROR", 0, 0, 0, 0)}
    repeated = snapshots.read_snapshots(spark, f"{work_dir}/store", REPEATED_TICKERS).collect()
    assert [(r.ticker, r.members) for r in repeated] == [("XA", ["energy-supply", "raw-materials"])]
    stored = snapshots.read_snapshot(spark, f"{work_dir}/store", CALENDAR_SNAPSHOT, D1)
    assert stored.count() == 5
    with pytest.raises(snapshots.SnapshotNotFoundError):
        snapshots.read_snapshot(spark, f"{work_dir}/store", CALENDAR_SNAPSHOT, D2)
    ledger = read_ledger(spark, f"{work_dir}/ledger").collect()
    ok = sorted(r.ticker for r in ledger if r.status == "OK")
    assert ok == ["NA", "TRUE", "XA", "XB"]
    errors = [r for r in ledger if r.status == "ERROR"]
    assert len(errors) == 1 and errors[0].ticker == "" and errors[0].snapshot_date.isoformat() == D2
    assert "," not in errors[0].description and errors[0].step == "tic_load"
    assert all(r.logged_at == dt.datetime.fromisoformat(r.snapshot_date.isoformat() + " 23:00:00") for r in ledger)


def test_good_day_without_rows_replaces_its_old_copy(spark, outline, work_dir):
    from earnings_panel.plans.calendar_jobs import CALENDAR_SNAPSHOT, run_calendar
    from earnings_panel.sources import snapshots

    def run(*rows):
        listed = spark.createDataFrame(
            [(k, url(path), 200, at(D1), listing_html(rows)) for k, path in enumerate(("energy-supply", "raw-materials"))], PAGE_SCHEMA)
        return run_calendar(C.calendar_build(outline, listed, "sector"), f"{work_dir}/store", f"{work_dir}/ledger")

    run(("opened", "XA", "Jan 9AMC", "FQ1 ‘19"))
    assert snapshots.read_snapshot(spark, f"{work_dir}/store", CALENDAR_SNAPSHOT, D1).count() == 2
    assert [(r.status, r.tickers) for r in run().collect()] == [("OK", 0)]
    assert snapshots.read_snapshot(spark, f"{work_dir}/store", CALENDAR_SNAPSHOT, D1).count() == 0
