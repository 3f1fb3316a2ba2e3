"""Resumable backfill on the made-up history scenario."""

from __future__ import annotations

import datetime as dt

import pytest

from earnings_panel.plans import backfill as B
from earnings_panel.plans import history as H
from earnings_panel.sources import snapshots
from earnings_panel.sources.ledger import LEDGER_SCHEMA, read_ledger
from earnings_panel.sources.snapshots import SnapshotNotFoundError
from tests.pages import SCENARIO_DAY as DAY
from tests.pages import history_scenario


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def setup(spark, work_dir):
    calendar, pages = history_scenario(spark)
    store = B.BackfillStore(work_dir)
    snapshots.write_snapshots(calendar, store.calendar_root, B.CALENDAR_STORE)
    return calendar, pages, store


def test_second_run_changes_nothing(spark, setup):
    calendar, pages, store = setup
    no_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    first = B.backfill_day(spark, store, no_ledger, pages, DAY)
    assert (first.pending, first.loaded, first.failed) == (3, 1, 2)
    stored = rows(store.history(spark, DAY).read())
    assert stored == rows(H.history_build(calendar, pages).history)
    second = B.backfill_day(spark, store, no_ledger, pages, DAY)
    assert (second.pending, second.loaded, second.failed) == (2, 0, 2)
    assert rows(store.history(spark, DAY).read()) == stored
    ledger = read_ledger(spark, store.ledger_path).collect()
    assert sorted((r.ticker, r.status) for r in ledger) == [
        ("TRUE", "ERROR"), ("TRUE", "ERROR"), ("XA", "OK"), ("XB", "ERROR"), ("XB", "ERROR")]
    assert all(r.step == "initial_load" and r.snapshot_date == DAY for r in ledger)
    assert sorted(tuple(r)[:4] for r in store.reports(spark).collect()) == [(DAY, 2, 0, 2), (DAY, 3, 1, 2)]


def test_one_pending_ticker_rewrites_one_bucket(spark, setup):
    _, pages, store = setup
    table = store.history(spark, DAY)
    # A made-up stored history of other tickers, and an old row of the pending one.
    old = spark.createDataFrame(
        [(DAY, ticker, 8063, "Crowd", 8063, 5.0, None) for ticker in ["XA", *(f"OLD{k}" for k in range(200))]],
        "snapshot_date date, ticker string, calendar_qidx int, source string, fiscal_qidx int, eps double, revenue double")
    table.merge(old, old, lambda _, new: new)
    ledger = spark.createDataFrame(
        [(dt.datetime(2019, 1, 22), "parse_logger", ticker, "initial_load", "OK", "", None) for ticker in ("XB", "TRUE")], LEDGER_SCHEMA)
    assert B.backfill_day(spark, store, ledger, pages, DAY).pending == 1
    assert table.commits().where("commit = 2").count() == 1
    stored = table.read()
    assert stored.where("ticker LIKE 'OLD%'").count() == 200
    assert stored.where("ticker = 'XA' AND eps = 5").count() == 0 and stored.where("ticker = 'XA'").count() > 1


def test_until_done_stops_when_no_progress(spark, setup):
    _, pages, store = setup
    reports = B.backfill_until_done(spark, store, spark.createDataFrame([], LEDGER_SCHEMA), pages, DAY)
    assert [(r.pending, r.loaded) for r in reports] == [(3, 1), (2, 0)]


def test_later_runs_read_only_pages_of_failed_tickers(spark, setup, monkeypatch):
    _, pages, store = setup
    given, build = [], H.history_build

    def history_build(calendar, estimate_pages, **options):
        given.append(options["parsed_pages"])
        return build(calendar, estimate_pages, **options)

    monkeypatch.setattr(H, "history_build", history_build)
    B.backfill_until_done(spark, store, spark.createDataFrame([], LEDGER_SCHEMA), pages, DAY)
    assert given[0] is None
    # The pages of XB, and the one of TRUE without a table. XA was loaded in the first run.
    assert rows(given[1].select("page_id")) == [(6,), (7,), (8,)]


def test_restart_after_publish_before_ledger_append(spark, setup, work_dir):
    calendar, pages, store = setup
    no_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    B.backfill_day(spark, store, no_ledger, pages, DAY)
    done = rows(store.history(spark, DAY).read())
    # A second store that holds the published history but never got its ledger rows.
    stopped = B.BackfillStore(f"{work_dir}/stopped")
    snapshots.write_snapshots(calendar, stopped.calendar_root, B.CALENDAR_STORE)
    history = store.history(spark, DAY).read()
    stopped.history(spark, DAY).merge(history, history, lambda old, new: new)
    B.backfill_day(spark, stopped, no_ledger, pages, DAY)
    assert rows(stopped.history(spark, DAY).read()) == done


def test_fresh_tickers_are_skipped(spark, setup):
    _, pages, store = setup
    ledger = spark.createDataFrame(
        [(dt.datetime(2019, 1, 20), "parse_logger", "XA", "initial_load", "OK", "", None),
         (dt.datetime(2019, 1, 22), "parse_logger", "XB", "initial_report", "OK", "", None)],
        LEDGER_SCHEMA,
    )
    report = B.backfill_day(spark, store, ledger, pages, DAY)
    assert (report.pending, report.loaded) == (2, 0)


def test_missing_snapshot_is_an_error(spark, setup):
    _, pages, store = setup
    with pytest.raises(SnapshotNotFoundError):
        B.backfill_day(spark, store, spark.createDataFrame([], LEDGER_SCHEMA), pages, dt.date(2019, 2, 6))
