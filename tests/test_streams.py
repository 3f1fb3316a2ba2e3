"""Streams over the small test tables equal their batch results and survive a restart."""

from __future__ import annotations

import pytest

from earnings_panel.plans import calendar as C
from earnings_panel.sources.tables import read_table
from earnings_panel.streaming import calendar_stream as CS
from earnings_panel.streaming import ledger_stream as LS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ledger_status_stream(spark, small_tables, work_dir):
    first = rows(LS.run_ledger_status_stream(spark, small_tables, work_dir))
    batch = rows(LS.ledger_status(read_table(spark, small_tables, "load_log")))
    assert first == batch and first
    assert rows(LS.run_ledger_status_stream(spark, small_tables, work_dir)) == first


def test_calendar_stream(spark, small_tables, work_dir):
    streamed = rows(CS.run_calendar_stream(spark, small_tables, work_dir))
    outline = read_table(spark, small_tables, "outline_lines")
    batch = C.calendar_build(outline, read_table(spark, small_tables, "listing_pages"), "sector").rows
    assert streamed == rows(CS.latest_rows(batch)) and streamed
    assert rows(CS.run_calendar_stream(spark, small_tables, work_dir)) == streamed
