"""A small made-up season as a folder of input tables: three snapshot days, five companies and their pages.

KORN is listed in two sectors at first, MIRA's fiscal year is one quarter ahead of the calendar, NORD's only
page is malformed, OLGA has only a stored history, and LUMA leaves the calendar. The last day fails, as one of its sector pages is missing.
"""

from __future__ import annotations

import datetime as dt

from tests.pages import CALENDAR_HOST, OUTLINE, PAGE_SCHEMA, at, estimate_url, listing_html, metric_table

DAYS = [dt.date(2027, 1, 11), dt.date(2027, 1, 25), dt.date(2027, 2, 8)]
LINE_SCHEMA = "file string, line_no int, line string"
LEDGER_SCHEMA = "logged_at timestamp_ntz, logger string, ticker string, step string, status string, description string"

LISTINGS = {
    (0, "energy-supply"): [("closed", "KORN", "Jan 20AMC", "FQ4 ‘26"), ("opened", "KORN", "Apr 21AMC", "FQ1 ‘27"),
                           ("opened", "LUMA", "Feb 2BMO", "FQ4 ‘26")],
    (0, "raw-materials"): [("opened", "KORN", "Jan 21BMO", "FQ4 ‘26"), ("opened", "MIRA", "Jan 30AMC", "FQ1 ‘27")],
    (0, "energy-supply/oil-drilling"): [("opened", "KORN", "Jan 20AMC", "FQ4 ‘26")],
    (0, "energy-supply/coal-gas"): [("opened", "KORN", "Jan 20AMC", "FQ4 ‘26"), ("closed", "LUMA", "Feb 2BMO", "FQ4 ‘26")],
    (0, "raw-materials/metals-and-mining"): [("opened", "MIRA", "Jan 30BMO", "FQ1 ‘27")],
    (1, "energy-supply"): [("opened", "KORN", "Jan 26AMC", "FQ4 ‘26"), ("opened", "NORD", "soonBMO", "FQ4 ‘26")],
    (1, "raw-materials"): [("opened", "MIRA", "Jan 30AMC", "FQ1 ‘27"), ("opened", "OLGA", "Jan 28BMO", "FQ4 ‘26")],
    (1, "energy-supply/oil-drilling"): [("opened", "KORN", "Jan 26AMC", "FQ4 ‘26"), ("opened", "NORD", "soonBMO", "FQ4 ‘26")],
    (1, "energy-supply/coal-gas"): [],
    (1, "raw-materials/metals-and-mining"): [("opened", "MIRA", "Jan 30AMC", "FQ1 ‘27")],
    (2, "energy-supply"): [("opened", "KORN", "Apr 20AMC", "FQ1 ‘27")],
}

QUARTERS = list(range(8098, 8104))


def rows_of(**values):
    labels = {"crowd": "Crowd", "wall": "Wall St.", "high": "High", "low": "Low", "actual": "Actual"}
    return [(labels[name], text.split()) for name, text in values.items()]


ESTIMATES = [
    ("KORN", 8101, "eps", "2027-01-11", metric_table("EPS", QUARTERS, rows_of(
        crowd="1.0 1.1 1.2 1.3 4.0 1.5", wall="1.0 1.0 1.0 1.0 2.0 2.0", high="1.2 1.2 1.2 1.2 2.5 2.5", low="0.9 0.9 0.9 0.9 1.5 -",
        actual="- 1.2 0.9 1.4 2.5 -"))),
    # The page before it shows two of the same quarters with other values.
    ("KORN", 8089, "eps", "2027-01-11", metric_table("EPS", [8096, 8098, 8099], rows_of(wall="0.5 9 9", actual="0.6 9 9"))),
    ("KORN", 8101, "revenue", "2027-01-11", metric_table("Revenue", QUARTERS, rows_of(
        crowd="90 100 110 120 140 -", wall="100 100 100 100 100 100", actual="100 110 120 130 150 -"))),
    ("KORN", 8101, "eps", "2027-02-02", metric_table("EPS", QUARTERS, rows_of(
        crowd="1.0 1.1 1.2 1.3 4.0 1.6", wall="1.0 1.0 1.0 1.0 2.0 2.0", high="1.2 1.2 1.2 1.2 2.5 2.5", low="0.9 0.9 0.9 0.9 1.5 -",
        actual="- 1.2 0.9 1.4 2.5 1.7"))),
    ("MIRA", 8102, "revenue", "2027-01-11", metric_table("Revenue", QUARTERS, rows_of(
        crowd="10 10 10 10 10 10", actual="20 - 20 20 22 -"))),
    ("NORD", 8101, "eps", "2027-01-25", metric_table("EPS", QUARTERS, [("Buy Side", ["1"] * 6)])),
    ("ZETA", 8101, "eps", "2027-01-25", metric_table("EPS", [8103], rows_of(crowd="1"))),
]

STORED_CALENDAR = [
    "tic,Qurter,Report,Sector,Time", "KORN,FQ3 ‘26,2027-01-10 00:00:00,raw-materials,AMC", "KORN,FQ3 ‘26,2027-01-12 00:00:00,energy-supply,AMC",
    "MIRA,FQ1 '27,,raw-materials,BMO", "OLGA,FQ1 '27,2027-01-12 00:00:00,raw-materials,BMO", ""]
STORED_HISTORY = [
    ",,KORN,KORN,KORN,OLGA,OLGA,OLGA", ",,qrt,EPS,Revenue,qrt,EPS,Revenue", "calendar_qrt,sources,,,,,,",
    "2024Q4,Actual,2024Q4,1.0,110,,,", "2025Q1,Actual,2025Q1,0.9,60,2025Q1,1,1", "2025Q1,Crowd,2025Q1,0,,,,"]


def write_season(spark, folder: str) -> str:
    """Write the tables below ``folder`` and return it."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    listed = [
        (k, f"{CALENDAR_HOST}/sectors/{path}?per=100&cursor=0", 200, at(DAYS[day].isoformat()), listing_html(rows, "Winter 2027"))
        for k, ((day, path), rows) in enumerate(LISTINGS.items())]
    fetched = [(k, estimate_url(ticker, anchor, metric), 200, at(day), html) for k, (ticker, anchor, metric, day, html) in enumerate(ESTIMATES)]
    write("outline_lines", OUTLINE, LINE_SCHEMA)
    write("listing_pages", listed, PAGE_SCHEMA)
    write("estimate_pages", fetched, PAGE_SCHEMA)
    write("load_log", [(at("2027-01-11"), "parse_logger", "KORN", "tic_load", "OK", "")], LEDGER_SCHEMA)
    for name, file, lines in (("calendar_csv_lines", "tickers/2026-12-28_tickers/shard-0.csv", STORED_CALENDAR),
                              ("history_csv_lines", "history/2026-12-28_history_data/shard-0.csv", STORED_HISTORY)):
        write(name, [(file, k, line) for k, line in enumerate(lines, 1)], LINE_SCHEMA)
    return folder
