"""Builders of small made-up page tables for the tests.

Every ticker, value and host here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

PAGE_SCHEMA = "page_id long, url string, status int, fetched_at timestamp_ntz, html string"
ESTIMATE_HOST = "https://estimates.example"
CALENDAR_HOST = "https://calendar.example"


def listing_html(rows, season="Winter 2019"):
    """rows: (row_class, ticker, reports_text, quarter_text)."""
    body = "".join(
        f'<a class="linked-row {cls}"><div class="td symbol">{t}</div>'
        f'<div class="td reports">{r}</div><div class="td quarter">{q}</div></a>'
        for cls, t, r, q in rows
    )
    return (f'<html><body><div class="season"><strong>{season}</strong></div>'
            f'<div class="linked-table">{body}</div></body></html>')


def estimate_html(metric_label, quarters, rows, crumb="Energy Supply » Oil Drilling » XA"):
    """quarters: header labels; rows: (label, [cells]) including You and YoY Growth."""
    head = "".join(f"<th>{q}</th>" for q in quarters)
    body = "".join(
        "<tr>" + f"<td>{label}</td>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
        for label, cells in rows
    )
    return (f'<html><body><div class="release-header-information-breadcrumb">{crumb}</div>'
            f'<table class="rel-chart-tbl"><thead><tr><th>{metric_label}</th>{head}</tr></thead>'
            f"<tbody>{body}</tbody></table></body></html>")


def estimate_url(ticker, qidx, metric):
    return f"{ESTIMATE_HOST}/{ticker}/fq{qidx % 4 + 1}-{qidx // 4}?metric_name={metric}&chart=table"


def fiscal_label(qidx, quote="'"):
    return f"FQ{qidx % 4 + 1} {quote}{qidx // 4 % 100:02d}"


def at(day: str, hour: int = 9, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, minutes=minute)


OUTLINE = [
    ("sectors.txt", 1, "Energy Supply"),
    ("sectors.txt", 2, "Raw Materials "),
    ("industries.txt", 1, "Export of 2019"),
    ("industries.txt", 2, "Energy Supply »"),
    ("industries.txt", 3, "Oil Drilling"),
    ("industries.txt", 4, ""),
    ("industries.txt", 5, "Raw Materials »\r"),
    ("industries.txt", 6, "Metals & Mining  "),
    ("industries.txt", 7, "Energy Supply »"),
    ("industries.txt", 8, "Coal, Gas"),
]


CALENDAR_SCHEMA = (
    "snapshot_date date, ticker string, fiscal_qidx int, report_date date, session string, "
    "sector string, industry string"
)
SCENARIO_DAY = dt.date(2019, 1, 23)


def metric_table(metric, quarters, rows):
    labels = [fiscal_label(q) for q in quarters]
    n = len(quarters)
    full = [("You", ["-"] * n)] + rows + [("YoY Growth", ["1%"] * n)]
    return estimate_html(metric, labels, full)


def history_scenario(spark):
    """A calendar of three tickers and their pages: XA loads, XB has a malformed page, TRUE has none."""
    day = SCENARIO_DAY
    calendar = spark.createDataFrame(
        [
            (day, "XA", 8075, day, "BMO", "energy-supply", None),
            (day, "XA", 8075, day, "BMO", "raw-materials", None),
            (day, "XB", 8075, day, "AMC", "energy-supply", None),
            (day, "TRUE", 8075, day, "AMC", "energy-supply", None),
        ],
        CALENDAR_SCHEMA,
    )
    newest_eps = metric_table("EPS", [8063, 8064], [("Crowd", ["-", "1.10"]), ("High", ["1.2", "1.3"]),
                                                    ("Actual", ["1.00", "-"])])
    older_eps = metric_table("EPS", [8063, 8064], [("Crowd", ["9", "9"]), ("Actual", ["9", "9"])])
    rank1_eps = metric_table("EPS", [8062, 8063], [("Crowd", ["0.90", "2.0"]), ("Actual", ["0.95", "1.05"])])
    revenue = metric_table("Revenue", [8064], [("Crowd", ["1,204.5"]), ("Actual", ["1,211"])])
    broken = metric_table("EPS", [8063, 8064], [("Buy Side", ["1", "2"])])
    pages = [
        (1, estimate_url("XA", 8069, "eps"), 200, at("2019-01-20"), older_eps),
        (2, estimate_url("XA", 8069, "eps"), 200, at("2019-01-22"), newest_eps),
        (2, estimate_url("XA", 8069, "eps"), 200, at("2019-01-22"), newest_eps),  # delivered twice
        (3, estimate_url("XA", 8057, "eps"), 200, at("2019-01-21"), rank1_eps),
        (4, estimate_url("XA", 8069, "revenue"), 200, at("2019-01-21"), revenue),
        (5, estimate_url("XA", 8045, "eps"), 404, at("2019-01-21"), None),
        (6, estimate_url("XB", 8069, "eps"), 200, at("2019-01-21"), broken),
        (7, estimate_url("XB", 8069, "revenue"), 200, at("2019-01-21"), revenue),
        (8, estimate_url("TRUE", 8069, "eps"), 404, at("2019-01-21"), None),
        (9, estimate_url("ZZ", 8069, "eps"), 200, at("2019-01-21"), revenue),
    ]
    return calendar, spark.createDataFrame(pages, PAGE_SCHEMA)
