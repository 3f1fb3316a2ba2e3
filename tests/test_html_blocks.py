"""The per-page HTML helper, on small pages written for the tests."""

from __future__ import annotations

import pyarrow as pa

from earnings_panel.operators import html_blocks
from earnings_panel.operators.html_blocks import (
    PAGES_AT_ONCE,
    estimate_batches,
    listing_batches,
    parse_estimate_page,
    parse_listing_page,
)

BOTH = frozenset({"linked-row opened", "linked-row closed"})
OPEN = frozenset({"linked-row opened"})

LISTING = """<html><head><script>var t="<div class=\\"linked-table\\"><a class=\\"linked-row opened\\">";
var x = "</p>";</script></head><body><p>intro<br>
<div class="season"><strong>Winter 2019</strong></div>
<!-- <div class="linked-table"><a class="linked-row opened"><div class="td symbol">FAKE</div></a></div> -->
<div class="linked-table">
<a class="linked-row promo"><div class="td symbol">PRO</div></a>
<a class="linked-row closed"><div class="td symbol">XA</div><div class="td reports">Feb 14BMO</div><div class="td quarter">FQ4 ‘18</div></a>
<a class="linked-row opened"><div class="td symbol">
XA</div><div class="td reports">Jan 9
AMC</div><div class="td quarter">FQ1 ‘19</div></a>
<a class="linked-row opened"><div class="td symbol">AT&amp;T</div><div class="td reports">Mar 1AMC</div><div class="td quarter">FQ1 ‘19</div></a>
</div>
<div class="season"><strong>Spring 2019</strong></div>
<div class="linked-table"><a class="linked-row opened"><div class="td symbol">LATE</div></a></div>
</body></html>"""


def test_listing_rows_skip_scripts_comments_and_later_tables():
    page = parse_listing_page(LISTING, BOTH)
    assert page["has_table"] is True
    assert page["season"] == "Winter 2019"
    assert [(r["row_pos"], r["row_class"], r["ticker"], r["reports_text"], r["quarter_text"])
            for r in page["rows"]] == [
        (1, "closed", "XA", "Feb 14BMO", "FQ4 ‘18"),
        (2, "opened", "XA", "Jan 9AMC", "FQ1 ‘19"),
        (3, "opened", "AT&T", "Mar 1AMC", "FQ1 ‘19"),
    ]


def test_listing_open_rows_only():
    page = parse_listing_page(LISTING, OPEN)
    assert [r["ticker"] for r in page["rows"]] == ["XA", "AT&T"]
    assert [r["row_pos"] for r in page["rows"]] == [1, 2]


def test_listing_without_table_and_without_html():
    assert parse_listing_page("<html><body><p>busy</body></html>", BOTH)["has_table"] is False
    assert parse_listing_page(None, BOTH) == {"has_table": None, "season": None, "rows": None}


ESTIMATE = """<html><head><script>var s = "<table class='rel-chart-tbl'><tr><td>x</td></tr></table>";</script></head>
<body><div class="release-header-information-breadcrumb">Energy &raquo; Equip. &amp; Services &raquo; XA</div>
<!-- <table class="rel-chart-tbl"><tr><td>hidden</td></tr></table> -->
<table class="rel-chart-tbl"><thead><tr><th> EPS
</th><th>FQ4 '18</th><th>FQ1 ’19</th></tr></thead><tbody>
<tr><td>You</td><td>-</td><td>-</td></tr>
<tr><td>Wall St.</td><td> 1,204.5
</td><td>&nbsp;2</td></tr>
<tr><td>Actual</td><td></td><td>3</td></tr>
<tr><td>YoY Growth</td><td>4%</td><td>6%</td></tr>
</tbody></table><table class="rel-chart-tbl"><tr><td>second</td></tr></table></body></html>"""


def test_estimate_table_text_and_breadcrumb():
    page = parse_estimate_page(ESTIMATE, "rel-chart-tbl", "release-header-information-breadcrumb")
    assert page["table_text"] == (
        "EPS FQ4 '18 FQ1 ’19\nYou - -\nWall St. 1,204.5 2\nActual  3\nYoY Growth 4% 6%"
    )
    assert page["breadcrumb"] == "Energy » Equip. & Services » XA"


def test_estimate_page_without_blocks():
    page = parse_estimate_page("<html><body>timeout</body></html>", "rel-chart-tbl", "crumb")
    assert page == {"table_text": None, "breadcrumb": None}
    assert parse_estimate_page(None, "rel-chart-tbl", "crumb") == {"table_text": None, "breadcrumb": None}


def test_large_batches_are_parsed_a_few_pages_at_a_time():
    rows = 3 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(rows)), "html": [LISTING] * rows})
    for found in (listing_batches(iter([batch]), BOTH), estimate_batches(iter([batch]), "a", "b")):
        parts = list(found)
        assert max(part.num_rows for part in parts) == PAGES_AT_ONCE
        assert [x for part in parts for x in part.column("page_id").to_pylist()] == list(range(rows))


def test_plain_cells_of_a_row_are_read_at_once(monkeypatch):
    ends = []
    handle_endtag = html_blocks._EstimatePageParser.handle_endtag
    monkeypatch.setattr(html_blocks._EstimatePageParser, "handle_endtag",
                        lambda parser, tag: (ends.append(tag), handle_endtag(parser, tag)))
    row = "<tr><th>EPS</th><th> FQ1  '19 </th></tr><tr><td>Wall\n St.</td>" + "<td>1.5</td>" * 40 + "<td>a &lt; b</td><td></td><td><b>2</b></td></tr>"
    page = parse_estimate_page(f'<td>outside</td><table class="chart">{row}</table>', "chart", "crumb")
    assert page["table_text"] == "EPS FQ1 '19\nWall St. " + "1.5 " * 40 + "a < b  2"
    assert len(ends) < 10


def test_cells_inside_a_breadcrumb_belong_to_both():
    page = parse_estimate_page('<div class="crumb">A <table class="chart"><td>B</td><td>C</td></table></div>', "chart", "crumb")
    assert page == {"table_text": "B C", "breadcrumb": "A BC"}
