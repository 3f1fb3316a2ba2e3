"""Extraction of the few HTML blocks the jobs need, run inside Spark tasks.

Stored pages are untidy (unclosed ``<p>`` and ``<br>``, listing markup inside
scripts and comments), so no XPath and no single regex over the raw text is
safe. A small tokenizer walks the page the way an HTML parser does: it skips
comments, treats script and style bodies as raw text, reports start tags, end
tags and text, and decodes entities in text. Two listeners pick out what the
jobs need from that event stream.

The parsing is a small per-page helper. Spark distributes it with
``mapInArrow`` over Arrow batches of ``(key columns..., html)``; everything
after it (splitting table text, typing, deduplication, joins) is done with
built-in column expressions.

This module has no imports from the rest of the package, so its functions are
shipped to Python workers by value and need no installation there.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterator

import pyarrow as pa

_RAW_TEXT_TAGS = frozenset({"script", "style"})

# A comment opener, or a start/end tag whose attributes may hold quoted '>'.
_TOKEN = re.compile(r"""<!--|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _RAW_TEXT_TAGS}
# A final slash closes the tag unless it ends an unquoted attribute value, as in href=/XA/.
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*$""")
_CLASS_ATTR = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Cells that hold nothing but text without entities, as most cells of a table do.
_PLAIN_CELLS = {f"<{tag}>": re.compile(f"(?:<{tag}>[^<&]*</{tag}>)+") for tag in ("td", "th")}


class _EventListener:
    """Receives the events of :func:`_walk`."""

    def handle_starttag(self, tag: str, attrs: str) -> None: ...

    def handle_endtag(self, tag: str) -> None: ...

    def handle_data(self, data: str) -> None: ...

    def handle_cells(self, cells: list[str]) -> bool:
        """Take the texts of adjacent plain table cells at once, or return False to get their events."""
        return False


def _walk(page: str, listener: _EventListener) -> None:
    """Feed ``page`` to ``listener`` as start tags, end tags and decoded text."""
    pos, size = 0, len(page)
    while pos < size:
        match = _TOKEN.search(page, pos)
        if match is None:
            listener.handle_data(_unescape(page[pos:]))
            return
        if match.start() > pos:
            listener.handle_data(_unescape(page[pos:match.start()]))
        if match.group(0) == "<!--":
            end = page.find("-->", match.end())
            pos = size if end < 0 else end + 3
            continue
        if match.group(0) in _PLAIN_CELLS:
            run = _PLAIN_CELLS[match.group(0)].match(page, match.start())
            if run is not None and listener.handle_cells(run.group(0)[4:-5].split(f"</{match.group(2)}>{match.group(0)}")):
                pos = run.end()
                continue
        pos = match.end()
        tag = match.group(2).lower()
        if match.group(1):
            listener.handle_endtag(tag)
            continue
        attrs = match.group(3)
        listener.handle_starttag(tag, attrs)
        if _SELF_CLOSED.search(attrs):
            listener.handle_endtag(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = _RAW_END[tag].search(page, pos)
            pos = size if end is None else end.end()
            listener.handle_endtag(tag)


def _unescape(text: str) -> str:
    return _html.unescape(text) if "&" in text else text


def _class_tokens(attrs: str) -> tuple[str, list[str]]:
    """The class attribute's value and its whitespace-separated tokens."""
    if "class" not in attrs.lower():
        return "", []
    match = _CLASS_ATTR.search(attrs)
    if match is None:
        return "", []
    value = _unescape(next(g for g in match.groups() if g is not None))
    return value, value.split()


def _normalise(text: str) -> str:
    """Whitespace runs become one space; the result is trimmed."""
    return " ".join(text.split())


class _ListingPageParser(_EventListener):
    """Rows of the first ``div.linked-table`` and the first season title."""

    def __init__(self, row_classes: frozenset[str]) -> None:
        self.row_classes = row_classes
        self.has_table = False
        self.season: str | None = None
        self.rows: list[dict] = []
        self._raw = 0
        self._season_depth = 0  # > 0 while inside the first div.season
        self._season_done = False
        self._strong: list[str] | None = None
        self._table_depth = 0  # > 0 while inside the first div.linked-table
        self._table_done = False
        self._row: dict | None = None
        self._cell: str | None = None
        self._cell_depth = 0
        self._cell_text: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT_TAGS:
            self._raw += 1
            return
        cls, tokens = _class_tokens(attrs)
        if tag == "div":
            if self._season_depth:
                self._season_depth += 1
            elif not self._season_done and "season" in tokens:
                self._season_depth = 1
            if self._table_depth:
                self._table_depth += 1
                if self._cell is not None:
                    self._cell_depth += 1
                elif self._row is not None:
                    for name in ("symbol", "reports", "quarter"):
                        if "td" in tokens and name in tokens and name not in self._row:
                            self._cell, self._cell_depth, self._cell_text = name, 1, []
                            break
            elif not self._table_done and "linked-table" in tokens:
                self._table_depth = 1
                self.has_table = True
        elif tag == "strong" and self._season_depth and self.season is None:
            self._strong = []
        elif tag == "a" and self._table_depth:
            self._close_row()
            if cls in self.row_classes:
                self._row = {"row_class": cls.split()[-1]}

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT_TAGS:
            self._raw = max(0, self._raw - 1)
            return
        if tag == "div":
            if self._season_depth:
                self._season_depth -= 1
                if not self._season_depth:
                    self._season_done = True
                    self._finish_strong()
            if self._table_depth:
                if self._cell is not None:
                    self._cell_depth -= 1
                    if not self._cell_depth:
                        self._row[self._cell] = "".join(self._cell_text).replace("\n", "")
                        self._cell = None
                self._table_depth -= 1
                if not self._table_depth:
                    self._close_row()
                    self._table_done = True
        elif tag == "strong":
            self._finish_strong()
        elif tag == "a" and self._table_depth:
            self._close_row()

    def handle_data(self, data):
        if self._raw:
            return
        if self._strong is not None:
            self._strong.append(data)
        if self._cell is not None:
            self._cell_text.append(data)

    def _finish_strong(self):
        if self._strong is not None:
            self.season = "".join(self._strong).replace("\n", "")
            self._strong = None

    def _close_row(self):
        if self._row is not None:
            if self._cell is not None:
                self._row[self._cell] = "".join(self._cell_text).replace("\n", "")
                self._cell = None
            self.rows.append(self._row)
            self._row = None


class _EstimatePageParser(_EventListener):
    """Text of the first ``table.rel-chart-tbl`` and of the first breadcrumb."""

    def __init__(self, table_class: str, breadcrumb_class: str) -> None:
        self.table_class = table_class
        self.breadcrumb_class = breadcrumb_class
        self.table_lines: list[str] | None = None
        self.breadcrumb: str | None = None
        self._raw = 0
        self._table_depth = 0
        self._table_done = False
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._crumb_depth = 0
        self._crumb_done = False
        self._crumb_text: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT_TAGS:
            self._raw += 1
            return
        _, tokens = _class_tokens(attrs)
        if tag == "table":
            if self._table_depth:
                self._table_depth += 1
            elif not self._table_done and self.table_class in tokens:
                self._table_depth = 1
                self.table_lines = []
        elif self._table_depth == 1 and tag == "tr":
            self._close_row()
            self._row = []
        elif self._table_depth == 1 and tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
        if tag == "div":
            if self._crumb_depth:
                self._crumb_depth += 1
            elif not self._crumb_done and self.breadcrumb_class in tokens:
                self._crumb_depth = 1

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT_TAGS:
            self._raw = max(0, self._raw - 1)
            return
        if tag == "table" and self._table_depth:
            self._table_depth -= 1
            if not self._table_depth:
                self._close_row()
                self._table_done = True
        elif self._table_depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self._table_depth == 1 and tag == "tr":
            self._close_row()
        elif tag == "div" and self._crumb_depth:
            self._crumb_depth -= 1
            if not self._crumb_depth:
                self._crumb_done = True
                self.breadcrumb = _normalise("".join(self._crumb_text))

    def handle_data(self, data):
        if self._raw:
            return
        if self._cell is not None:
            self._cell.append(data)
        if self._crumb_depth:
            self._crumb_text.append(data)

    def handle_cells(self, cells):
        if self._raw or self._table_depth != 1 or self._crumb_depth:
            return False
        self._close_cell()
        if self._row is None:
            self._row = []
        self._row.extend(map(_normalise, cells))
        return True

    def _close_cell(self):
        if self._cell is not None:
            self._row.append(_normalise("".join(self._cell)))
            self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.table_lines.append(" ".join(self._row))
            self._row = None


def parse_listing_page(html: str | None, row_classes: frozenset[str]) -> dict:
    """Listing rows of one page as plain Python values (also used by tests)."""
    if html is None:
        return {"has_table": None, "season": None, "rows": None}
    parser = _ListingPageParser(row_classes)
    _walk(html, parser)
    parser._close_row()
    rows = [
        {
            "row_pos": pos,
            "row_class": row["row_class"],
            "ticker": row.get("symbol"),
            "reports_text": row.get("reports"),
            "quarter_text": row.get("quarter"),
        }
        for pos, row in enumerate(parser.rows, start=1)
    ]
    return {"has_table": parser.has_table, "season": parser.season, "rows": rows}


def parse_estimate_page(html: str | None, table_class: str, breadcrumb_class: str) -> dict:
    """Table text and breadcrumb of one page as plain Python values."""
    if html is None:
        return {"table_text": None, "breadcrumb": None}
    parser = _EstimatePageParser(table_class, breadcrumb_class)
    _walk(html, parser)
    if parser.table_lines is not None and not parser._table_done:
        parser._close_row()
    table = None if parser.table_lines is None else "\n".join(parser.table_lines)
    crumb = parser.breadcrumb
    if crumb is None and parser._crumb_depth:
        crumb = _normalise("".join(parser._crumb_text))
    return {"table_text": table, "breadcrumb": crumb}


# Pages that a task holds as Python values at a time.
PAGES_AT_ONCE = 100


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that a task's memory doesn't grow with the size of Spark's batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


LISTING_ROW_TYPE = pa.struct(
    [
        ("row_pos", pa.int32()),
        ("row_class", pa.string()),
        ("ticker", pa.string()),
        ("reports_text", pa.string()),
        ("quarter_text", pa.string()),
    ]
)


def listing_batches(
    batches: Iterator[pa.RecordBatch], row_classes: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pass key columns through, add the parsed listing."""
    for batch in _slices(batches):
        parsed = [parse_listing_page(h, row_classes) for h in batch.column("html").to_pylist()]
        keys = [batch.column(i) for i, f in enumerate(batch.schema) if f.name != "html"]
        names = [f.name for f in batch.schema if f.name != "html"]
        yield pa.RecordBatch.from_arrays(
            keys
            + [
                pa.array([p["has_table"] for p in parsed], pa.bool_()),
                pa.array([p["season"] for p in parsed], pa.string()),
                pa.array([p["rows"] for p in parsed], pa.list_(LISTING_ROW_TYPE)),
            ],
            names=names + ["has_table", "season", "rows"],
        )


def estimate_batches(
    batches: Iterator[pa.RecordBatch], table_class: str, breadcrumb_class: str
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pass key columns through, add table text and breadcrumb."""
    for batch in _slices(batches):
        parsed = [
            parse_estimate_page(h, table_class, breadcrumb_class)
            for h in batch.column("html").to_pylist()
        ]
        keys = [batch.column(i) for i, f in enumerate(batch.schema) if f.name != "html"]
        names = [f.name for f in batch.schema if f.name != "html"]
        yield pa.RecordBatch.from_arrays(
            keys
            + [
                pa.array([p["table_text"] for p in parsed], pa.string()),
                pa.array([p["breadcrumb"] for p in parsed], pa.string()),
            ],
            names=names + ["table_text", "breadcrumb"],
        )
