"""Main text of web pages, with a style tree per site.

Every page is parsed into a tree of block elements with blocks of text. The trees
of a host's pages are merged: elements with the same path of styles (tag, id and
class, and for containers their place among siblings) are one node of the site's tree. A text that
stands on most pages of the site says nothing about a page. The importance of a
node is the mean information of its texts, between 0 (the same on every page)
and 1 (new on each). Text hangs on the nodes themselves, so a branch is of low
importance where all its nodes with text are, and goes as a whole.

Elements that say themselves what they are (menus, footers, adverts, forms,
comments) go as well, unless they wrap the page: one that holds the article, or a
form that holds most of the text, stays. Within an article only nodes with
an id or class of their own can go for low importance, so its plain paragraphs
stay even if a site repeats whole pages. Texts outside the article count only if
they are longer than it, as next to a mere teaser.

Pages with equal texts count once in a site's tree, and nodes on fewer than
``LEAST_PAGES`` different pages are not judged. A null page has an empty text; a null or
odd URL counts as one more host.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm.joins import stored, with_bounded_side

# Least mean information of a node's texts, and different pages needed to judge it.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 4

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:id|class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements that begin a block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
NOT_PARAGRAPHS = BLOCKS - {"p"}
# Containers, told apart by their place among siblings of the same style.
PLACED = frozenset("div section ul ol dl table".split())
# Elements whose end tag may be left out: what begins next ends them, up to the element that holds them all.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
BOILERPLATE_TAGS = frozenset("nav footer aside select button dialog menu search".split())
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead banner cookie cookies consent "
    "notice notices ad ads advert adverts advertisement sponsor sponsored promo comment comments respond disqus share "
    "sharing social newsletter subscribe related popup modal contentinfo complementary search toolbar".split()
)
# Names that an article's own title has too.
TITLE_NAMES = frozenset(["header", "masthead"])
# Names that begin so speak of what stands beside the element.
BESIDE = frozenset("has with without no".split())


class Node(NamedTuple):
    tag: str
    parent: int
    path: str
    article: bool
    # Whether the element is boilerplate by its tag, or by its names or as a form, which may also wrap a page.
    by_tag: bool
    by_name: bool
    named: bool


class Page(NamedTuple):
    nodes: list[Node]
    # The node and text of every block, in page order.
    blocks: list[tuple[int, str]]


def said_names(attributes: str) -> tuple[str, set[str]]:
    """An element's id, class and role, and the single words in them."""
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    words: set[str] = set()
    for name in found.split():
        parts = re.split(r"[_-]+", name)
        if parts[0] not in BESIDE:
            words.update(parts)
    return found, words


def parsed(page: str) -> Page:
    """The block elements and texts of a page; inline and unknown elements are part of the text."""
    nodes = [Node("", -1, "", False, False, False, False)]
    blocks: list[tuple[int, str]] = []
    children: Counter[tuple[int, str]] = Counter()
    stack, parts, done = [0], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((stack[-1], text))

    def close(tags: set[str], within: frozenset[str] | set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in within:
                return

    for token in TOKEN.finditer(page):
        parts.append(page[done : token.start()])
        done = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if token[2]:
            close({tag}, set())
            continue
        if tag == "hr":
            continue
        close({"p"}, NOT_PARAGRAPHS)
        if tag in ENDED_BY:
            close(*ENDED_BY[tag])
        names, words = said_names(token[4]) if token[4] else ("", set())
        above = nodes[stack[-1]]
        style = f"{tag}.{names}" if names else tag
        if tag in PLACED:
            children[stack[-1], style] += 1
            style = f"{style}{children[stack[-1], style]}"
        if above.article:
            words -= TITLE_NAMES
        root = tag in ("html", "body")
        nodes.append(Node(
            tag, stack[-1], f"{above.path}/{style}", above.article or tag in ("article", "main"),
            tag in BOILERPLATE_TAGS or (tag == "header" and not above.article),
            not root and (tag == "form" or not BOILERPLATE_NAMES.isdisjoint(words)), bool(names),
        ))
        stack.append(len(nodes) - 1)
    parts.append(page[done:])
    end_block()
    return Page(nodes, blocks)


def wrappers(page: Page) -> set[int]:
    """The elements that hold the article, or without one the forms that hold most of the text."""
    for number, node in enumerate(page.nodes):
        if node.tag in ("article", "main") and not node.by_name:
            above = ancestors(page, number)
            if not any(page.nodes[k].by_tag for k in above):
                return set(above)
    sizes: Counter[int] = Counter()
    for number, text in page.blocks:
        for k in ancestors(page, number):
            sizes[k] += len(text)
    return {k for k, size in sizes.items() if page.nodes[k].tag == "form" and 2 * size > sizes[0]}


def ancestors(page: Page, number: int) -> list[int]:
    """The element and all that hold it."""
    found = []
    while number >= 0:
        found.append(number)
        number = page.nodes[number].parent
    return found


def visible_blocks(page: Page, unimportant: set[str]) -> list[tuple[Node, str]]:
    """The blocks outside boilerplate and outside branches of low importance."""
    kept = wrappers(page) if any(node.by_name for node in page.nodes) else set()
    hidden: list[bool] = []
    # Whether an element of the article, or one between it and this one, has a name.
    named: list[bool] = []
    for number, node in enumerate(page.nodes):
        above = node.parent >= 0
        inside = above and page.nodes[node.parent].article
        named.append(inside and (node.named or named[node.parent]))
        hidden.append(
            (above and hidden[node.parent]) or node.by_tag or (node.by_name and number not in kept)
        )
    return [
        (page.nodes[number], text) for number, text in page.blocks
        if not hidden[number] and not (page.nodes[number].path in unimportant and (named[number] or not page.nodes[number].article))
    ]


def main_text(page: str, unimportant: set[str]) -> str:
    found = visible_blocks(parsed(page), unimportant)
    inside = [text for node, text in found if node.article]
    every = [text for _, text in found]
    return "\n\n".join(inside if 2 * sum(map(len, inside)) >= sum(map(len, every)) else every)


def digest(text: str) -> int:
    """64 bits of a hash of the whole text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def site_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """host, page digest, path and text digest of every different block of a page."""
    for batch in batches:
        hosts, pages, paths, contents = [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found = [(node.path, text) for node, text in visible_blocks(parsed(page or ""), set())]
            whole = digest("\n".join(text for _, text in found))
            for path, text in set(found):
                hosts.append(host)
                pages.append(whole)
                paths.append(path)
                contents.append(digest(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(paths, pa.string()), pa.array(contents, pa.int64())],
            ["host", "page", "path", "content"],
        )


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Per host, the paths of nodes whose texts stand on most of the pages. ``pages``: host, html."""
    rows = stored(
        pages.select("host", "html").mapInArrow(site_rows, "host string, page long, path string, content long").distinct(), "site-texts"
    )
    texts = rows.groupBy("host", "path", "content").agg(F.count("*").alias("n")).groupBy("host", "path").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("logs")
    )
    nodes = rows.select("host", "path", "page").distinct().groupBy("host", "path").agg(F.count("*").alias("pages"))
    # The mean of log(pages / n) over all texts, as a part of the most it can be.
    importance = nodes.where(F.col("pages") >= LEAST_PAGES).join(texts, ["host", "path"]).select(
        "host", "path", (1 - F.col("logs") / F.col("total") / F.log("pages")).alias("importance")
    )
    return importance.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("path").alias("unimportant"))


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page or "", set(branches or ()))
            for page, branches in zip(batch.column("html").to_pylist(), batch.column("unimportant").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    branches = stored(unimportant_nodes(pages).withColumnRenamed("host", "site"), "site-branches")
    return pages.join(with_bounded_side(branches, F.size("unimportant")), F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "unimportant").mapInArrow(
        text_rows, "page_id long, url string, text string, n_chars long"
    )
