"""String expressions: whitespace stripping, slugs, URL parts and numbers.

Everything here is a built-in Spark expression so that it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex \s covers space, tab, newline, vertical tab, form feed and
# carriage return.
_TRAILING_WS = r"\s+$"
_SURROUNDING_WS = r"^\s+|\s+$"

# A plain decimal literal: optional sign, digits, optional fraction.
# No exponent, no infinity or NaN, no thousands separators (removed first).
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"

# The statistic rows that are named after the source row above them.
STATISTIC_LABELS = ("Mean", "High", "Low")


def rstrip_ws(s: Column) -> Column:
    return F.regexp_replace(s, _TRAILING_WS, "")


def strip_ws(s: Column) -> Column:
    return F.regexp_replace(s, _SURROUNDING_WS, "")


def sector_slug(name: Column) -> Column:
    """Sector list slug: lower-case, each single space becomes ``-``."""
    return F.translate(F.lower(name), " ", "-")


def outline_slug(name: Column, industry: bool) -> Column:
    """Taxonomy slug.

    Lower-case, delete ``,``, turn ``.`` into `` dot``, split on whitespace,
    for industries turn a lone ``&`` into ``and``, and join with ``-``.
    """
    cleaned = F.replace(F.replace(F.lower(name), F.lit(","), F.lit("")), F.lit("."), F.lit(" dot"))
    tokens = F.filter(F.split(cleaned, r"\s+"), lambda t: t != "")
    if industry:
        tokens = F.transform(tokens, lambda t: F.when(t == "&", F.lit("and")).otherwise(t))
    return F.array_join(tokens, "-")


def parse_decimal(token: Column) -> Column:
    """Numeric cell text -> double.

    ``-`` and NULL are missing; thousands commas are dropped; everything that
    is not a plain decimal literal afterwards (``(0.52)``, ``—``, ``12%``,
    ``inf``, ``NaN``, ``1e3``) is NULL.
    """
    plain = F.replace(token, F.lit(","), F.lit(""))
    return F.when(
        token.isNotNull() & (token != "-") & plain.rlike(DECIMAL_PATTERN),
        plain.try_cast("double"),
    )


def remove_newlines(s: Column) -> Column:
    return F.replace(s, F.lit("\n"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of an absolute URL, without host, query or fragment."""
    return F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^?#]*)", 1)


def url_first_segment(url: Column) -> Column:
    """First path segment of an absolute URL (the ticker of an estimate page)."""
    return F.regexp_extract(url, r"^[a-z]+://[^/?#]*/([^/?#]*)", 1)


def url_query_param(url: Column, name: str) -> Column:
    """Value of one query parameter, NULL when absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))
