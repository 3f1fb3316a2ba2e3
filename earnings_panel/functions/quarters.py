"""Quarter arithmetic as column expressions.

Spark has no period type, so a quarter is an integer index
``qidx = 4 * year + quarter - 1``. Consecutive quarters differ by one, a year
is four steps, and ``qidx div 4`` / ``pmod(qidx, 4) + 1`` give the year and
quarter back.

A quarter has four spellings in the data:

* ``FQ4 ‘25`` on calendar listings (U+2018 quote) and ``FQ4 '25`` in estimate
  table headers (ASCII quote, sometimes U+2019); two-digit years are in the
  2000s;
* ``2025Q4`` in stored histories;
* ``fq4-2025`` inside estimate page URLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal label with any of the three quote characters seen in the data:
# ASCII apostrophe, U+2018 and U+2019.
FISCAL_LABEL_PATTERN = "^FQ([1-4]) ['‘’]([0-9]{2})$"

# Stored-history quarter, e.g. 2019Q3.
CALENDAR_LABEL_PATTERN = "^([0-9]{4})Q([1-4])$"


def fiscal_label_qidx(label: Column) -> Column:
    """``FQn 'yy`` -> ``4 * (2000 + yy) + n - 1``; anything else is NULL."""
    quarter = F.regexp_extract(label, FISCAL_LABEL_PATTERN, 1)
    year = F.regexp_extract(label, FISCAL_LABEL_PATTERN, 2)
    return F.when(
        label.rlike(FISCAL_LABEL_PATTERN),
        F.lit(4) * (F.lit(2000) + year.cast("int")) + quarter.cast("int") - F.lit(1),
    ).cast("int")


def calendar_label_qidx(label: Column) -> Column:
    """``YYYYQn`` -> ``4 * YYYY + n - 1``; anything else is NULL."""
    year = F.regexp_extract(label, CALENDAR_LABEL_PATTERN, 1)
    quarter = F.regexp_extract(label, CALENDAR_LABEL_PATTERN, 2)
    return F.when(
        label.rlike(CALENDAR_LABEL_PATTERN),
        F.lit(4) * year.cast("int") + quarter.cast("int") - F.lit(1),
    ).cast("int")


def date_qidx(date: Column) -> Column:
    """Quarter index of the calendar quarter that contains ``date``."""
    return (F.lit(4) * F.year(date) + F.quarter(date) - F.lit(1)).cast("int")


def qidx_year(qidx: Column) -> Column:
    return F.floor(qidx / F.lit(4)).cast("int")


def qidx_quarter(qidx: Column) -> Column:
    return (F.pmod(qidx, F.lit(4)) + F.lit(1)).cast("int")


def qidx_label(qidx: Column) -> Column:
    """``qidx`` -> ``YYYYQn`` (NULL stays NULL)."""
    return F.when(
        qidx.isNotNull(), F.format_string("%dQ%d", qidx_year(qidx), qidx_quarter(qidx))
    )


def qidx_url_part(qidx: Column) -> Column:
    """``qidx`` -> ``fq{q}-{yyyy}`` as used in estimate page URLs."""
    return F.format_string("fq%d-%d", qidx_quarter(qidx), qidx_year(qidx))


def url_anchor_qidx(url: Column) -> Column:
    """Anchor quarter of an estimate page URL, from its ``/fq{q}-{yyyy}`` segment."""
    pattern = "^[a-z]+://[^/]+/[^/?#]+/fq([1-4])-([0-9]{4})(?:[?#]|$)"
    quarter = F.regexp_extract(url, pattern, 1)
    year = F.regexp_extract(url, pattern, 2)
    return F.when(
        url.rlike(pattern), F.lit(4) * year.cast("int") + quarter.cast("int") - F.lit(1)
    ).cast("int")
