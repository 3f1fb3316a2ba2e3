"""Sector list and industry outline as small dimension tables.

Both come from text files stored as ``(file, line_no, line)`` rows. They are
fixed in size (tens of lines), so the jobs that use them may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnings_panel.functions.text import outline_slug, rstrip_ws, sector_slug, strip_ws

SECTORS_FILE = "sectors.txt"
INDUSTRIES_FILE = "industries.txt"
HEADER_MARK = "»"


def _file_lines(lines: DataFrame, file: str) -> DataFrame:
    # Rows equal in (file, line_no) are copies; keep one.
    return lines.where(F.col("file") == file).dropDuplicates(["file", "line_no"])


def stripped_lines(lines: DataFrame) -> DataFrame:
    """Lines with surrounding whitespace removed; blank lines stay as ''."""
    return lines.select("file", "line_no", strip_ws(F.col("line")).alias("line"))


def sector_dimension(lines: DataFrame, file: str = SECTORS_FILE) -> DataFrame:
    """``(line_no, name, slug)`` per non-blank line of the sector list, in line order."""
    named = _file_lines(lines, file).select(
        "line_no", rstrip_ws(F.col("line")).alias("name")
    )
    return (
        named.where(F.col("name") != "")
        .select("line_no", "name", sector_slug(F.col("name")).alias("slug"))
        .orderBy("line_no")
    )


def industry_taxonomy(lines: DataFrame, file: str = INDUSTRIES_FILE) -> DataFrame:
    """Flatten the outline into ``(sector, industry, line_no)`` slug pairs.

    A line holding the token ``»`` is a sector header and names its sector
    without its last token; the non-blank lines below it are that sector's
    industries. Lines before the first header give nothing, and a sector that
    appears twice collects the industries of both blocks.
    """
    text = _file_lines(lines, file).select(
        "file", "line_no", rstrip_ws(F.col("line")).alias("text")
    )
    tokens = F.filter(F.split(strip_ws(F.col("text")), r"\s+"), lambda t: t != "")
    marked = text.withColumn("tokens", tokens).withColumn(
        "header",
        F.when(
            F.array_contains("tokens", HEADER_MARK),
            F.array_join(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))), " "),
        ),
    )
    # The outline file is a fixed-size input: one window partition per file.
    above = Window.partitionBy("file").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = marked.withColumn("sector_name", F.last("header", ignorenulls=True).over(above))
    return located.where(
        F.col("header").isNull() & (F.size("tokens") > 0) & F.col("sector_name").isNotNull()
    ).select(
        outline_slug(F.col("sector_name"), industry=False).alias("sector"),
        outline_slug(F.col("text"), industry=True).alias("industry"),
        "line_no",
    )
