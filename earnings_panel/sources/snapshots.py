"""Dated snapshot store: one part per dataset and date.

Writing a date replaces that date only, all dates of a write become visible together, and a
date can be stored without rows. Reading a date that was never written is an error rather
than an empty table, so a job never mistakes a missing input for an empty one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from earnings_panel.sources.parts import PartedTable


class SnapshotNotFoundError(LookupError):
    """The requested snapshot date was never written."""


def dataset(spark: SparkSession, root: str, name: str) -> PartedTable:
    return PartedTable(spark, f"{root.rstrip('/')}/{name}", "snapshot_date")


def write_snapshots(df: DataFrame, root: str, name: str, days: Iterable[dt.date] | None = None) -> None:
    """Replace the dates ``days``, by default those that ``df`` has rows of.

    Dates in ``days`` without rows are stored as empty, so an older copy of them is gone.
    """
    if days is None:
        days = [row["snapshot_date"] for row in df.select("snapshot_date").distinct().collect()]
    dataset(df.sparkSession, root, name).replace(df, days)


def read_snapshot(spark: SparkSession, root: str, name: str, date: str | dt.date) -> DataFrame:
    """Exactly one date (not as-of); raises :class:`SnapshotNotFoundError` if never written."""
    table = dataset(spark, root, name)
    if str(date) not in table.parts():
        raise SnapshotNotFoundError(f"{name}: no snapshot for {date}")
    return table.read([date])


def read_snapshots(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All stored dates of a dataset; None if none was ever written."""
    return dataset(spark, root, name).read()
