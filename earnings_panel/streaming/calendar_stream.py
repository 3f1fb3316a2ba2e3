"""Earnings calendar kept current from a stream of listing page fetches.

Each micro-batch appends its fetches to a staging table partitioned by fetch
date, then rebuilds the calendar of every day it touched from all staged
fetches of those days. A day has rows only when it is good: every requested
sector page is present, status 200 and has a listing table; all touched days
are replaced in one commit, so a day spoiled by a later delivery is withdrawn. The result
keeps, per (sector, ticker), the row of the latest published day that lists
it; tickers that drop out of later days keep their last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnings_panel.operators.listings import SECTOR
from earnings_panel.plans.calendar import CALENDAR_COLUMNS, calendar_build
from earnings_panel.sources import snapshots
from earnings_panel.sources.tables import OUTLINE_LINES, read_table
from earnings_panel.streaming.sources import read_table_stream, run_available

STORE = "tickers"
PAGE_COLUMNS = ["page_id", "url", "status", "fetched_at", "html"]


def latest_rows(calendar: DataFrame) -> DataFrame:
    """Per (sector, ticker), the row of the latest day listing it."""
    latest = Window.partitionBy("sector", "ticker").orderBy(F.col("snapshot_date").desc())
    return calendar.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).select(
        "snapshot_date", "ticker", "fiscal_qidx", "report_date", "session", "sector"
    )


def run_calendar_stream(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    outline = read_table(spark, tables_dir, OUTLINE_LINES)
    staging = f"{root}/staging"
    store = f"{root}/store"

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*PAGE_COLUMNS).withColumn("fetch_date", F.to_date("fetched_at")).checkpoint()
        arrived.write.mode("append").partitionBy("fetch_date").parquet(staging)
        touched = arrived.select(F.col("fetch_date").alias("snapshot_date")).distinct()
        pages = spark.read.parquet(staging).join(
            touched.withColumnRenamed("snapshot_date", "fetch_date"), "fetch_date", "left_semi"
        ).select(*PAGE_COLUMNS)
        build = calendar_build(outline, pages, SECTOR)
        # A touched day that is not good (any more) has no rows, so it is replaced by nothing.
        days = [row["snapshot_date"] for row in touched.collect()]
        snapshots.write_snapshots(build.rows.select(*CALENDAR_COLUMNS), store, STORE, days)

    stream = read_table_stream(spark, tables_dir, "listing_pages")
    run_available(stream.writeStream.foreachBatch(publish), f"{root}/checkpoint")
    stored = snapshots.read_snapshots(spark, store, STORE)
    if stored is None:  # nothing published yet
        return spark.createDataFrame(
            [], "snapshot_date date, ticker string, fiscal_qidx int, report_date date, session string, "
            "sector string",
        )
    return latest_rows(stored)
