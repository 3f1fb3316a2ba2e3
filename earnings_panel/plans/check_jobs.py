"""Checks of calendar runs and their inputs: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.plans import calendar as C
from earnings_panel.plans import known_values as K
from earnings_panel.plans.calendar_jobs import sector_build
from earnings_panel.sources import stored_files
from earnings_panel.sources.tables import CALENDAR_CSV_LINES, ESTIMATE_COUNTS, LOAD_LOG, read_table

RECORD_FIELDS = ["tic", "Sector", "no_such_field"]


def calendar_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each calendar run loaded according to the ledger, with duplicates and failed runs."""
    return C.run_report(sector_build(spark, tables_dir), read_table(spark, tables_dir, LOAD_LOG))


def settled_dates(calendar: DataFrame, good_days: DataFrame) -> DataFrame:
    """When the report date and session of each past report stopped changing.

    A report's listing days are gathered in one row; there are as many as
    snapshots of one season.
    """
    listings = C.one_row_per_ticker(calendar, "fiscal_qidx").where("fiscal_qidx IS NOT NULL").groupBy("ticker", "fiscal_qidx").agg(
        F.array_sort(F.collect_list(F.struct("snapshot_date", "report_date", "session"))).alias("days")
    ).withColumn("last", F.element_at("days", -1))

    def last_other_day(name: str) -> Column:
        others = F.filter("days", lambda day: ~day[name].eqNullSafe(F.col("last")[name]))
        return F.try_element_at(others, F.lit(-1))["snapshot_date"]

    def first_day_after(day_before: Column) -> Column:
        later = F.filter("days", lambda day: day_before.isNull() | (day["snapshot_date"] > day_before))
        return later[0]["snapshot_date"]

    for name in ("report_date", "session"):
        listings = listings.withColumn("changed", last_other_day(name)).withColumn(
            f"{name}_settled", first_day_after(F.col("changed"))
        )
    newest = good_days.agg(F.max("snapshot_date").alias("newest"))
    report = F.col("last.report_date")
    # One row: the newest good day.
    return listings.join(F.broadcast(newest), report <= F.col("newest")).select(
        "ticker", "fiscal_qidx", report.alias("report_date"), F.col("last.session").alias("session"),
        F.col("report_date_settled").alias("date_settled_on"), F.col("session_settled").alias("session_settled_on"),
        F.datediff(report, "report_date_settled").alias("date_days_before"),
        F.datediff(report, "session_settled").alias("session_days_before"),
    )


def report_date_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days before each report its date and session in the calendar stopped changing."""
    build = sector_build(spark, tables_dir)
    return settled_dates(build.rows, build.good_days)


def estimate_count_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many estimates stand behind each consensus value."""
    return K.newest_counts(K.estimate_counts(read_table(spark, tables_dir, ESTIMATE_COUNTS)))


def filter_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen fields of every record of the stored calendar files, whatever columns a file has."""
    records = stored_files.csv_records(read_table(spark, tables_dir, CALENDAR_CSV_LINES))
    return records.withColumn("record", stored_files.select_keys(F.col("record"), RECORD_FIELDS))
