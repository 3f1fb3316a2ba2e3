"""Ledger analytics: freshness, load status, cleaning, failure summaries.

The ledger is append-only and may hold repeated identical rows. A ticker is
*loaded* for day D when any ``initial_load`` OK row was logged at or after
midnight of D minus the freshness window; later ERROR rows never undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnings_panel.functions.text import strip_ws

INITIAL_LOAD = "initial_load"
OLD_INITIAL_STEP = "initial_report"
STEPS = ("tic_load", "initial_load", "current_load")


def _has_ticker() -> F.Column:
    return F.col("ticker").isNotNull() & (F.col("ticker") != "")


def ok_rows_per_day(ledger: DataFrame, step: str = INITIAL_LOAD) -> DataFrame:
    """OK rows of ``step`` pre-aggregated to ``(ticker, log_date, n)``.

    Freshness cut-offs are midnights, so a per-day count answers every
    window exactly while shrinking the ledger before any join.
    """
    return (
        ledger.where((F.col("step") == step) & (F.col("status") == "OK"))
        .groupBy("ticker", F.to_date("logged_at").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def load_status(tickers: DataFrame, ledger: DataFrame, window_days: int = 3,
                step: str = INITIAL_LOAD) -> DataFrame:
    """``(snapshot_date, ticker, loaded, ok_rows)`` for each distinct calendar ticker.

    A window begins at midnight of ``snapshot_date - window_days`` and has no
    end; tickers absent from the ledger are not loaded. The days a ticker was
    logged on and the days its windows begin form one timeline, on which a sum
    running back in time counts the OK rows of every window.
    """
    logged = ok_rows_per_day(ledger, step).where(F.col("ticker").isNotNull()).select(
        "ticker", F.col("log_date").alias("day"), F.lit(None).cast("date").alias("snapshot_date"), "n"
    )
    windows = tickers.select("snapshot_date", "ticker").distinct().select(
        "ticker", F.date_sub("snapshot_date", window_days).alias("day"), "snapshot_date", F.lit(0).alias("n")
    )
    # A range includes all rows of its last day, so rows logged on the first day of a window count.
    since = Window.partitionBy("ticker").orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = logged.unionByName(windows).withColumn("ok_rows", F.sum("n").over(since))
    return counted.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date", "ticker", (F.col("ok_rows") > 0).alias("loaded"), "ok_rows"
    )


def pending_tickers(tickers: DataFrame, ledger: DataFrame, window_days: int = 3) -> DataFrame:
    """Calendar tickers with no successful history load inside the window."""
    status = load_status(tickers, ledger, window_days)
    return status.where(~F.col("loaded")).select("snapshot_date", "ticker")


def load_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("snapshot_date").agg(
        F.count_if(F.col("loaded")).alias("loaded"),
        F.count_if(~F.col("loaded")).alias("not_loaded"),
        F.count(F.lit(1)).alias("total"),
    )


def last_load_report(ledger: DataFrame) -> DataFrame:
    """Each ticker's last successful calendar, history and current-data load."""
    rows = ledger.where(_has_ticker())
    ok = F.col("status") == "OK"
    return rows.groupBy("ticker").agg(
        *[F.max(F.when(ok & (F.col("step") == step), F.col("logged_at"))).alias(f"last_{step}")
          for step in STEPS]
    )


def ledger_clean(ledger: DataFrame) -> DataFrame:
    """One row per distinct ledger row with its count, old step name normalised."""
    columns = ["logged_at", "logger", "ticker", "step", "status", "description"]
    grouped = ledger.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    run_level = ~_has_ticker()
    return grouped.select(
        "logged_at",
        "logger",
        F.when(run_level, F.lit(None).cast("string")).otherwise(F.col("ticker")).alias("ticker"),
        F.when(F.col("step") == OLD_INITIAL_STEP, F.lit(INITIAL_LOAD)).otherwise(F.col("step")).alias("step"),
        "status",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        run_level.alias("run_level"),
        "occurrences",
    )


def error_kind(description: F.Column) -> F.Column:
    """First line of a description, cut before its first ':' and trimmed."""
    first_line = F.substring_index(F.coalesce(description, F.lit("")), "\n", 1)
    return strip_ws(F.substring_index(first_line, ":", 1))


def ledger_error_summary(ledger: DataFrame) -> DataFrame:
    errors = ledger.where(F.col("status") == "ERROR").withColumn("kind", error_kind(F.col("description")))
    return errors.groupBy("step", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(_has_ticker(), F.col("ticker"))).alias("tickers"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def failure_streaks(ledger: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive history-load errors per ticker.

    Rows are ordered by time, ERROR before OK at equal times. A run of errors
    is the set of rows between two OK rows, so ``ok_before`` (OK rows so far)
    labels the runs and one aggregation measures them.
    """
    rows = ledger.where(
        F.col("step").isin(INITIAL_LOAD, OLD_INITIAL_STEP) & _has_ticker()
    ).select("logged_at", "logger", "ticker", "step", "status", "description").distinct()
    is_ok = (F.col("status") == "OK").cast("int")
    is_error = (F.col("status") == "ERROR").cast("int")
    order = Window.partitionBy("ticker").orderBy(
        "logged_at", F.when(F.col("status") == "ERROR", 0).otherwise(1), "status", "step",
        "description", "logger",
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = rows.withColumn("ok_before", F.sum(is_ok).over(running)).withColumn(
        "_error", is_error
    ).withColumn("_seq", F.row_number().over(order))
    runs = labelled.groupBy("ticker", "ok_before").agg(
        F.sum("_error").alias("run_errors"),
        F.count(F.lit(1)).alias("run_rows"),
        F.max_by("status", "_seq").alias("run_last_status"),
        F.max("_seq").alias("run_last_seq"),
    )
    return runs.groupBy("ticker").agg(
        F.sum("run_rows").cast("bigint").alias("attempts"),
        F.sum("run_errors").cast("bigint").alias("errors"),
        F.max("run_errors").cast("bigint").alias("longest_error_run"),
        F.max_by("run_errors", "ok_before").cast("bigint").alias("trailing_errors"),
        F.max_by("run_last_status", "run_last_seq").alias("last_status"),
    ).where(F.col("errors") > 0)
