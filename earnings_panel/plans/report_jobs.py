"""Reports over the aligned history of the latest good snapshot day.

Each ticker is placed in its smallest sector slug of that day's calendar.
All pivots here are over a fixed, small list of sources, written as
conditional aggregates so that they stay one hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnings_panel.functions.quarters import qidx_label
from earnings_panel.plans import calendar as C
from earnings_panel.plans.history_jobs import history_build, latest_history, latest_history_with_calendar

METRICS = ("eps", "revenue")
WIDE_PANEL_TICKERS = ("QVRN", "TRUE", "NA")


def metric_rows(history: DataFrame) -> DataFrame:
    """History with one row per metric: ``(..., metric, value)``."""
    return history.select(
        "snapshot_date", "ticker", "calendar_qidx", "source", "fiscal_qidx",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS
        ])).alias("_m"),
    ).select("snapshot_date", "ticker", "calendar_qidx", "source", "fiscal_qidx", "_m.metric", "_m.value")


def _at(source: str, column: str = "value") -> Column:
    return F.max(F.when(F.col("source") == source, F.col(column)))


def _rel(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (den != 0), num / F.abs(den))


def consensus_values(history: DataFrame) -> DataFrame:
    """Actual, crowd and Wall Street consensus side by side per (ticker, quarter, metric)."""
    return metric_rows(history).groupBy("ticker", "calendar_qidx", "metric").agg(
        _at("Actual").alias("actual"),
        _at("Crowd").alias("crowd"),
        _at("Wall_St.").alias("wall_st"),
        _at("Actual", "fiscal_qidx").alias("fiscal_qidx"),
    )


def surprise(history: DataFrame) -> DataFrame:
    """Reported actual against crowd and Wall Street consensus per (ticker, quarter, metric)."""
    return consensus_values(history).where(
        F.col("actual").isNotNull() & (F.col("crowd").isNotNull() | F.col("wall_st").isNotNull())
    ).select(
        "ticker", "calendar_qidx", "fiscal_qidx", "metric", "actual", "crowd", "wall_st",
        _rel(F.col("actual") - F.col("crowd"), F.col("crowd")).alias("crowd_surprise"),
        _rel(F.col("actual") - F.col("wall_st"), F.col("wall_st")).alias("wall_surprise"),
    )


def ticker_sectors(calendar: DataFrame) -> DataFrame:
    return C.one_row_per_ticker(calendar).select("ticker", "sector")


def estimate_surprise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surprise(latest_history(spark, tables_dir))


def dispersion(history: DataFrame) -> DataFrame:
    """Ranges between the highest and lowest estimates per (ticker, quarter, metric)."""
    sources = ("Crowd", "C_high", "C_low", "Wall_St.", "W_high", "W_low")
    wide = metric_rows(history).groupBy("ticker", "calendar_qidx", "metric").agg(
        *[_at(s).alias(s) for s in sources],
        F.count_if(F.col("source").isin(*sources) & F.col("value").isNotNull()).alias("_any"),
    )
    wall_range = F.col("W_high") - F.col("W_low")
    return wide.where(F.col("_any") > 0).select(
        "ticker", "calendar_qidx", "metric",
        (F.col("C_high") - F.col("C_low")).alias("crowd_range"),
        wall_range.alias("wall_range"),
        _rel(wall_range, F.col("`Wall_St.`")).alias("wall_rel_range"),
    )


def consensus_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dispersion(latest_history(spark, tables_dir))


def _latest_surprise_with_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, calendar = latest_history_with_calendar(spark, tables_dir)
    return surprise(history).join(ticker_sectors(calendar), "ticker")


def beat_rate_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _latest_surprise_with_sector(spark, tables_dir).where(
        F.col("actual").isNotNull() & F.col("wall_st").isNotNull()
    )
    return rows.groupBy("sector", "metric").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.count_if(F.col("actual") > F.col("wall_st")).alias("beats"),
    ).withColumn("beat_rate", F.col("beats") / F.col("quarters"))


def consensus_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _latest_surprise_with_sector(spark, tables_dir).where(
        F.col("actual").isNotNull() & F.col("crowd").isNotNull() & F.col("wall_st").isNotNull()
        & (F.col("actual") != 0)
    )
    crowd_err = F.abs(F.col("crowd") - F.col("actual"))
    wall_err = F.abs(F.col("wall_st") - F.col("actual"))
    return rows.groupBy("sector", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(crowd_err / F.abs(F.col("actual"))).alias("crowd_mape"),
        F.avg(wall_err / F.abs(F.col("actual"))).alias("wall_mape"),
        F.count_if(crowd_err < wall_err).alias("crowd_closer"),
    )


def approx_surprise_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the Wall Street surprise (rank error at most n / ``accuracy``)."""
    rows = _latest_surprise_with_sector(spark, tables_dir).where(F.col("wall_surprise").isNotNull())
    q = F.percentile_approx("wall_surprise", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("sector", "metric").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sector", "metric", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def estimate_outliers(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    rows = metric_rows(latest_history(spark, tables_dir))
    wide = rows.groupBy("ticker", "calendar_qidx", "metric").agg(
        _at("Crowd").alias("crowd"), _at("Wall_St.").alias("wall_st")
    )
    gap = (F.col("crowd") - F.col("wall_st")) / F.abs(F.col("wall_st"))
    return wide.where(
        F.col("crowd").isNotNull() & F.col("wall_st").isNotNull() & (F.col("wall_st") != 0)
    ).withColumn("gap", gap).where(F.abs(F.col("gap")) > threshold).select(
        "ticker", "calendar_qidx", "metric", "crowd", "wall_st", "gap"
    )


def sector_quarter_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, calendar = latest_history_with_calendar(spark, tables_dir)
    history = history.join(ticker_sectors(calendar), "ticker")
    actual = F.when((F.col("source") == "Actual") & F.col("revenue").isNotNull(), F.col("revenue"))
    crowd = F.when((F.col("source") == "Crowd") & F.col("revenue").isNotNull(), F.col("revenue"))
    return history.groupBy("sector", "calendar_qidx").agg(
        F.sum(actual).alias("actual_revenue"),
        F.count_distinct(F.when(actual.isNotNull(), F.col("ticker"))).alias("reporting_tickers"),
        F.sum(crowd).alias("crowd_revenue"),
        F.count(actual).alias("_a"),
        F.count(crowd).alias("_c"),
    ).where((F.col("_a") > 0) | (F.col("_c") > 0)).drop("_a", "_c")


def revenue_growth(history: DataFrame) -> DataFrame:
    """Year-over-year growth of Actual revenue on the calendar axis.

    The year-ago value is read with a range frame exactly four quarters back
    in each ticker's ordered quarters, so the history is scanned once (a self
    join would build it twice). A ticker has one row per quarter, so its
    window partition is bounded by its history depth.
    """
    actual = history.where((F.col("source") == "Actual") & F.col("revenue").isNotNull()).select(
        "ticker", "calendar_qidx", "revenue"
    )
    year_back = Window.partitionBy("ticker").orderBy("calendar_qidx").rangeBetween(-4, -4)
    with_prior = actual.withColumn("revenue_year_ago", F.first("revenue").over(year_back))
    return with_prior.where(
        F.col("revenue_year_ago").isNotNull() & (F.col("revenue_year_ago") != 0)
    ).withColumn("growth", F.col("revenue") / F.col("revenue_year_ago") - F.lit(1))


def revenue_growth_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_growth(latest_history(spark, tables_dir)).select(
        "ticker", "calendar_qidx", "revenue", "revenue_year_ago", "growth"
    )


def top_growth_sectors(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    history, calendar = latest_history_with_calendar(spark, tables_dir)
    growth = revenue_growth(history).join(ticker_sectors(calendar), "ticker")
    means = growth.groupBy("calendar_qidx", "sector").agg(
        F.avg("growth").alias("mean_growth"), F.count(F.lit(1)).alias("tickers")
    )
    best = Window.partitionBy("calendar_qidx").orderBy(F.col("mean_growth").desc(), F.col("sector").asc())
    return means.withColumn("rank", F.row_number().over(best).cast("int")).where(
        F.col("rank") <= top
    ).select("calendar_qidx", "rank", "sector", "mean_growth", "tickers")


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = latest_history(spark, tables_dir)
    actual_q = F.when((F.col("source") == "Actual") & F.col("eps").isNotNull(), F.col("calendar_qidx"))
    return history.groupBy("ticker").agg(
        F.min("calendar_qidx").alias("first_qidx"),
        F.max("calendar_qidx").alias("last_qidx"),
        F.count_distinct("calendar_qidx").alias("present"),
        F.count_distinct(actual_q).alias("actual_quarters"),
    ).select(
        "ticker", "first_qidx", "last_qidx", "present",
        (F.col("last_qidx") - F.col("first_qidx") + 1 - F.col("present")).cast("bigint").alias("missing"),
        "actual_quarters",
    )


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = history_build(spark, tables_dir).history
    return history.groupBy("snapshot_date").agg(
        F.count_distinct("calendar_qidx").alias("quarters"),
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source").alias("sources"),
        F.min("calendar_qidx").alias("min_qidx"),
        F.max("calendar_qidx").alias("max_qidx"),
    )


def ordered_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each row in its (day, ticker) history: quarter, then source by code point.

    Spark compares strings by UTF-8 bytes, which orders like code points.
    """
    history = history_build(spark, tables_dir).history
    order = Window.partitionBy("snapshot_date", "ticker").orderBy("calendar_qidx", "source")
    return history.select(
        "snapshot_date", "ticker", "calendar_qidx", "source", F.row_number().over(order).cast("int").alias("seq")
    )


def wide_panel(history: DataFrame, tickers: tuple[str, ...] = WIDE_PANEL_TICKERS) -> DataFrame:
    """One row per (day, calendar quarter, source) with three columns per chosen ticker.

    The ticker list is explicit, so the pivot needs no extra pass to find
    its values and the width stays bounded.
    """
    chosen = history.where(F.col("ticker").isin(*tickers)).withColumn("qrt", qidx_label(F.col("fiscal_qidx")))
    pivoted = chosen.groupBy("snapshot_date", "calendar_qidx", "source").pivot("ticker", list(tickers)).agg(
        F.first("qrt").alias("qrt"), F.first("eps").alias("eps"), F.first("revenue").alias("revenue")
    )
    columns = [
        F.col(f"`{t}_{field}`").alias(f"{t}_{field}") for t in tickers for field in ("qrt", "eps", "revenue")
    ]
    return pivoted.select(
        "snapshot_date", qidx_label(F.col("calendar_qidx")).alias("calendar_qrt"), "source", *columns
    )


def wide_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_panel(history_build(spark, tables_dir).history)
