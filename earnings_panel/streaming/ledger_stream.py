"""Running ledger status per (ticker, step) from a stream of ledger rows.

A streaming aggregation keeps the counts in Spark's state store; each
micro-batch's complete result is published as a new version of the output
table, so readers always see a whole result and a restart from the
checkpoint continues the counts without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.sources.versioned import VersionedTable
from earnings_panel.streaming.sources import read_table_stream, run_available


def ledger_status(rows: DataFrame) -> DataFrame:
    """OK and ERROR counts and the last OK time per (ticker, step), rows with a ticker only."""
    ok = F.col("status") == "OK"
    return rows.where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).groupBy("ticker", "step").agg(
        F.count_if(ok).alias("ok_rows"),
        F.count_if(F.col("status") == "ERROR").alias("error_rows"),
        F.max(F.when(ok, F.col("logged_at"))).alias("last_ok"),
    )


def run_ledger_status_stream(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the stream over what is available and return the published status table."""
    table = VersionedTable(spark, f"{root}/status")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch)

    status = ledger_status(read_table_stream(spark, tables_dir, "load_log"))
    run_available(status.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame(
            [], "ticker string, step string, ok_rows bigint, error_rows bigint, last_ok timestamp_ntz"
        )
    return result
