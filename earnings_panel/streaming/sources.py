"""Streaming reads of the input tables.

An input table is a Parquet file ``{name}.parquet`` in a folder of tables;
the stream watches the folder for files of that name, so new deliveries
(``{name}.parquet`` in a new folder, or appended files matched by the same
filter) become new micro-batches. Progress lives in the checkpoint folder,
so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnings_panel.sources.tables import table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table stored either as one file ``{name}.parquet`` or as a folder of that name."""
    path = table_path(tables_dir, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    in_folder = any(f.rstrip("/").startswith(path.rstrip("/") + "/") or f"/{name}.parquet/" in f
                    for f in static.inputFiles())
    if in_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
