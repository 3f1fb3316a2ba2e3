"""Line datasets: text files written and read as ``(file, line_no, line)`` rows.

Every write gets a number, recorded in the dataset's list of writes once its lines are
stored. Reading takes the writes since the last one that replaced the dataset, in the order of their
numbers, so appended lines follow the earlier ones whatever the times of their files. A write that
was stopped before it was recorded is not read. One writer at a time is assumed.

Lines of a file are clustered into one task, sorted by line number, and read as whole text so
that line numbers are exact; that suits the outline and calendar files this is used for.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WRITE_SCHEMA = "number int, replaces boolean, folder string"


def _writes(spark: SparkSession, path: str) -> list:
    """The writes that make up the dataset, in order. There is one row for each append."""
    try:
        rows = spark.read.schema(WRITE_SCHEMA).parquet(f"{path}/writes").orderBy("number").collect()
    except AnalysisException:  # the folder does not exist before the first write
        return []
    start = max((k for k, row in enumerate(rows) if row["replaces"]), default=0)
    return rows[start:]


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(file, line_no, line)`` as text; ``mode`` is 'overwrite' or 'append'.

    One final newline of a line is dropped first, so every line ends with exactly
    one newline in the output. Files of replaced writes stay in place, unread.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark, folder = lines.sparkSession, uuid.uuid4().hex
    body = lines.select(
        "file", "line_no", F.regexp_replace("line", r"\r?\n$", "").alias("value")
    )
    (
        body.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "value")
        .write.partitionBy("file")
        .text(f"{path}/lines/folder={folder}")
    )
    number = max((row["number"] for row in _writes(spark, path)), default=0) + 1
    spark.createDataFrame([(number, mode == "overwrite", folder)], WRITE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path}/writes"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by :func:`write_lines` back into numbered lines."""
    writes = _writes(spark, path)
    if not writes:
        return spark.createDataFrame([], "file string, line_no int, line string")
    raw = (
        spark.read.option("wholetext", "true")
        .option("basePath", f"{path}/lines")
        .schema("value string, folder string, file string")
        .text([f"{path}/lines/folder={row['folder']}" for row in writes])
        .withColumn("_part", F.col("_metadata.file_name"))
    )
    order = F.array_position(F.array(*[F.lit(row["folder"]) for row in writes]), F.col("folder"))
    split = raw.select(
        "file", order.alias("_write"), "_part",
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)).alias("_pos", "line"),
    )
    number = F.row_number().over(Window.partitionBy("file").orderBy("_write", "_part", "_pos"))
    return split.select("file", number.cast("int").alias("line_no"), "line")
