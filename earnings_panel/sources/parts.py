"""A Parquet table that replaces some of its parts at a time, in one commit.

A part is one value of a column: a snapshot date, or a bucket of keys. A commit writes the
new rows of its parts to a folder of its own and then appends one small file to the
table's list of commits. Only that file makes the rows count, so a run stopped in between
leaves the table as it was, a repeated run replaces the same parts once more, and parts can
be read while they are being replaced. A part that a commit names without giving it rows is
empty from then on, which differs from a part that was never written.

Folders are never reused or deleted, so a reader keeps the state it started with; expired
folders are those no longer named by the newest commit of any part. One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = (
    "commit int, part string, folder string, buckets int, row_schema string, committed_at timestamp_ntz"
)


class PartedTable:
    """Rows with the column ``part``, stored and replaced by its values."""

    def __init__(self, spark: SparkSession, root: str, part: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.part = part

    def commits(self) -> DataFrame:
        """Every part of every commit (an empty table before the first one)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException:  # the folder does not exist before the first commit
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def newest(self) -> list:
        """The newest commit of every part. There are as many rows as parts."""
        newest = F.max(F.struct("commit", "folder", "buckets", "row_schema")).alias("newest")
        return self.commits().groupBy("part").agg(newest).select("part", "newest.*").collect()

    def parts(self) -> list[str]:
        """All parts ever written, as text, also those without rows."""
        return sorted(row["part"] for row in self.newest())

    def read(self, parts: Iterable | None = None) -> DataFrame | None:
        """The current rows of all or some parts; None before the first commit."""
        known = self.newest()
        if not known:
            return None
        columns = T.StructType.fromJson(json.loads(max(known, key=lambda row: row["commit"])["row_schema"]))
        if parts is not None:
            wanted = {str(part) for part in parts}
            known = [row for row in known if row["part"] in wanted]
        if not known:
            return self.spark.createDataFrame([], columns)
        folders = sorted({row["folder"] for row in known})
        stored = (
            self.spark.read.schema(T.StructType([*columns.fields, T.StructField("folder", T.StringType())]))
            .option("basePath", f"{self.root}/rows")
            .parquet(*[f"{self.root}/rows/folder={folder}" for folder in folders])
        )
        # Both are partition columns, so this only chooses which files are listed.
        place = F.concat_ws("/", "folder", F.col(self.part).cast("string"))
        return stored.where(place.isin([f"{row['folder']}/{row['part']}" for row in known])).select(*columns.names)

    def write(self, rows: DataFrame, parts: Iterable) -> str:
        """Write the new rows of ``parts`` to a new folder, which nothing reads before its commit."""
        folder = uuid.uuid4().hex
        (
            rows.where(F.col(self.part).isin(list(parts)))
            .hint("rebalance", self.part)  # few files for each part, several tasks for a large one
            .write.partitionBy(self.part)
            .parquet(f"{self.root}/rows/folder={folder}")
        )
        return folder

    def commit(self, folder: str, parts: Iterable, schema: T.StructType, buckets: int | None = None) -> None:
        """Make a written folder the current state of ``parts``. The list of commits gets one file."""
        number = (self.commits().agg(F.max("commit")).first()[0] or 0) + 1
        now = dt.datetime.now()
        entries = [(number, str(part), folder, buckets, schema.json(), now) for part in parts]
        self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        """Replace ``parts`` by their rows in ``rows``; all other parts stay as they are."""
        parts = list(parts)
        if parts:
            self.commit(self.write(rows, parts), parts, rows.schema)


class BucketedTable(PartedTable):
    """Rows stored in buckets of a key, so that a change of few keys rewrites few buckets.

    The number of buckets is fixed by the first commit; later runs use that number whatever
    they ask for. Choose it so that a bucket is a few hundred MB at the table's full size.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64) -> None:
        super().__init__(spark, root, "bucket")
        self.key = key
        self.buckets = self.commits().agg(F.max("buckets")).first()[0] or buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``; at most ``buckets`` numbers reach the driver."""
        return sorted(row["bucket"] for row in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def read(self, parts: Iterable | None = None) -> DataFrame | None:
        stored = super().read(parts)
        return None if stored is None else stored.drop("bucket")

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        placed, parts = rows.withColumn("bucket", self.bucket()), list(parts)
        if parts:
            self.commit(self.write(placed, parts), parts, placed.schema, self.buckets)

    def merge(self, fresh: DataFrame, keys: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``keys`` by what ``combine`` makes of their old rows and the ``fresh`` ones."""
        touched = self.touched(keys)
        self.replace(combine(self.read(touched), fresh), touched)
