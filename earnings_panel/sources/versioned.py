"""A Parquet table published in versions, for commits on plain files.

Each publish writes a complete new version to ``{root}/data/version=N`` and
only then appends ``N`` to the small manifest table ``{root}/manifest``.
Readers take the greatest version in the manifest, so they never see a
half-written version, and a writer never overwrites a path it is reading
(the previous version stays in place). A publish repeated after a crash
before the manifest append rewrites the same version number, so it is
idempotent. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version int, published_at timestamp_ntz"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        return manifest.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or the latest published version; None before the first publish."""
        version = version if version is not None else self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/data/version={version}")

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then record it in the manifest."""
        version = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/data/version={version}")
        self.spark.createDataFrame(
            [(version, dt.datetime.now())], MANIFEST_SCHEMA
        ).write.mode("append").parquet(f"{self.root}/manifest")
        return version
