"""A local session configured the way the jobs expect.

On a cluster, use the cluster's session instead and set the same SQL options:
adaptive execution on (runtime broadcast of small join sides, partition
coalescing and skew-join splitting), UTC session time zone, and a
``spark.checkpoint.dir`` that every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "earnings-panel",
    driver_memory: str = "8g",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in {**JOB_SQL_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
