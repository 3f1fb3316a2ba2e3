"""Input tables and the working folder for jobs that write.

Input tables are Parquet files named ``{name}.parquet`` in one folder. Jobs
that store data (snapshots, history, ledger, stream state) write below the
shared folder that the cluster names in ``spark.checkpoint.dir``; a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the workload.
OUTLINE_LINES = "outline_lines"
LISTING_PAGES = "listing_pages"
ESTIMATE_PAGES = "estimate_pages"
ESTIMATE_COUNTS = "estimate_counts"
LOAD_LOG = "load_log"
CALENDAR_CSV_LINES = "calendar_csv_lines"
HISTORY_CSV_LINES = "history_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table. Also sets the folder for checkpoints, which most jobs need."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. Only a local-mode session without it gets a new
    temporary folder, which is then also used for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earnings-panel-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
