"""Session helpers: where jobs put the tables and checkpoints they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stores and streaming checkpoints below
    it, so that lineage is cut on storage every executor can reach. In local
    mode without a setting, a fresh folder on this machine is used (in local
    mode every executor runs on it); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tallystream-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a frame to the shared folder and continue from the written copy.

    Used where a plan would otherwise compute the same input twice; the copy
    keeps the frame's partitioning, so joins on it need no new shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def commit_row(row: DataFrame, folder: str) -> None:
    """Record that a step is complete, with one row of what a later run needs to know.

    The row is a single file, which appears at once or not at all. Every attempt writes to a folder
    of its own, so one that was interrupted is not in the way of the next.
    """
    row.coalesce(1).write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")


def committed_row(spark: SparkSession, folder: str, schema: str):
    """The row that ``commit_row`` left in ``folder``, or None if the step was never completed."""
    try:
        return spark.read.schema(schema).parquet(f"{folder}/*").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
