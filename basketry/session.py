"""Session-level helpers: where a job may write scratch output.

Jobs that must cut lineage or stage intermediate files write below the
shared folder the cluster names in ``spark.checkpoint.dir``.  A session
without that setting uses a folder in its warehouse, which executors
share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the checkpoint folder with the SparkContext, so that
    ``DataFrame.checkpoint()`` can be used."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run.

    Nothing is created on disk; writers create it.  A new folder per run
    means no job ever has to clear a folder it did not make.
    """
    return f"{checkpoint_root(spark)}/basketry/{name}-{uuid.uuid4().hex[:12]}"


#: Rows that one task sorts or groups at a time where a job sets the number of its tasks.
ROWS_PER_TASK = 200_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` rows to, so that a task's memory does not grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor recomputes what follows, never what
    was staged.  It also gives Spark the true size of the table, so that a join
    broadcasts it only while it is small, and can split the hot keys of a large one.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
