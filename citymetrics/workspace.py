"""Durable scratch locations for jobs that write intermediate tables.

Jobs that stage data (upserts, landed layers, stream checkpoints) write under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that the
files survive the loss of any executor.  The setting is read from the session;
a job fails early with a clear message when it is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process made; only these can be removed again.
_made: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    path = f"{work_root(spark)}/citymetrics/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a table to the shared work folder and return it as read back.

    Later steps then start from files that outlive any executor, and the planner
    knows the table's true size when it chooses between join strategies.
    """
    path = path or new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_location` named in this process, and nothing else."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)
