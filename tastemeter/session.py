"""Session-level helpers: the shared folder and rows computed once."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors can read.

    A session on one machine without that setting gets a new folder of its own; a
    cluster session without it is an error, because executors could not read each
    other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, for reuse by several later actions.

    Later steps read files that outlive a lost executor, and that stay as they are
    when a table that ``df`` was read from changes.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
