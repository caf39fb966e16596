"""Tables written once and read again, on storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if need be.

    It comes from `spark.checkpoint.dir`.  Only a local session without one gets a temporary
    folder; a cluster without one is an error, since its machines would not see each other's
    files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and context.master.split("[")[0] == "local":
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        if folder is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """`df` computed now and kept in the checkpoint folder.

    Later steps read the written rows, also after an executor is lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
