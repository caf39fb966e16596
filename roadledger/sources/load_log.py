"""The load log: one row per load attempt and delivery, appended, never rewritten."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.schema import LOAD_LOG_SCHEMA
from roadledger.sources.workspace import path_exists


def read_logs(spark: SparkSession, *paths: str | None) -> DataFrame:
    """Union of the load logs that exist among ``paths``."""
    frames = [
        spark.read.schema(LOAD_LOG_SCHEMA).parquet(p)
        for p in paths
        if p is not None and path_exists(spark, p)
    ]
    if not frames:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_log(
    spark: SparkSession,
    path: str,
    run_id: int,
    outcomes: DataFrame,
    started_at: _dt.datetime,
) -> None:
    """Append one row per delivery of ``outcomes`` (``file_id``, ``year_be``, ``status``)."""
    rows = outcomes.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("file_id").cast("long"),
        F.col("year_be").cast("int"),
        F.col("status").cast("string"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("finished_at"),
    )
    rows.coalesce(1).write.mode("append").parquet(path)
