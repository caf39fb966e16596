"""Which announced deliveries still need loading, and how their loads went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS, FAILED, RUNNING = "success", "failed", "running"
MANIFEST_COLUMNS = ["file_id", "year_be", "uri", "published_at", "version"]


def announced(manifest: DataFrame) -> DataFrame:
    """One manifest row per delivery (repeated announcements are copies)."""
    return manifest.select(*MANIFEST_COLUMNS).dropDuplicates(["file_id"])


def done_deliveries(log: DataFrame) -> DataFrame:
    """Deliveries with at least one run whose status is exactly ``success``."""
    return log.where(F.col("status") == SUCCESS).select("file_id").distinct()


def pending_periods(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Announced deliveries without a successful load; failed and stopped runs do not count."""
    return announced(manifest).join(done_deliveries(log), "file_id", "left_anti")


def load_run_history(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Per announced delivery: attempts, latest status, whether it succeeded or is stuck."""
    status = F.col("status")
    per_file = log.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(status, F.struct("started_at", "run_id")).alias("last_status"),
        F.bool_or(status == SUCCESS).alias("succeeded"),
        F.bool_or((status == RUNNING) & F.col("finished_at").isNull()).alias("stuck"),
    )
    files = manifest.select("file_id", "year_be").dropDuplicates(["file_id"])
    return files.join(per_file, "file_id", "left").select(
        F.col("file_id").cast("long"),
        F.col("year_be").cast("int"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_status",
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        F.coalesce("stuck", F.lit(False)).alias("stuck"),
    )
