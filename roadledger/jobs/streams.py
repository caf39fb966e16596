"""Streaming jobs: each reads its input table as a stream until caught up.

Progress is checkpointed in the workspace that the setting ``roadledger.workspace``
names, so running the same stream again resumes where it stopped.  Without the
setting every run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.loads import Workspace, open_store
from roadledger.sources.snapshots import read_snapshot
from roadledger.sources.tables import table_path
from roadledger.sources.workspace import make_folder, workspace_root
from roadledger.streaming import monitors, release, upsert


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit deliveries as they arrive; each delivery is reported once."""
    ws = Workspace(workspace_root(spark, "stream_delivery_audit"))
    source = monitors.table_stream(spark, table_path(data_dir, "source_files"))
    out = f"{ws.root}/delivery_audit"
    _run(monitors.delivery_audit_stream(source, out, f"{ws.root}/checkpoints/delivery_audit"))
    return spark.read.parquet(out)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running deaths per day of death as raw records arrive."""
    ws = Workspace(workspace_root(spark, "stream_daily_counts"))
    raw = monitors.table_stream(spark, table_path(data_dir, "death_records"))
    out = f"{ws.root}/daily_counts"
    _run(monitors.daily_counts_stream(raw, out, f"{ws.root}/checkpoints/daily_counts"))
    return read_snapshot(spark, out, monitors.DAILY_COUNTS)


def stream_age_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-rule check per delivery as raw records arrive."""
    ws = Workspace(workspace_root(spark, "stream_age_monitor"))
    raw = monitors.table_stream(spark, table_path(data_dir, "death_records"))
    out = f"{ws.root}/age_monitor"
    _run(monitors.age_monitor_stream(raw, out, f"{ws.root}/checkpoints/age_monitor"))
    return read_snapshot(spark, out, monitors.AGE_CHECKS)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each arriving delivery into the fact store; returns the table when caught up."""
    ws = Workspace(workspace_root(spark, "stream_upsert"))
    store = open_store(spark, ws, data_dir)
    raw = monitors.table_stream(spark, table_path(data_dir, "death_records"))
    _run(upsert.upsert_stream(spark, raw, store, ws, f"{ws.root}/checkpoints/upsert"))
    return store.read()


def stream_release_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release deliveries whose lines are all there; returns the state of every delivery."""
    ws = Workspace(workspace_root(spark, "stream_release_deliveries"))
    make_folder(spark, ws.held)
    raw = monitors.table_stream(spark, table_path(data_dir, "death_records"))
    _run(release.hold_lines(raw, ws.held, f"{ws.root}/checkpoints/held_lines"))
    receipts = monitors.table_stream(spark, table_path(data_dir, "delivery_receipts"))
    states = f"{ws.root}/delivery_states"
    _run(release.release_deliveries(spark, receipts, ws.held, ws.released, states, f"{ws.root}/checkpoints/released"))
    return read_snapshot(spark, states, release.STATUS_SCHEMA)
