"""Shared folders for written zones and run-scoped scratch space.

Written zones live under one shared root that every executor can reach:
the ``roadledger.root`` setting if present, else the cluster's
checkpoint folder, as the application or ``spark.checkpoint.dir`` set it.
Only a local session without either gets a default, under its warehouse
folder; on a cluster, where machines would not see each other's files, that
is an error.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

ROOT_SETTING = "roadledger.root"
WORKSPACE_SETTING = "roadledger.workspace"


def ensure_checkpoints(spark: SparkSession) -> str:
    """The folder for checkpointed tables, on storage that all executors share; set here if need be."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        base = spark.conf.get(ROOT_SETTING, None) or spark.conf.get(WORKSPACE_SETTING, None)
        if not base and context.master.split("[")[0] != "local":
            raise ValueError(f"set {ROOT_SETTING} or spark.checkpoint.dir to a folder that all executors share")
        folder = f"{(base or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def shared_root(spark: SparkSession) -> str:
    checkpoints = ensure_checkpoints(spark)
    root = spark.conf.get(ROOT_SETTING, None)
    return root.rstrip("/") if root else f"{checkpoints.rstrip('/')}/roadledger"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def workspace_root(spark: SparkSession, job: str) -> str:
    """The kept workspace that the session names, else a fresh folder for this run of ``job``."""
    ensure_checkpoints(spark)
    return kept_workspace(spark) or new_run_dir(spark, job)


def kept_workspace(spark: SparkSession) -> str | None:
    """The workspace that the session names, if any."""
    return (spark.conf.get(WORKSPACE_SETTING, None) or "").rstrip("/") or None


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory()]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_run_id() -> int:
    """A 63-bit run id that is unique without coordination."""
    return uuid.uuid4().int >> 65
