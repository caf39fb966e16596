"""Small result tables that are replaced as a whole while others read them.

Each replacement is a new folder below the table's; readers take the newest one that was
written to its end.  Of the older ones the last stays for those who still read it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.workspace import folders_in, path_exists, remove_own_path

#: Folders that this process wrote; only these may be removed.
_written_here: list[str] = []


def replace_table(rows: DataFrame, path: str) -> str:
    """Make ``rows`` the content of the table at ``path``; returns the folder that holds them."""
    folder = f"{path}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(folder)
    own = [f for f in _written_here if f.startswith(f"{path}/v=")]
    for old in own[:-1]:
        remove_own_path(rows.sparkSession, old)
        _written_here.remove(old)
    _written_here.append(folder)
    return folder


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's latest content; no rows if it was never written."""
    whole = [f for f in folders_in(spark, path) if path_exists(spark, f"{f}/_SUCCESS")]
    return spark.read.schema(schema).parquet(max(whole)) if whole else spark.createDataFrame([], schema)
