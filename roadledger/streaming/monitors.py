"""Streaming monitors over arriving raw records and deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.cleaning import type_records
from roadledger.operators.quality import AGE_RANGE
from roadledger.schema import FACT_COLUMNS
from roadledger.sources import deliveries
from roadledger.sources.snapshots import replace_table
from roadledger.sources.workspace import is_directory

#: Columns of the monitors' result tables, which are replaced as a whole after each micro-batch.
DAILY_COUNTS = "dead_date_final long, dead_count long"
AGE_CHECKS = "file_id long, element_count long, missing_count long, unexpected_count long, success boolean"
#: Rows that a task remembers, and odd factors that deal them to their places.
REMEMBERED = 500_000
WEIGHTS = np.arange(1, 21, 2, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)


def row_digest() -> F.Column:
    """SHA-256 of the whole fact row: the deduplication key kept in stream state.

    The state then holds 32 bytes per distinct row instead of the row.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in FACT_COLUMNS])), 256)


def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows that a task has lately seen with the same ``file_id`` and digest.

    The task remembers one row per place of a table of fixed size, so its memory does not grow.
    """
    kind = np.dtype([("digest", "S64"), ("file_id", "i8"), ("no_file", "i8")])
    seen = np.zeros(REMEMBERED, kind)
    for batch in batches:
        rows = np.empty(batch.num_rows, kind)
        rows["digest"] = batch["_digest"].to_pylist()
        rows["file_id"] = batch["file_id"].fill_null(0).to_numpy(zero_copy_only=False)
        rows["no_file"] = batch["file_id"].is_null().to_numpy(zero_copy_only=False)
        words = rows.view("u8").reshape(len(rows), -1)
        places = (words * WEIGHTS).sum(axis=1) % np.uint64(REMEMBERED)
        _, first = np.unique(rows.view(f"V{kind.itemsize}"), return_index=True)
        fresh = np.zeros(len(rows), bool)
        fresh[first] = seen[places[first]] != rows[first]
        seen[places[fresh]] = rows[fresh]
        yield batch.filter(pa.array(fresh))


def distinct_stream(raw_stream: DataFrame, keys: list[str], forget_after: str | None = None) -> DataFrame:
    """Age and death date of each distinct fact row of a raw-record stream, repeats judged by ``keys``.

    Tasks drop repeats before the shuffle, so a line repeated a million times does not fill the task
    that keeps its digest.  By default digests are kept for ever.  With ``forget_after``, such as
    ``30 days``, they go once the stream's ``landed_at`` has moved on by so much; a line that is
    repeated later than that counts again.
    """
    kept = ("year_be", "file_id", "landed_at") if forget_after else ("year_be", "file_id")
    typed = type_records(raw_stream, keep=kept).where("passes_filters").withColumn("_digest", row_digest())
    rows = typed.select(*kept[1:], "age", "dead_date_final", "_digest")
    rows = rows.mapInArrow(first_of_each, rows.schema)
    if forget_after:
        return rows.withWatermark("landed_at", forget_after).dropDuplicatesWithinWatermark(keys)
    return rows.dropDuplicates(keys)


def daily_counts_stream(
    raw_stream: DataFrame, result_path: str, checkpoint: str, forget_after: str | None = None
) -> StreamingQuery:
    """Running deaths per death date; repeats removed across all micro-batches."""
    rows = distinct_stream(raw_stream, ["_digest"], forget_after)
    counts = rows.where(F.col("dead_date_final").isNotNull()).groupBy("dead_date_final").agg(
        F.count(F.lit(1)).alias("dead_count")
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: replace_table(batch, result_path))
        .trigger(availableNow=True)
        .start()
    )


def age_monitor_stream(
    raw_stream: DataFrame, result_path: str, checkpoint: str, forget_after: str | None = None
) -> StreamingQuery:
    """Age rule per delivery: repeats removed within the delivery, then counts and success."""
    lo, hi = AGE_RANGE
    rows = distinct_stream(raw_stream, ["file_id", "_digest"], forget_after)
    age = F.col("age")
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(age.isNull()).alias("missing_count"),
        F.count_if(age.isNotNull() & ((age < lo) | (age > hi))).alias("unexpected_count"),
    )
    result = per_file.withColumn("success", F.col("unexpected_count") == 0)
    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: replace_table(batch, result_path))
        .trigger(availableNow=True)
        .start()
    )


def delivery_audit_stream(source_stream: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Audit rows of arriving deliveries, appended exactly once to a Parquet sink."""
    audited = deliveries.audit(deliveries.parse_bodies(source_stream))
    return (
        audited.writeStream.outputMode("append")
        .format("parquet")
        .option("path", result_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table read as a stream of newly arriving files, with the table's own schema.

    A table stored as a folder is streamed as is; a table stored as one
    file is streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
