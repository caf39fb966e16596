"""Keep the fact store current as raw records arrive: one upsert per delivery.

The result is that of merging whole deliveries one after another, in order of
their earliest ``landed_at`` (ties by ``file_id``), each cleaned and deduplicated
as its own batch.  It does not depend on how the rows arrive: a delivery may be
split over micro-batches, or come after one that landed later.

For that, the cleaned rows of all deliveries are kept in the workspace.  A
micro-batch adds its rows, then publishes the years it touches in one of two ways:

* Usually its deliveries are new and landed after all others of the year.  The year
  is then extended: only the new rows are read and merged into its current version.
* Otherwise the year is rebuilt from the version before the stream, with all
  deliveries so far.  That is so for late or split deliveries, and for a replayed
  micro-batch, which changes nothing then, rows without an id included.

Either way all deliveries are folded into one merge, so a year is written once, and
every row is shuffled once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.cleaning import type_records
from roadledger.operators.merge import failed_batches, merge_in_turn
from roadledger.operators.periods import FAILED, SUCCESS
from roadledger.plans.loads import Workspace
from roadledger.schema import BE_OFFSET, COMPRESSION, FACT_COLUMNS, FACT_SCHEMA
from roadledger.sources import zones
from roadledger.sources.fact_store import FactStore
from roadledger.sources.load_log import append_log
from roadledger.sources.workspace import new_run_id, path_exists

#: Marks the store's versions that the stream published.
STREAM_TAG = "stream_upsert"

#: `attempt` numbers the tries to apply a micro-batch, and `run_id` is the id that each published under.
ARRIVAL_SCHEMA = "file_id long, landed_at timestamp, dead_year long, attempt long, run_id long"
ROW_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("file_id", T.LongType())])


def arrivals(spark: SparkSession, ws: Workspace) -> DataFrame:
    """What arrived so far, one row per delivery and attempt."""
    if not path_exists(spark, f"{ws.streamed}/arrivals"):
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    found = spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{ws.streamed}/arrivals")
    return found.withColumn("attempt", F.coalesce("attempt", F.lit(0)))


def keep_rows(ws: Workspace, raw: DataFrame, attempt: int, run_id: int) -> list[int]:
    """Add a micro-batch to the workspace's streamed deliveries; returns the years it touches.

    Each task writes its rows by year as it reads them; equal rows are only told apart by the merge.
    """
    dead_year = (F.col("year_be") - BE_OFFSET).cast("long").alias("dead_year")
    arrived = raw.groupBy(F.col("file_id").cast("long").alias("file_id"), dead_year).agg(
        F.min(F.col("landed_at").cast("timestamp")).alias("landed_at"))
    arrived = arrived.withColumns({"attempt": F.lit(attempt).cast("long"), "run_id": F.lit(run_id).cast("long")})
    arrived.write.mode("append").parquet(f"{ws.streamed}/arrivals")
    rows = type_records(raw, keep=("year_be", "file_id")).where("passes_filters")
    (
        rows.select(*FACT_COLUMNS, F.col("file_id").cast("long")).withColumn("year_part", F.col("dead_year"))
        .write.mode("append").option("compression", COMPRESSION).partitionBy("year_part").parquet(f"{ws.streamed}/rows")
    )
    return sorted(int(r["dead_year"]) for r in raw.select(dead_year).distinct().collect())


def years_to_extend(store: FactStore, arrived: DataFrame, attempt: int) -> list[int]:
    """Years whose deliveries of this attempt are new and follow all earlier ones, which are published.

    Every attempt covers the ones before it, so it is enough that the last one was published.
    """
    earlier, now = F.col("first") < attempt, F.col("last") == attempt
    place = F.struct("landed_at", "file_id")
    years = (
        arrived.groupBy("dead_year", "file_id")
        .agg(F.min("landed_at").alias("landed_at"), F.min("attempt").alias("first"), F.max("attempt").alias("last"),
             F.max_by("run_id", "attempt").alias("run_id"))
        .groupBy("dead_year").agg(
            F.max(F.when(earlier, place)).alias("latest"), F.min(F.when(now, place)).alias("next"),
            F.max_by(F.when(~now, F.col("run_id")), F.when(~now, F.col("last"))).alias("run_id"))
        .where("next > latest")
    )
    published = store.pointers().where(F.col("batch_tag") == STREAM_TAG).select("dead_year", "run_id").distinct()
    return sorted(int(r["dead_year"]) for r in years.join(published, ["dead_year", "run_id"]).collect())


def streamed_batches(
    spark: SparkSession, ws: Workspace, rebuilt: list[int], extended: list[int], attempt: int
) -> tuple[DataFrame, DataFrame]:
    """Deliveries to merge, with their ``turn`` in the year, and their rows, some of which may be repeated.

    Those are all deliveries of the years ``rebuilt``, and those of this attempt in the years ``extended``.
    """
    turn = F.row_number().over(W.partitionBy("dead_year").orderBy("landed_at", "file_id"))
    of_years = F.col("dead_year").isin(rebuilt) | (F.col("dead_year").isin(extended) & (F.col("attempt") == attempt))
    deliveries = (
        arrivals(spark, ws).where(of_years)
        .groupBy("dead_year", "file_id").agg(F.min("landed_at").alias("landed_at"))
        .select("dead_year", "file_id", turn.alias("turn"))
    )
    schema = T.StructType([*ROW_SCHEMA.fields, T.StructField("year_part", T.LongType())])
    kept = spark.read.schema(schema).parquet(f"{ws.streamed}/rows")
    rows = kept.where(F.col("year_part").isin(rebuilt))
    if extended:
        # The ids are literals, so that Parquet skips the files of earlier deliveries.
        new = [r["file_id"] for r in deliveries.where(F.col("dead_year").isin(extended)).select("file_id").distinct().collect()]
        rows = rows.unionByName(kept.where(F.col("year_part").isin(extended) & F.col("file_id").isin(new)))
    # There are few deliveries, so they go to the rows.
    return deliveries, rows.join(F.broadcast(deliveries), ["dead_year", "file_id"]).select(*FACT_COLUMNS, "turn")


def apply_micro_batch(spark: SparkSession, store: FactStore, ws: Workspace, raw: DataFrame) -> None:
    """Take in a micro-batch of raw records and publish the years it touches, all at once."""
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id()
    attempt = (arrivals(spark, ws).agg(F.max("attempt")).first()[0] or 0) + 1
    years = keep_rows(ws, raw, attempt, run_id)
    if not years:
        return
    before = store.read_before(STREAM_TAG, years)
    extended = years_to_extend(store, arrivals(spark, ws), attempt)
    rebuilt = [y for y in years if y not in extended]
    deliveries, batches = streamed_batches(spark, ws, rebuilt, extended, attempt)
    target = before.where(F.col("dead_year").isin(rebuilt)).unionByName(store.read(extended))
    zones.write_report(failed_batches(target, batches), ws.report("failed_deliveries", run_id))
    failed = spark.read.schema("dead_year long, turn int").parquet(ws.report("failed_deliveries", run_id))
    applied = batches.join(F.broadcast(failed), ["dead_year", "turn"], "left_anti")
    store.publish(merge_in_turn(target, applied), years, run_id=run_id, batch_tag=STREAM_TAG, ranged=True)
    status = F.when(F.col("failed"), FAILED).otherwise(SUCCESS)
    outcomes = deliveries.join(failed.withColumn("failed", F.lit(True)), ["dead_year", "turn"], "left").select(
        "file_id", (F.col("dead_year") + BE_OFFSET).alias("year_be"), status.alias("status"))
    append_log(spark, ws.load_log, run_id, outcomes, started)


def upsert_stream(spark: SparkSession, raw_stream: DataFrame, store: FactStore, ws: Workspace, checkpoint: str) -> StreamingQuery:
    """Start the upsert over a raw-record stream, until the available input is processed.

    Progress lives in ``checkpoint``.  While the workspace is in use by the stream, no other
    load may publish the same years; the next micro-batch would stop with an error.
    """
    return (
        raw_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: apply_micro_batch(spark, store, ws, batch))
        .trigger(availableNow=True)
        .start()
    )
