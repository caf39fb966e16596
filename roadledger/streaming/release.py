"""Release deliveries for loading once all the lines that their sender reported are there.

Lines and the senders' receipts arrive in any order.  A first stream puts arriving lines aside,
by delivery.  A second one follows what was put aside and the receipts, and keeps in its state how
many lines of each delivery it has seen.  When that number equals the receipt's, the lines are copied
to the released zone as they came.  If more lines turn up later, the delivery is withdrawn.

A delivery is written to the released zone as a whole, so doing it again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadledger.schema import RAW_SCHEMA
from roadledger.sources import zones
from roadledger.sources.snapshots import read_snapshot, replace_table

STATUS_SCHEMA = "file_id long, landed_lines long, line_count long, closed_at timestamp, status string"
OPEN, COMPLETE, SHORT, OVER = "open", "complete", "short", "over"

#: Zone folders are named by delivery, so `file_id` comes last.
ZONE_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "file_id"] + [RAW_SCHEMA["file_id"]])


def hold_lines(raw_stream: DataFrame, held: str, checkpoint: str) -> StreamingQuery:
    """Put arriving lines aside under ``held``, each once.

    Lines are brought together by delivery first, so that a delivery is one file and not one per task.
    A very large delivery is still split, by person.
    """
    return (
        raw_stream.select(*ZONE_SCHEMA.names).repartitionByRange("file_id", "dead_conso_id").writeStream.format("parquet").partitionBy("file_id")
        .option("path", held).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def delivery_states(held_stream: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines seen and the receipt, per delivery, over both streams."""
    lines = held_stream.select(
        F.col("file_id").cast("long"), F.lit(1).alias("lines"), F.lit(None).cast("long").alias("line_count"),
        F.lit(None).cast("timestamp").alias("closed_at"))
    notes = receipts.select(
        F.col("file_id").cast("long"), F.lit(0).alias("lines"), F.col("line_count").cast("long"), F.col("closed_at").cast("timestamp"))
    seen, due = F.col("landed_lines"), F.col("line_count")
    status = F.when(due.isNull(), OPEN).when(seen == due, COMPLETE).when(seen < due, SHORT).otherwise(OVER)
    return lines.unionByName(notes).groupBy("file_id").agg(
        F.sum("lines").alias("landed_lines"), F.max("line_count").alias("line_count"), F.max("closed_at").alias("closed_at"),
    ).withColumn("status", status)


def release(spark: SparkSession, held: str, released: str, states: DataFrame, before: DataFrame) -> None:
    """Bring the released zone from the states ``before`` to the new ``states``."""
    known = before.where(F.col("status") == COMPLETE).select("file_id")
    now = states.where(F.col("status") == COMPLETE)
    rows = spark.read.schema(ZONE_SCHEMA).parquet(held)
    new = now.join(known, "file_id", "left_anti").select("file_id", "line_count")
    # Lines may lie there that the stream has not counted yet; the next micro-batch settles those.
    whole = rows.groupBy("file_id").count().join(new, "file_id").where("count = line_count").select("file_id")
    (
        rows.join(whole, "file_id", "left_semi").select(*ZONE_SCHEMA.names)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(released))
    withdrawn = known.join(now, "file_id", "left_anti").collect()
    schema = T.StructType(ZONE_SCHEMA.fields[:-1])
    zones.empty_partitions(spark, released, [f"file_id={r['file_id']}" for r in withdrawn], schema, "parquet")


def release_deliveries(
    spark: SparkSession, receipts: DataFrame, held: str, released: str, states: str, checkpoint: str
) -> StreamingQuery:
    """Follow the lines under ``held`` and the receipts; release what is complete, and keep the ``states`` table."""
    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        release(spark, held, released, batch, read_snapshot(spark, states, STATUS_SCHEMA))
        replace_table(batch, states)
        batch.unpersist()

    held_stream = spark.readStream.schema(ZONE_SCHEMA).parquet(held)
    return (
        delivery_states(held_stream, receipts).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(apply).trigger(availableNow=True).start())


def released_rows(spark: SparkSession, released: str) -> DataFrame:
    """The raw rows of all complete deliveries."""
    return spark.read.schema(ZONE_SCHEMA).parquet(released).select(*RAW_SCHEMA.names)
