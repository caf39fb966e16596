"""Each person's last-landed record, over the fact table so far and any number of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadledger.operators.cleaning import type_records
from roadledger.schema import FACT_COLUMNS, MERGE_KEY, PAYLOAD_COLUMNS


def latest_records(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """The fact table after every delivered correction, plus the records that settle nothing.

    A key takes the values of its record that landed last.  If different records landed at that same
    moment, the key is disputed: it keeps its old rows, and those records come back with ``disputed``
    true.  Rows without an id all stay.  Equal rows appear once, so a second run changes nothing.

    Both inputs are read once and equal rows are folded before the shuffle, so that only the
    different records of a person meet in a task.
    """
    records = type_records(raw, keep=("year_be", "landed_at")).where("passes_filters")
    rows = fact.select(*FACT_COLUMNS, F.lit(None).cast("timestamp").alias("landed_at"), F.lit(False).alias("new")).unionByName(
        records.select(*FACT_COLUMNS, F.col("landed_at").cast("timestamp"), F.lit(True).alias("new")))
    keyed = F.col("dead_id").isNotNull()
    folded = rows.groupBy(*FACT_COLUMNS, (keyed & F.col("new")).alias("new")).agg(F.max("landed_at").alias("landed_at"))
    apart = F.when(~keyed, F.xxhash64(*PAYLOAD_COLUMNS))
    key = W.partitionBy(*MERGE_KEY, "apart")
    latest = F.col("new") & (F.col("landed_at") == F.max(F.when(F.col("new"), F.col("landed_at"))).over(key))
    judged = (
        folded.withColumn("apart", apart).withColumn("latest", F.coalesce(latest, F.lit(False)))
        .withColumn("latest_rows", F.count_if(F.col("latest")).over(key)))
    disputed = F.col("latest") & (F.col("latest_rows") > 1)
    return judged.withColumn("disputed", disputed).where(
        F.col("latest") | (~F.col("new") & (F.col("latest_rows") != 1))).select(*FACT_COLUMNS, "disputed")
