"""Circumstances of fatal accidents that occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.reports import AGE_BAND_WIDTH, fact_enriched
from roadledger.sources.workspace import ensure_checkpoints

CIRCUMSTANCES = {
    "sex": "string", "age_band": "long", "risk_helmet": "boolean", "risk_safetybelt": "boolean", "cause": "string",
    "vehicle_merge_final": "string", "province": "string", "is_weekend": "boolean", "time_of_day_period": "string",
}
LEAST_PERCENT = 1


def accident_patterns(spark: SparkSession, fact: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every combination of two or more circumstances that `least_percent` of all deaths share.

    ``ratio`` says how many times more often they occur together than if they were independent.
    Unknown (NULL) circumstances support no pattern, and an empty table has none.

    Frequent combinations come from FP-growth.  A death has nine circumstances, so it supports at
    most 512 sets, and no more than 51,200 sets can reach one percent, however many deaths there are.
    """
    ensure_checkpoints(spark)
    band = (F.floor(F.col("age") / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("long")
    deaths = fact_enriched(spark, fact).withColumn("age_band", band)
    # An item is the place of its circumstance in the list, one digit, and then the value.
    items = F.array_compact(F.array(*(F.concat(F.lit(str(i)), F.col(c).cast("string")) for i, c in enumerate(CIRCUMSTANCES))))
    total = fact.count()
    least = max(-(-total * least_percent // 100), 1)
    # Half a death less than the whole number wanted: the share is rounded up to it again, never beyond.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1))
    frequent = growth.fit(deaths.select(items.alias("items"))).freqItemsets.checkpoint()
    shares = frequent.where(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("freq") / F.lit(total)).alias("share"))
    parts = frequent.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item"))
    values = [
        F.max(F.when(F.col("item").startswith(str(i)), F.expr("substring(item, 2)"))).cast(kind).alias(c)
        for i, (c, kind) in enumerate(CIRCUMSTANCES.items())]
    return (
        parts.join(F.broadcast(shares), "item").groupBy("items", "freq").agg(*values, F.product("share").alias("chance"))
        .select(*CIRCUMSTANCES, F.col("freq").alias("dead_count"), (F.col("freq") / (F.lit(total) * F.col("chance"))).alias("ratio")))
