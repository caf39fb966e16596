"""Approximate summaries with stated error bounds, one aggregate pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct people.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Share of a year's rows above which a province is reported.
PROVINCE_SHARE = 0.05


def distinct_people(batch: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL ``dead_id`` per year (HyperLogLog++, about 1% error)."""
    return batch.groupBy("dead_year").agg(
        F.approx_count_distinct("dead_id", rsd=DISTINCT_RSD).cast("long").alias("approx_people")
    )


def age_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of non-NULL ages per year, with the exact count."""
    ages = fact.where(F.col("age").isNotNull())
    q = F.percentile_approx("age", list(QUANTILES), QUANTILE_ACCURACY)
    per_year = ages.groupBy("dead_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_year.select(
        "dead_year",
        "n",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def top_provinces(fact: DataFrame, share: float = PROVINCE_SHARE) -> DataFrame:
    """Provinces with at least ``share`` of their year's rows, with their counts.

    Per-(year, province) counts come from one hash aggregate whose map-side
    partial step emits at most one row per province per task, so the pass
    over the fact table is single and the counts carry no error; the share
    test then runs on that small table.
    """
    province = F.col("location.province")
    counts = fact.groupBy("dead_year", province.alias("province")).agg(F.count(F.lit(1)).alias("approx_count"))
    totals = counts.groupBy("dead_year").agg(F.sum("approx_count").alias("year_rows"))
    return (
        counts.join(totals, "dead_year")
        .where(F.col("province").isNotNull() & (F.col("approx_count") >= F.col("year_rows") * share))
        .select("dead_year", "province", "approx_count")
    )
