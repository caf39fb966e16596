"""What the upsert hides: earlier versions of a record, and records that are no longer delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.cleaning import type_records
from roadledger.schema import FACT_COLUMNS

KEY = ["dead_id", "dead_year"]


def record_versions(raw: DataFrame) -> DataFrame:
    """Every version of each person's cleaned record, in the order in which corrections landed.

    A row that repeats the one before it continues that version.  Where different rows of a
    key landed at the same moment, their order is unknown: all distinct rows of such a key
    come with `unordered` true and no version number.
    """
    typed = type_records(raw, keep=("year_be", "landed_at")).where("passes_filters and dead_id is not null")
    rows = typed.select(*FACT_COLUMNS, "landed_at").dropDuplicates()
    in_order = Window.partitionBy(*KEY).orderBy("landed_at")
    values = F.struct(*FACT_COLUMNS)
    flagged = rows.select(
        "*",
        F.lag("landed_at").over(in_order).eqNullSafe(F.col("landed_at")).alias("tied"),
        (~F.lag(values).over(in_order).eqNullSafe(values)).alias("changed"),
    ).withColumn("unordered", F.max("tied").over(Window.partitionBy(*KEY)))
    ordered = ~F.col("unordered")
    return flagged.where("unordered or changed").select(
        *KEY,
        F.when(ordered, F.row_number().over(in_order)).cast("int").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.when(ordered, F.lead("landed_at").over(in_order)).alias("valid_to"),
        *[c for c in FACT_COLUMNS if c not in KEY],
        "unordered")


def stale_records(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact keys that no cleaned record of their year supports any more.

    Only years with a cleaned record are checked.  `in_raw_zone` tells whether the person is
    still delivered, in a row that cleaning drops or puts in another year.
    """
    typed = type_records(raw)
    delivered = typed.where("dead_id is not null").select(
        *KEY, F.lit(0).alias("n"), F.col("passes_filters").alias("supported"), F.lit(True).alias("raw"))
    stored = fact.where("dead_id is not null").select(
        *KEY, F.lit(1).alias("n"), F.lit(False).alias("supported"), F.lit(False).alias("raw"))
    keys = delivered.unionByName(stored).groupBy(*KEY).agg(
        F.sum("n").alias("row_count"), F.max("supported").alias("supported"), F.max("raw").alias("raw"))
    people = keys.withColumn("in_raw_zone", F.max("raw").over(Window.partitionBy("dead_id")))
    years = typed.where("passes_filters").select("dead_year").distinct()
    return people.where("row_count > 0 and not supported").join(years, "dead_year", "left_semi").select(
        *KEY, "row_count", "in_raw_zone")
