"""Trend reports over the fact table.

A death is one fact row, repeated rows included.  Calendar reports count
rows whose ``dead_date_final`` matches a ``date_key`` of the date
dimension; clock reports match ``time_rec`` to the time dimension.

Every report first aggregates the fact table down to one row per distinct
date (or date and time) with a map-side partial aggregate, and only then
joins the fixed-size dimension.  The wide table is read once, column-pruned,
and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.functions import key_to_date, time_key_of_record
from roadledger.operators.dimensions import build_dim_date, build_dim_time

ROLLING_DAYS = 7
TOP_PROVINCES = 10
HOLIDAY_MONTHS = (1, 4, 12)
AGE_BAND_WIDTH = 10
GRID_CELLS_PER_DEGREE = 10


def dim_date_lookup(spark: SparkSession) -> DataFrame:
    """The date dimension, marked for broadcast: 8,401 rows whatever the fact size."""
    return F.broadcast(build_dim_date(spark))


def dim_time_lookup(spark: SparkSession) -> DataFrame:
    """The time dimension, marked for broadcast: 1,440 rows whatever the fact size."""
    return F.broadcast(build_dim_time(spark))


def dated_deaths(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Deaths per matched death date, with every calendar attribute of that date."""
    per_day = fact.groupBy("dead_date_final").agg(F.count(F.lit(1)).alias("dead_count"))
    dims = dim_date_lookup(spark)
    return per_day.join(dims, per_day.dead_date_final == dims.date_key, "inner").drop("dead_date_final")


def _total(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("dead_count").cast("long").alias("dead_count"))


def report_annual(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return _total(dated_deaths(spark, fact), "year")


def report_monthly(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return _total(dated_deaths(spark, fact), "month", "month_name")


def report_year_month(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return _total(dated_deaths(spark, fact), "year", "month")


def report_holiday_daily(spark: SparkSession, fact: DataFrame, months=HOLIDAY_MONTHS) -> DataFrame:
    dated = dated_deaths(spark, fact).where(F.col("month").isin(*months))
    return _total(dated, "month", "day_of_month")


def report_weekend(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return _total(dated_deaths(spark, fact), "day_of_week", "day_name", "is_weekend")


def report_yoy_monthly(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Deaths per year and month beside the same month a year earlier."""
    ym = report_year_month(spark, fact)
    prev = ym.select((F.col("year") + 1).alias("year"), "month", F.col("dead_count").alias("prev_count"))
    joined = ym.join(prev, ["year", "month"], "left").withColumn(
        "prev_count", F.coalesce("prev_count", F.lit(0)).cast("long")
    )
    change = F.when(
        F.col("prev_count") != 0,
        100.0 * (F.col("dead_count") - F.col("prev_count")) / F.col("prev_count"),
    )
    return joined.select("year", "month", "dead_count", "prev_count", change.cast("double").alias("change_percent"))


def daily_deaths_filled(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Deaths per day over the matched span, zero on days without deaths."""
    counts = dated_deaths(spark, fact).select("date_key", "dead_count")
    span = counts.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = dim_date_lookup(spark).select("date_key").join(
        F.broadcast(span), F.col("date_key").between(F.col("lo"), F.col("hi")), "inner"
    )
    return days.select("date_key").join(counts, "date_key", "left").select(
        "date_key", F.coalesce("dead_count", F.lit(0)).cast("long").alias("dead_count")
    )


def rolling_week_deaths(spark: SparkSession, fact: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Seven-day trailing totals per day of the span.

    Each day's count is sent to itself and the next six days, then summed per
    target day: a shuffle-parallel rolling sum with no global ordering.
    """
    filled = daily_deaths_filled(spark, fact).withColumn("date_id", key_to_date(F.col("date_key")))
    spread = filled.select(
        F.explode(F.sequence(F.col("date_id"), F.date_add("date_id", days - 1))).alias("target"),
        "dead_count",
    )
    window_sum = spread.groupBy("target").agg(F.sum("dead_count").alias("week_count"))
    out = filled.join(window_sum, filled.date_id == window_sum.target, "inner")
    return out.select("date_key", "dead_count", F.col("week_count").cast("long").alias("week_count"))


def timed_deaths(spark: SparkSession, fact: DataFrame, *by: str) -> DataFrame:
    """Deaths per recorded time (and ``by`` columns) matched to the time dimension."""
    per_time = fact.groupBy("time_rec", *by).agg(F.count(F.lit(1)).alias("dead_count"))
    keyed = per_time.withColumn("_time_key", time_key_of_record(F.col("time_rec")))
    dims = dim_time_lookup(spark)
    return keyed.join(dims, keyed._time_key == dims.time_key, "inner").drop("_time_key", "time_rec")


def report_hourly(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return _total(timed_deaths(spark, fact), "hour_24", "time_of_day_period")


def report_weekday_hour(spark: SparkSession, fact: DataFrame) -> DataFrame:
    timed = timed_deaths(spark, fact, "dead_date_final")
    dates = dim_date_lookup(spark).select("date_key", "day_of_week")
    dated = timed.join(dates, timed.dead_date_final == dates.date_key, "inner")
    return _total(dated, "day_of_week", "hour_24")


def fact_enriched(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Every fact row, location flattened, with calendar and clock attributes (NULL when unmatched)."""
    dates = dim_date_lookup(spark).select(
        F.col("date_key").alias("_date_key"),
        "year",
        "month",
        "day_of_month",
        "day_of_week",
        "is_weekend",
        "week_of_year",
    )
    times = dim_time_lookup(spark).select(F.col("time_key").alias("_time_key"), "hour_24", "time_of_day_period")
    flat = fact.select(
        *[c for c in fact.columns if c != "location"],
        *[F.col(f"location.{f}").alias(f) for f in ("sub_district", "district", "province", "latitude", "longitude")],
    ).withColumn("_rec_key", time_key_of_record(F.col("time_rec")))
    out = flat.join(dates, flat.dead_date_final == dates._date_key, "left").join(
        times, F.col("_rec_key") == times._time_key, "left"
    )
    return out.drop("_date_key", "_time_key", "_rec_key")


def key_coverage(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Per year and dimension key of the fact table: rows that are NULL, matched and unmatched."""
    def key(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("fact_key"), F.col(name).isNull().alias("absent"), value.cast("long").alias("key"))

    keys = F.array(
        key("dead_date_final", F.col("dead_date_final")),
        key("date_rec", F.col("date_rec")),
        key("time_rec", time_key_of_record(F.col("time_rec"))))
    counts = fact.select("dead_year", F.inline(keys)).groupBy("dead_year", "fact_key", "absent", "key").agg(
        F.count(F.lit(1)).alias("n"))
    dates = build_dim_date(spark).select(
        F.explode(F.array(F.lit("dead_date_final"), F.lit("date_rec"))).alias("fact_key"), F.col("date_key").cast("long").alias("key"))
    times = build_dim_time(spark).select(F.lit("time_rec").alias("fact_key"), F.col("time_key").cast("long").alias("key"))
    known = F.broadcast(dates.unionByName(times).withColumn("known", F.lit(True)))
    found, absent = F.col("known").isNotNull(), F.col("absent")

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    return counts.join(known, ["fact_key", "key"], "left").groupBy("dead_year", "fact_key").agg(
        F.sum("n").cast("long").alias("row_count"),
        rows(absent).alias("null_rows"),
        rows(~absent & found).alias("matched_rows"),
        rows(~absent & ~found).alias("unmatched_rows"))


def report_province_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dead_year", F.col("location.province").alias("province")).agg(
        F.count(F.lit(1)).alias("dead_count")
    )


def report_district_year(fact: DataFrame) -> DataFrame:
    """Deaths per province, district and year, names as stored (NULL its own group)."""
    return fact.groupBy(
        "dead_year", F.col("location.province").alias("province"), F.col("location.district").alias("district")
    ).agg(F.count(F.lit(1)).alias("dead_count"))


def report_cause_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dead_year", "cause").agg(F.count(F.lit(1)).alias("dead_count"))


def report_vehicle_year(fact: DataFrame) -> DataFrame:
    """Deaths per vehicle type (as stored, NULL its own group) and year."""
    return fact.groupBy("dead_year", "vehicle_merge_final").agg(F.count(F.lit(1)).alias("dead_count"))


def report_age_sex(fact: DataFrame, width: int = AGE_BAND_WIDTH) -> DataFrame:
    band = (F.floor(F.col("age") / width) * width).cast("long")
    return fact.groupBy("sex", band.alias("age_band")).agg(F.count(F.lit(1)).alias("dead_count"))


def report_age_band_year(fact: DataFrame, width: int = AGE_BAND_WIDTH) -> DataFrame:
    """Deaths per ten-year age band and year; NULL age is its own band, ages above 120 keep theirs."""
    band = (F.floor(F.col("age") / width) * width).cast("long")
    return fact.groupBy("dead_year", band.alias("age_band")).agg(F.count(F.lit(1)).alias("dead_count"))


def report_risk_by_vehicle(fact: DataFrame) -> DataFrame:
    def flags(col: str, prefix: str):
        c = F.col(col)
        return [
            F.count_if(c).alias(f"{prefix}_true"),
            F.count_if(~c).alias(f"{prefix}_false"),
            F.count_if(c.isNull()).alias(f"{prefix}_null"),
        ]

    return fact.groupBy("vehicle_merge_final").agg(
        F.count(F.lit(1)).alias("dead_count"),
        *flags("risk_helmet", "helmet"),
        *flags("risk_safetybelt", "belt"),
    )


def location_grid_counts(fact: DataFrame, cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    cells = fact.where(lat.isNotNull() & lon.isNotNull()).select(
        F.floor(lat * cells_per_degree).cast("long").alias("lat_cell"),
        F.floor(lon * cells_per_degree).cast("long").alias("lon_cell"),
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("dead_count"))


def recording_lag(fact: DataFrame) -> DataFrame:
    """Days from death to record per year, over rows where both keys are real dates."""
    death, rec = key_to_date(F.col("dead_date_final")), key_to_date(F.col("date_rec"))
    lagged = fact.select("dead_year", F.datediff(rec, death).alias("lag")).where(F.col("lag").isNotNull())
    return lagged.groupBy("dead_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").cast("double").alias("mean_lag"),
        F.max("lag").cast("long").alias("max_lag"),
        F.min("lag").cast("long").alias("min_lag"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"),
    )


def top_provinces_year(fact: DataFrame, k: int = TOP_PROVINCES) -> DataFrame:
    """The ``k`` provinces with most deaths per year; ties by province (code point order).

    Ranking runs on per-(year, province) counts, so a window partition holds
    one row per province of a year, never raw rows.
    """
    counts = report_province_year(fact).where(F.col("province").isNotNull())
    order = Window.partitionBy("dead_year").orderBy(F.col("dead_count").desc(), F.col("province").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("dead_year", F.col("rank").cast("int"), "province", "dead_count")
