"""Report jobs over the fact table.

With the setting ``roadledger.workspace``, reports read what the loads
published there; otherwise, or before the first load, the input table
``fact_accidents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import approximate, patterns, quality, reports, zones_of_risk
from roadledger.plans.loads import published_fact


def report_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per calendar year of death."""
    return reports.report_annual(spark, published_fact(spark, data_dir))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per calendar month, all years pooled."""
    return reports.report_monthly(spark, published_fact(spark, data_dir))


def report_holiday_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per day of month in January, April and December, all years pooled."""
    return reports.report_holiday_daily(spark, published_fact(spark, data_dir))


def report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per hour of day and day period."""
    return reports.report_hourly(spark, published_fact(spark, data_dir))


def report_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per day of week with the weekend flag."""
    return reports.report_weekend(spark, published_fact(spark, data_dir))


def report_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per year and month."""
    return reports.report_year_month(spark, published_fact(spark, data_dir))


def report_yoy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per year and month beside the same month of the previous year."""
    return reports.report_yoy_monthly(spark, published_fact(spark, data_dir))


def report_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per day of week and hour of day."""
    return reports.report_weekday_hour(spark, published_fact(spark, data_dir))


def report_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per province and year."""
    return reports.report_province_year(published_fact(spark, data_dir))


def report_district_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per province, district and year."""
    return reports.report_district_year(published_fact(spark, data_dir))


def report_cause_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per recorded cause and year."""
    return reports.report_cause_year(published_fact(spark, data_dir))


def report_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per vehicle type and year."""
    return reports.report_vehicle_year(published_fact(spark, data_dir))


def report_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per sex and ten-year age band."""
    return reports.report_age_sex(published_fact(spark, data_dir))


def report_age_band_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per ten-year age band and year."""
    return reports.report_age_band_year(published_fact(spark, data_dir))


def report_risk_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helmet and seat-belt flag counts per vehicle type."""
    return reports.report_risk_by_vehicle(published_fact(spark, data_dir))


def location_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 0.1-degree map cell."""
    return reports.location_grid_counts(published_fact(spark, data_dir))


def crash_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring map cells with many deaths, joined into zones."""
    return zones_of_risk.crash_zones(published_fact(spark, data_dir))


def accident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circumstances that at least one percent of all deaths share, and how much more often than by chance."""
    return patterns.accident_patterns(spark, published_fact(spark, data_dir))


def recording_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between death and record date per year."""
    return reports.recording_lag(published_fact(spark, data_dir))


def top_provinces_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten provinces with most deaths per year, ranked."""
    return reports.top_provinces_year(published_fact(spark, data_dir))


def daily_deaths_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per day over the data's span, zero-filled."""
    return reports.daily_deaths_filled(spark, published_fact(spark, data_dir))


def rolling_week_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing death totals per day."""
    return reports.rolling_week_deaths(spark, published_fact(spark, data_dir))


def fact_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with flattened location and calendar and clock attributes."""
    return reports.fact_enriched(spark, published_fact(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per year and column, nested location fields included."""
    return quality.column_null_profile(published_fact(spark, data_dir))


def fact_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys held by several fact rows, and rows without an id, per year."""
    return quality.fact_duplicate_keys(published_fact(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of age per year."""
    return approximate.age_quantiles(published_fact(spark, data_dir))


def approx_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces holding at least five percent of a year's deaths."""
    return approximate.top_provinces(published_fact(spark, data_dir))
