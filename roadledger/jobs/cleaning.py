"""Jobs over the raw zone ``death_records``: cleaning, its audits and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import approximate, audits, names, quality
from roadledger.operators.cleaning import clean_records
from roadledger.plans.loads import Workspace, stage_batch as stage_into, transform_to_curated
from roadledger.sources import zones
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import new_run_dir, new_run_id

RAW_TABLE = "death_records"
DEFAULT_YEAR_BE = 2555


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def transform_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every batch year of the raw zone into the curated zone and return the curated batches."""
    ws = Workspace(new_run_dir(spark, "transform_year"))
    return transform_to_curated(spark, _raw(spark, data_dir), ws, new_run_id())


def locate_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every cleaned record: as given, with swapped coordinates mended, or by its area."""
    return names.locate_deaths(transform_year(spark, data_dir))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch year: rows read, kept, written after dedup, and missing or suspicious values."""
    return audits.cleaning_counts(_raw(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the filters drop, counted by batch year and reason; the rows go to a quarantine folder."""
    ws = Workspace(new_run_dir(spark, "rejected_rows"))
    dropped = audits.rejected_records(_raw(spark, data_dir))
    dropped.write.mode("overwrite").partitionBy("year_be").parquet(ws.quarantine)
    return audits.rejected_counts(spark.read.parquet(ws.quarantine)).select(
        F.col("year_be").cast("int"), "reason", "row_count"
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered after their death year, and whether their own year has them."""
    return audits.late_records(_raw(spark, data_dir))


def unparsed_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw values that cleaning turns into NULL, per column, with counts."""
    return quality.unparsed_value_audit(_raw(spark, data_dir))


def person_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw person ids with their hashed fact keys."""
    return audits.person_key_map(_raw(spark, data_dir))


def province_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province names spelled several ways that agree after trimming and NFKC."""
    return audits.province_name_variants(_raw(spark, data_dir))


def age_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age between 0 and 120 per cleaned yearly batch; results and offending values are stored."""
    ws = Workspace(new_run_dir(spark, "age_quality_check"))
    run_id = new_run_id()
    batch = transform_to_curated(spark, _raw(spark, data_dir), ws, run_id)
    zones.write_report(quality.unexpected_values(batch), ws.report("age_unexpected_values", run_id))
    result_path = ws.report("age_validation", run_id)
    quality.expect_between(batch).write.mode("overwrite").partitionBy("dead_year").parquet(result_path)
    stored = spark.read.parquet(result_path)
    return stored.select(
        F.col("dead_year").cast("long"),
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned rows each delivery adds, drops and keeps against the year's previous delivery."""
    return audits.delivery_changes(_raw(spark, data_dir))


def approx_distinct_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people per year in the cleaned data."""
    return approximate.distinct_people(clean_records(_raw(spark, data_dir)))


def stage_batch(spark: SparkSession, data_dir: str, year_be: int = DEFAULT_YEAR_BE) -> DataFrame:
    """Load one year's cleaned batch into a run-scoped staging folder in the declared schema."""
    ws = Workspace(new_run_dir(spark, "stage_batch"))
    raw = _raw(spark, data_dir).where(F.col("year_be") == year_be)
    return stage_into(spark, clean_records(raw), ws, new_run_id())
