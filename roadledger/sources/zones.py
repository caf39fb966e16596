"""Raw, curated, staging and quarantine zones on a shared filesystem.

* Raw zone: UTF-8 CSV with a header, one folder per Buddhist-Era year and
  one sub-folder per delivery (``year_be=Y/file_id=F``).  Writing a
  delivery replaces only that delivery's earlier copy (dynamic partition
  overwrite).  Values keep their spaces; quotes are doubled as in RFC 4180.
* Curated zone: the cleaned batch as nested Parquet, one folder per
  ``dead_year``; writing a year replaces only that year.
* Staging: a run-scoped Parquet folder in the declared fact schema,
  replaced on every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.schema import COMPRESSION, FACT_COLUMNS, FACT_SCHEMA, PLACE_ORDER, RAW_COLUMNS
from roadledger.sources.workspace import path_exists

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
CURATED_SCHEMA = T.StructType([f for f in FACT_SCHEMA.fields if f.name != "dead_year"])

RAW_ZONE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("year_be", T.IntegerType(), True), T.StructField("file_id", T.LongType(), True)]
)


def write_raw_zone(records: DataFrame, path: str) -> None:
    """Land records (raw columns, ``year_be``, ``file_id``) as CSV, replacing each delivery's copy."""
    (
        records.select(*RAW_COLUMNS, "year_be", "file_id")
        .hint("rebalance", "year_be", "file_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("year_be", "file_id")
        .csv(path)
    )


def empty_partitions(spark: SparkSession, path: str, folders: list[str], schema: T.StructType, format: str) -> None:
    """Replace the contents of partition folders under ``path`` by no rows, where they exist.

    A dynamic overwrite leaves a folder alone when the new data has no row for
    it, so its old rows would come back.
    """
    options = CSV_OPTIONS if format == "csv" else {}
    for folder in folders:
        if path_exists(spark, f"{path}/{folder}"):
            spark.createDataFrame([], schema).write.mode("overwrite").options(**options).format(format).save(f"{path}/{folder}")


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed CSV back as text columns plus ``year_be`` and ``file_id``."""
    return spark.read.schema(RAW_ZONE_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_curated(batch: DataFrame, path: str) -> None:
    """Write the batches of ``clean_years`` by ``dead_year``, replacing only the years present."""
    (
        batch.select(*FACT_COLUMNS)
        .sortWithinPartitions("dead_year", *PLACE_ORDER)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dead_year")
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read curated batches with the declared schema (``dead_year`` comes from the folder names)."""
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    return df.select(*FACT_COLUMNS)


def conform_to_fact_schema(df: DataFrame) -> DataFrame:
    """Select the twelve fact columns in declared order and types; fail if one is missing.

    A column whose values are all NULL keeps its declared type because every
    column is cast explicitly.
    """
    missing = [c for c in FACT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks fact columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def check_required_location(df: DataFrame) -> None:
    """The ``location`` struct is REQUIRED: one aggregate pass counts NULL structs."""
    nulls = df.agg(F.count_if(F.col("location").isNull()).alias("n")).first()["n"]
    if nulls:
        raise ValueError(f"{nulls} rows have a NULL location, which the fact schema requires")


def write_staging(batch: DataFrame, path: str) -> None:
    """Replace the staging folder with the batch, after the schema checks pass."""
    conformed = conform_to_fact_schema(batch)
    check_required_location(conformed)
    conformed.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_fact_schema(spark.read.schema(FACT_SCHEMA).parquet(path))


def write_report(df: DataFrame, path: str) -> None:
    """Write a run's report in parallel: the tasks that compute it also write it."""
    df.write.mode("overwrite").parquet(path)


def write_small(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows that Spark's driver already holds (counts, log rows) as one Parquet file."""
    df.coalesce(1).write.mode(mode).parquet(path)
