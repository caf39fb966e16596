"""Names, types and constants of the road-fatality data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen headers of a delivered CSV, in their documented order.
SOURCE_HEADERS = [
    "Dead Conso Id",
    "DEAD_YEAR",
    "Age",
    "Sex",
    "Risk Helmet",
    "Risk Safety Belt",
    "Dead Date Final",
    "Date Rec",
    "Time Rec",
    "Acc Sub Dist",
    "Acc Dist",
    "จ.ที่เสียชีวิต",
    "Acc La",
    "Acclong",
    "Ncause",
    "Vehicle Merge Final",
]

# Header spellings that some deliveries use instead of a source header.
HEADER_ALIASES = {"acc_district_name": "Acc Dist"}

# Raw-zone column names, one per source header, in the same order.
RAW_COLUMNS = [
    "dead_conso_id",
    "dead_year",
    "age",
    "sex",
    "risk_helmet",
    "risk_safety_belt",
    "dead_date_final",
    "date_rec",
    "time_rec",
    "acc_sub_dist",
    "acc_dist",
    "death_province",
    "acc_la",
    "acclong",
    "ncause",
    "vehicle_merge_final",
]

HEADER_TO_RAW = dict(zip(SOURCE_HEADERS, RAW_COLUMNS))

# Text that means "no value" when it is the whole field: the default
# missing-value tokens of common CSV readers.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Buddhist-Era year = Common-Era year + 543.
BE_OFFSET = 543

LOCATION_TYPE = T.StructType(
    [
        T.StructField("sub_district", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

# The fact table: twelve columns, location a required struct of nullable fields.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("dead_id", T.StringType(), True),
        T.StructField("dead_year", T.LongType(), True),
        T.StructField("age", T.LongType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("risk_helmet", T.BooleanType(), True),
        T.StructField("risk_safetybelt", T.BooleanType(), True),
        T.StructField("dead_date_final", T.LongType(), True),
        T.StructField("date_rec", T.LongType(), True),
        T.StructField("time_rec", T.StringType(), True),
        T.StructField("cause", T.StringType(), True),
        T.StructField("vehicle_merge_final", T.StringType(), True),
        T.StructField("location", LOCATION_TYPE, False),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
MERGE_KEY = ["dead_id", "dead_year"]

# Codec of written fact rows.  Much of a row is its hexadecimal id, which this one
# halves and Parquet's default leaves as it is.
COMPRESSION = "zstd"
# The order of the written rows of a year.  Names of places make up most of a row, and next to
# their like they take little room, in files and in the shuffles that read them.
PLACE_ORDER = ["location.province", "location.district", "location.sub_district"]
LOCATION_FIELDS = [f.name for f in LOCATION_TYPE.fields]

# Columns a merge overwrites on a matched row (the key is equal already).
PAYLOAD_COLUMNS = [c for c in FACT_COLUMNS if c not in MERGE_KEY]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [
        T.StructField("year_be", T.IntegerType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("year_be", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)
