"""Audits of raw-zone records against the cleaning rules."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roadledger.functions import lenient_int, person_key
from roadledger.operators.cleaning import present, reject_reason, type_records, typed_columns
from roadledger.schema import BE_OFFSET, FACT_COLUMNS, MISSING_TOKENS


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Per batch year: rows read, kept by the filters, written after dedup, and value counts.

    One aggregate by (batch year, filter outcome, whole fact row) both
    deduplicates and counts, so the raw table is scanned once.
    """
    typed = type_records(raw)
    grouped = typed.groupBy("year_be", "passes_filters", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("passes_filters")

    def written(cond):
        return F.count_if(kept & cond)

    month_day = F.col("date_rec") % 10000
    return grouped.groupBy("year_be").agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).cast("long").alias("kept_rows"),
        F.count_if(kept).alias("fact_rows"),
        written(F.col("age").isNull()).alias("age_null"),
        written(F.col("age") > 120).alias("age_over_120"),
        written(F.col("dead_date_final").isNull()).alias("dead_date_null"),
        written(F.col("date_rec").isNull()).alias("date_rec_null"),
        written(F.col("time_rec").isNull()).alias("time_rec_null"),
        written(month_day == 229).alias("date_rec_feb29"),
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Raw rows that the year or age filter drops, unchanged, with their ``reason``."""
    cols = typed_columns()
    reason = reject_reason(cols["dead_year"], cols["age"], F.col("year_be"))
    return raw.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("year_be", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def late_records(raw: DataFrame) -> DataFrame:
    """Rows delivered in a later year than their death year, and whether their own year has the person.

    Only late rows with a person id join the own-year index (NULL ids never
    match and would otherwise pile into one join partition).
    """
    typed = raw.select(
        "year_be",
        lenient_int(present("dead_year")).alias("dead_year"),
        lenient_int(present("dead_conso_id")).alias("person_id"),
    )
    late = typed.where(F.col("dead_year").isNotNull() & (F.col("dead_year") < F.col("year_be") - BE_OFFSET))
    own = (
        typed.where((F.col("dead_year") == F.col("year_be") - BE_OFFSET) & F.col("person_id").isNotNull())
        .select("person_id", "dead_year")
        .distinct()
        .withColumn("_found", F.lit(1))
    )
    found = (
        late.where(F.col("person_id").isNotNull())
        .join(own, ["person_id", "dead_year"], "inner")
        .groupBy("year_be", "dead_year")
        .agg(F.count(F.lit(1)).alias("found_in_own_year"))
    )
    counts = late.groupBy("year_be", "dead_year").agg(F.count(F.lit(1)).alias("late_rows"))
    return counts.join(found, ["year_be", "dead_year"], "left").select(
        F.col("year_be").cast("int"),
        F.col("dead_year").cast("long"),
        "late_rows",
        F.coalesce("found_in_own_year", F.lit(0)).cast("long").alias("found_in_own_year"),
    )


def person_key_map(raw: DataFrame) -> DataFrame:
    """Each raw person id that parses as a 32-bit integer, its fact key and its distinct spellings."""
    ids = raw.select(
        lenient_int(present("dead_conso_id")).alias("person_id"), F.col("dead_conso_id").alias("spelling")
    ).where(F.col("person_id").isNotNull())
    spellings = ids.groupBy("person_id", "spelling").agg(F.count(F.lit(1)).alias("_n"))
    per_person = spellings.groupBy("person_id").agg(F.count(F.lit(1)).alias("raw_spellings"))
    return per_person.select("person_id", person_key(F.col("person_id")).alias("dead_id"), "raw_spellings")


@pandas_udf(T.StringType())
def nfkc_trimmed(values: pd.Series) -> pd.Series:
    """White space stripped, then Unicode NFKC (so U+0E4D U+0E32 equals U+0E33)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v.strip()))


def province_name_variants(raw: DataFrame) -> DataFrame:
    """Province names with two or more raw spellings that agree after trimming and NFKC.

    Rows are first counted per distinct spelling (map-side), so the Python
    normalisation runs once per distinct spelling, not per row.
    """
    c = F.col("death_province")
    spellings = (
        raw.where(c.isNotNull() & ~c.isin(MISSING_TOKENS))
        .groupBy(c.alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = spellings.withColumn("name_key", nfkc_trimmed(F.col("spelling")))
    grouped = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").cast("long").alias("row_count"),
    )
    return grouped.where(F.size("spellings") >= 2)


def delivery_changes(raw: DataFrame) -> DataFrame:
    """What each delivery changes against the previous delivery of the same year.

    Deliveries of a batch year are ordered by their earliest ``landed_at``
    (ties by ``file_id``).  Each one after the first is compared with its
    predecessor on distinct cleaned rows: ``rows_added`` are in it and not
    in the predecessor, ``rows_dropped`` the reverse, ``rows_kept`` in both.

    Rows are compared by a SHA-256 digest of the whole cleaned row; the
    pairing of deliveries is a window over one row per delivery, and the
    comparison is one join on (year, pair, digest) of deduplicated rows,
    so no key can be hot.
    """
    from pyspark.sql import Window

    typed = type_records(raw, keep=("year_be", "file_id", "landed_at"))
    cleaned = typed.where("passes_filters").select(
        "year_be", "file_id", F.sha2(F.to_json(F.struct(*FACT_COLUMNS)), 256).alias("digest")
    ).distinct()
    order = Window.partitionBy("year_be").orderBy("first_landed", "file_id")
    deliveries = (
        raw.groupBy("year_be", "file_id")
        .agg(F.min("landed_at").alias("first_landed"))
        .withColumn("previous_file_id", F.lag("file_id").over(order))
        .where(F.col("previous_file_id").isNotNull())
    )
    current = cleaned.join(deliveries.select("year_be", "file_id", "previous_file_id"), ["year_be", "file_id"])
    previous = cleaned.select(
        "year_be", F.col("file_id").alias("previous_file_id"), F.col("digest").alias("previous_digest")
    ).join(deliveries.select("year_be", "file_id", "previous_file_id"), ["year_be", "previous_file_id"])
    now = current.select("year_be", "file_id", "previous_file_id", "digest", F.lit(1).alias("in_current"), F.lit(0).alias("in_previous"))
    before = previous.select(
        "year_be", "file_id", "previous_file_id", F.col("previous_digest").alias("digest"), F.lit(0).alias("in_current"), F.lit(1).alias("in_previous")
    )
    per_row = now.unionByName(before).groupBy("year_be", "file_id", "previous_file_id", "digest").agg(
        F.max("in_current").alias("c"), F.max("in_previous").alias("p")
    )
    counts = per_row.groupBy("year_be", "file_id", "previous_file_id").agg(
        F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("rows_added"),
        F.count_if((F.col("c") == 0) & (F.col("p") == 1)).alias("rows_dropped"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("rows_kept"),
    )
    return deliveries.select("year_be", "file_id", "previous_file_id").join(
        counts, ["year_be", "file_id", "previous_file_id"], "left"
    ).select(
        F.col("year_be").cast("int"),
        F.col("file_id").cast("long"),
        F.col("previous_file_id").cast("long"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_added", "rows_dropped", "rows_kept")],
    )
