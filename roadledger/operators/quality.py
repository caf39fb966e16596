"""Data-quality checks and profiles.

Each check is one aggregate pass over its input; none filters the data it
reports on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions import (
    be_month_first_key,
    day_first_key,
    decimal_double,
    lenient_int,
    null_if_missing,
    time_token,
    tristate,
)
from roadledger.schema import FACT_COLUMNS, LOCATION_FIELDS, MERGE_KEY, MISSING_TOKENS

AGE_RANGE = (0, 120)
UNEXPECTED_LIST_SIZE = 20


def _out_of_range(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & ((c < lo) | (c > hi))


def expect_between(df: DataFrame, column: str = "age", by: str = "dead_year", lo: int = AGE_RANGE[0], hi: int = AGE_RANGE[1]) -> DataFrame:
    """Range expectation per group: bounds inclusive, NULL counts as missing, not as failing."""
    c = F.col(column)
    counts = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).alias("missing_count"),
        F.count_if(_out_of_range(c, lo, hi)).alias("unexpected_count"),
    )
    non_null = F.col("element_count") - F.col("missing_count")
    percent = F.when(non_null > 0, 100.0 * F.col("unexpected_count") / non_null)
    return counts.select(
        by,
        "element_count",
        "missing_count",
        "unexpected_count",
        percent.cast("double").alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def unexpected_values(df: DataFrame, column: str = "age", by: str = "dead_year", lo: int = AGE_RANGE[0], hi: int = AGE_RANGE[1], top: int = UNEXPECTED_LIST_SIZE) -> DataFrame:
    """Offending values with their counts per group: most frequent first, ties by value, at most ``top``."""
    c = F.col(column)
    counts = df.where(_out_of_range(c, lo, hi)).groupBy(by, column).agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.partitionBy(by).orderBy(F.col("row_count").desc(), c.asc())
    ranked = counts.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= top)


def column_null_profile(fact: DataFrame, by: str = "dead_year") -> DataFrame:
    """Rows and NULLs per year and column, nested location fields named ``location.<field>``."""
    names = [c for c in FACT_COLUMNS if c not in ("dead_year", "location")] + [
        f"location.{f}" for f in LOCATION_FIELDS
    ]
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_if(F.col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)
    ]
    per_year = fact.groupBy(by).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, n in enumerate(names)])
    return per_year.select(by, "row_count", F.explode(pairs).alias("p")).select(
        by, "p.column_name", "row_count", "p.null_count"
    )


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Keys held by two or more rows, plus one NULL-id group per year with any row.

    First collapse identical rows (map-side partial aggregate), then count
    rows and distinct rows per key from those far smaller groups.
    """
    whole = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = whole.groupBy(*MERGE_KEY).agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    keep = F.when(F.col("dead_id").isNull(), F.col("row_count") >= 1).otherwise(F.col("row_count") >= 2)
    return per_key.where(keep)


def missing_present(c: Column) -> Column:
    """The raw value is present: not NULL and not a missing-value token."""
    return c.isNotNull() & ~c.isin(MISSING_TOKENS)


def unparsed_rules() -> dict[str, Column]:
    """Per raw column, the cleaning rule's result (NULL means the value did not parse)."""
    def v(name: str) -> Column:
        return null_if_missing(F.col(name))

    return {
        "dead_conso_id": lenient_int(v("dead_conso_id")),
        "dead_year": lenient_int(v("dead_year")),
        "age": lenient_int(v("age")),
        "risk_helmet": tristate(lenient_int(v("risk_helmet"))),
        "risk_safety_belt": tristate(lenient_int(v("risk_safety_belt"))),
        "dead_date_final": day_first_key(v("dead_date_final")),
        "date_rec": be_month_first_key(v("date_rec")),
        "time_rec": time_token(v("time_rec")),
        "acc_la": decimal_double(v("acc_la")),
        "acclong": decimal_double(v("acclong")),
    }


def unparsed_value_audit(raw: DataFrame) -> DataFrame:
    """Distinct raw values that a cleaning rule turns into NULL, per column, with counts.

    One scan: each row yields only its failing (column, value) pairs, which
    are then counted with a partial aggregate.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                (missing_present(F.col(name)) & rule.isNull()).alias("failed"),
            )
            for name, rule in unparsed_rules().items()
        ]
    )
    failing = raw.select(F.explode(F.filter(entries, lambda e: e["failed"])).alias("e"))
    return failing.groupBy("e.column_name", "e.raw_value").agg(F.count(F.lit(1)).alias("row_count"))
