"""Cleaning raw-zone records into the typed, nested, deduplicated fact batch.

Rules, applied to every raw column first: text that equals a missing-value
token is NULL.  Then

* integer fields (person id, death year, age, risk codes) are decimal text
  truncated toward zero, NULL when not a number or outside 32 bits;
* rows are kept when ``dead_year`` equals the batch year minus 543 and the
  age is NULL or not negative;
* ``dead_id`` is the MD5 person key; risk codes 1/2 become true/false;
* ``dead_date_final`` is day-first Common-Era text, ``date_rec`` month-first
  Buddhist-Era text, both stored as yyyyMMdd numbers;
* ``time_rec`` is the second token of its text with colons removed;
* coordinates are decimal text as doubles; five location fields nest into
  the ``location`` struct;
* rows equal in every column appear once.

The batch year of a raw row is its ``year_be`` column, so one plan cleans
any number of years at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions import (
    decimal_double,
    lenient_int,
    null_if_missing,
    person_key,
    time_token,
    tristate,
)
from roadledger.functions.dates import key_of_parts, slash_parts
from roadledger.operators.parts import part_of_year
from roadledger.schema import BE_OFFSET, FACT_COLUMNS, RAW_COLUMNS


#: Rows of a year that ``clean_years`` puts into one partition, and so into one file, at most on average.
ROWS_PER_PART = 250_000


def present(raw_column: str) -> Column:
    """A raw column with missing-value tokens turned into NULL."""
    return null_if_missing(F.col(raw_column))


def typed_columns(value=present, dates: dict[str, tuple[Column, Column, Column]] | None = None) -> dict[str, Column]:
    """Typed fact columns (plus ``person_id``).

    ``value(name)`` gives the present value of a raw column; ``dates`` may
    give the already split (day, month, year) parts of the two date columns.
    """
    if dates is None:
        dates = {
            "dead_date_final": slash_parts(value("dead_date_final"), day_part=0, month_part=1),
            "date_rec": slash_parts(value("date_rec"), day_part=1, month_part=0, year_offset=BE_OFFSET),
        }
    person_id = lenient_int(value("dead_conso_id"))
    return {
        "person_id": person_id,
        "dead_id": person_key(person_id),
        "dead_year": lenient_int(value("dead_year")),
        "age": lenient_int(value("age")),
        "sex": value("sex"),
        "risk_helmet": tristate(lenient_int(value("risk_helmet"))),
        "risk_safetybelt": tristate(lenient_int(value("risk_safety_belt"))),
        "dead_date_final": key_of_parts(*dates["dead_date_final"]),
        "date_rec": key_of_parts(*dates["date_rec"]),
        "time_rec": time_token(value("time_rec")),
        "cause": value("ncause"),
        "vehicle_merge_final": value("vehicle_merge_final"),
        "location": F.struct(
            value("acc_sub_dist").alias("sub_district"),
            value("acc_dist").alias("district"),
            value("death_province").alias("province"),
            decimal_double(value("acc_la")).alias("latitude"),
            decimal_double(value("acclong")).alias("longitude"),
        ),
    }


def type_records(raw: DataFrame, keep: tuple[str, ...] = ("year_be",)) -> DataFrame:
    """Raw rows to typed rows, one per raw row, before any filter.

    ``keep`` names raw columns carried along unchanged (the batch year at
    least).  Adds ``person_id`` and ``passes_filters``.

    Two projections: the first turns missing tokens into NULL and splits the
    two dates once; the second types everything from those.  Catalyst keeps
    them apart because the first step's values are used several times, so
    each is computed once and the generated code stays small.
    """
    carried = [F.col(k).alias(f"_keep_{k}") for k in keep]
    parts = {
        "dead_date_final": slash_parts(present("dead_date_final"), day_part=0, month_part=1),
        "date_rec": slash_parts(present("date_rec"), day_part=1, month_part=0, year_offset=BE_OFFSET),
    }
    part_cols = [
        p.alias(f"_{name}_{label}") for name, ps in parts.items() for label, p in zip(("day", "month", "year"), ps)
    ]
    first = raw.select(*carried, *[present(c).alias(f"_v_{c}") for c in RAW_COLUMNS], *part_cols)
    split_dates = {
        name: tuple(F.col(f"_{name}_{label}") for label in ("day", "month", "year")) for name in parts
    }
    cols = typed_columns(lambda c: F.col(f"_v_{c}"), split_dates)
    typed = first.select(
        *[F.col(f"_keep_{k}").alias(k) for k in keep], *[v.alias(k) for k, v in cols.items()]
    )
    return typed.withColumn("passes_filters", passes_filters())


def passes_filters(
    dead_year: Column | None = None, age: Column | None = None, year_be: Column | None = None
) -> Column:
    """Year and age filters: ``dead_year`` is the batch's CE year, age NULL or >= 0."""
    dead_year = F.col("dead_year") if dead_year is None else dead_year
    age = F.col("age") if age is None else age
    year_be = F.col("year_be") if year_be is None else year_be
    year_ok = dead_year == (year_be - BE_OFFSET)
    age_ok = age.isNull() | (age >= 0)
    return F.coalesce(year_ok & age_ok, F.lit(False))


def reject_reason(
    dead_year: Column | None = None, age: Column | None = None, year_be: Column | None = None
) -> Column:
    """Why a row fails the filters: ``year_mismatch`` first, else ``negative_age``; NULL if it passes."""
    dead_year = F.col("dead_year") if dead_year is None else dead_year
    age = F.col("age") if age is None else age
    year_be = F.col("year_be") if year_be is None else year_be
    year_ok = F.coalesce(dead_year == (year_be - BE_OFFSET), F.lit(False))
    return F.when(~year_ok, F.lit("year_mismatch")).when(age < 0, F.lit("negative_age"))


def to_fact(typed: DataFrame) -> DataFrame:
    return typed.select(*FACT_COLUMNS)


def clean_records(raw: DataFrame) -> DataFrame:
    """The fact batch of every batch year in ``raw``: typed, filtered, deduplicated.

    Deduplication is one hash aggregate over all twelve columns with a
    map-side partial step, so repeated lines collapse before the shuffle.
    """
    require_raw_columns(raw)
    typed = type_records(raw)
    return to_fact(typed.where("passes_filters")).dropDuplicates()


def rows_per_year(raw: DataFrame) -> dict[int, int]:
    """Raw rows of every batch year (``year_be``): a number per year, collected as metadata."""
    return {int(r["year_be"]): int(r["n"]) for r in raw.groupBy("year_be").agg(F.count(F.lit(1)).alias("n")).collect()}


def clean_years(raw: DataFrame, rows_in_year: dict[int, int]) -> DataFrame:
    """The rows of ``clean_records``, each partition with rows of one year only, to be written by year.

    ``rows_in_year`` is what ``rows_per_year`` says of ``raw``; it decides how many partitions a year
    gets.  So the shuffle in which equal rows meet also brings the years apart.
    """
    require_raw_columns(raw)
    if not rows_in_year:
        return clean_records(raw)
    # The person id stands for its key, which is eight times as long, until the rows have moved.
    columns = ["person_id", *[c for c in FACT_COLUMNS if c != "dead_id"]]
    part, parts = part_of_year({y - BE_OFFSET: n for y, n in rows_in_year.items()}, ROWS_PER_PART, *columns)
    rows = type_records(raw).where("passes_filters").select(*columns, part.alias("part"))
    return to_fact(rows.repartitionById(parts, "part").dropDuplicates().withColumn("dead_id", person_key(F.col("person_id"))))


def require_raw_columns(raw: DataFrame) -> None:
    missing = [c for c in RAW_COLUMNS + ["year_be"] if c not in raw.columns]
    if missing:
        raise ValueError(f"raw records lack columns: {missing}")
