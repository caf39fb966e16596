"""Record versions, records no longer delivered, crash zones and the star schema, on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadledger.functions import person_key
from roadledger.jobs import loading
from roadledger.operators import history, reports
from roadledger.operators.zones_of_risk import crash_zones
from roadledger.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_COLUMNS


def raw_rows(spark, *rows):
    """Raw records of (person, year of death, sex, age, delivery year, minute of landing)."""
    empty = dict.fromkeys(RAW_COLUMNS)
    full = [empty | {"dead_conso_id": p, "dead_year": y, "sex": s, "age": a, "year_be": be,
                     "landed_at": dt.datetime(2020, 1, 1, 0, minute)} for p, y, s, a, be, minute in rows]
    columns = [*RAW_COLUMNS, "year_be", "landed_at"]
    schema = ", ".join([*(f"{c} string" for c in RAW_COLUMNS), "year_be int", "landed_at timestamp"])
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], schema)


def fact_rows(spark, *rows):
    empty = dict.fromkeys(FACT_COLUMNS) | {"location": (None,) * 5}
    return spark.createDataFrame([tuple((empty | r)[c] for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


@pytest.fixture(scope="module")
def key(spark):
    people = spark.range(1, 9).select("id", person_key(F.col("id").cast("int"))).collect()
    return dict(map(tuple, people))


def test_versions_follow_the_order_of_landing(spark, key):
    raw = raw_rows(
        spark,
        ("1", "2012", "M", "30", 2555, 1), ("1", "2012", "M", "30.0", 2555, 2), ("1", "2012", "F", "30", 2555, 3),
        ("1", "2012", "F", "30", 2555, 3), ("1", "2012", "M", "30", 2555, 4),
        ("2", "2012", "M", None, 2555, 1), ("2", "2012", "F", None, 2555, 1), ("2", "2012", "F", None, 2555, 5),
        (None, "2012", "M", "1", 2555, 1), ("3", "2011", "M", "1", 2555, 1))
    rows = history.record_versions(raw).collect()
    minutes = [(r.version, r.sex, r.valid_from.minute, r.valid_to and r.valid_to.minute)
               for r in sorted((r for r in rows if not r.unordered), key=lambda r: r.version)]
    assert minutes == [(1, "M", 1, 3), (2, "F", 3, 4), (3, "M", 4, None)]
    aside = [r for r in rows if r.unordered]
    assert len(aside) == 3 and {(r.dead_id, r.version) for r in aside} == {(key[2], None)}


def test_stale_records(spark, key):
    raw = raw_rows(spark, ("1", "2012", "M", "30", 2555, 1), ("2", "2012", "M", "-4", 2555, 1), ("7", "2013", "M", "-1", 2556, 1))
    stored = [(1, 2012), (2, 2012), (2, 2012), (3, 2012), (4, 2013), (None, 2012)]
    fact = fact_rows(spark, *({"dead_id": key.get(p), "dead_year": y} for p, y in stored))
    found = {tuple(r) for r in history.stale_records(raw, fact).collect()}
    assert found == {(key[2], 2012, 2, True), (key[3], 2012, 1, False)}


def test_crash_zones(spark):
    def deaths(lat, lon, n):
        return [{"dead_year": 2012, "location": (None, None, None, lat, lon)}] * n

    chain = [(13.005 + i / 100, 100.005 - i / 100) for i in range(9)]
    rows = [r for at in chain for r in deaths(*at, 5)] + deaths(15.005, 100.005, 7) + deaths(-0.005, -0.005, 6)
    rows += [r for i in range(20) for r in deaths(50.005 + i / 100, 10.005, 1)]
    rows += deaths(None, 5.0, 9) + deaths(95.0, 5.0, 9) + deaths(float("nan"), 5.0, 9)
    found = {tuple(r) for r in crash_zones(fact_rows(spark, *rows)).collect()}
    assert found == {(1300, 10000, 1308, 9992, 10000, 9, 45), (1500, 10000, 1500, 10000, 10000, 1, 7), (-1, -1, -1, -1, -1, 1, 6)}
    assert crash_zones(fact_rows(spark)).count() == 0


def test_key_coverage(spark):
    fact = fact_rows(spark, {"dead_year": 2012, "dead_date_final": 20120229, "date_rec": 20130229, "time_rec": "805"},
                     {"dead_year": 2012, "dead_date_final": 19990101, "time_rec": "noon"})
    found = {tuple(r) for r in reports.key_coverage(spark, fact).collect()}
    assert found == {(2012, "dead_date_final", 2, 0, 1, 1), (2012, "date_rec", 2, 1, 0, 1), (2012, "time_rec", 2, 0, 1, 1)}


def test_star_schema_is_readable_by_name(spark, data_root):
    data_dir = f"{data_root}/odd"
    covered = loading.publish_star_schema(spark, data_dir).collect()
    assert all(r.row_count == r.null_rows + r.matched_rows + r.unmatched_rows for r in covered)
    stored = spark.read.parquet(f"{data_dir}/fact_accidents.parquet").select(*FACT_COLUMNS)
    named = spark.table("fact_accidents")
    assert named.count() == stored.count() and named.exceptAll(stored).count() == 0
    assert (spark.table("dim_date").count(), len(spark.table("dim_date").columns)) == (8401, 15)
    assert (spark.table("dim_time").count(), len(spark.table("dim_time").columns)) == (1440, 10)
    for name in ("fact_accidents", "dim_date", "dim_time"):
        spark.sql(f"DROP VIEW {name}")
