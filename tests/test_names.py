"""Unified names, mended positions and exact medians, against plain Python."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from roadledger.jobs import cleaning, loading
from roadledger.operators import names
from roadledger.schema import FACT_COLUMNS, FACT_SCHEMA
from tests.helpers import diff, spark_rows

TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def name_of(text):
    return unicodedata.normalize("NFKC", text).strip(names.WHITE_SPACE).translate(TO_LOWER)


def usual_spellings(values):
    counts = defaultdict(Counter)
    for v in values:
        if v is not None:
            counts[name_of(v)][v.strip(names.WHITE_SPACE)] += 1
    usual = {n: min(c, key=lambda s: (-c[s], s)) for n, c in counts.items()}
    return lambda v: None if v is None else usual[name_of(v)] or None


def flat(rows):
    return [(*tuple(r)[:-1], *r.location) for r in rows]


def unified(rows):
    """Distinct flattened fact rows with the usual spellings; names stand at these places."""
    for i in (3, 9, 10, 11, 12, 13):
        spell = usual_spellings(r[i] for r in rows)
        rows = [(*r[:i], spell(r[i]), *r[i + 1:]) for r in rows]
    return set(rows)


def located(rows):
    """Flattened fact rows to the rows of `locate_deaths`."""
    spell = [usual_spellings(r[i] for r in rows) for i in (11, 12, 13)]
    known, seen = defaultdict(list), []
    for r in rows:
        lat, lon = r[14], r[15]
        how = None
        if lat is not None and lon is not None:
            how = "given" if 5 <= lat <= 21 and 97 <= lon <= 106 else "swapped" if 5 <= lon <= 21 and 97 <= lat <= 106 else None
        at = (lat, lon) if how == "given" else (lon, lat) if how else None
        place = [s(v) for s, v in zip(spell, r[11:14])]
        place = [p if p and any(ch.isalpha() for ch in p) else None for p in place]
        areas = [(a, tuple(place[i:])) for i, a in enumerate(names.AREAS) if None not in place[i:]]
        seen.append((r, how, at, areas))
        for _, area in areas if at else ():
            known[area].append(at)
    middle = {area: tuple(map(median, zip(*found))) for area, found in known.items()}
    out = Counter()
    for r, how, at, areas in seen:
        if not at:
            how, at = next(((a, middle[area]) for a, area in areas if area in middle), (None, (None, None)))
        out[(r[0], r[1], r[6], *r[11:14], *(x if x is None else round(x, 9) for x in at), how)] += 1
    return out


def fact_rows(spark, *rows):
    empty = dict.fromkeys(FACT_COLUMNS) | {"dead_year": 2012, "location": (None,) * 5}
    return spark.createDataFrame([tuple((empty | r)[c] for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def test_usual_spelling(spark):
    causes = ["Speed", "speed", " speed", "　SPEED\u0085", "b", "B", "ｂ", "  ", None, "น้ํา", "น้ำ", "น้ำ ", "x" * 50_000]
    fact = fact_rows(spark, *({"cause": c, "age": i} for i, c in enumerate(causes)))
    found = {r.age: r.cause for r in names.unify_names(fact).collect()}
    assert found == dict(enumerate(["speed"] * 4 + ["B"] * 3 + [None, None] + ["น้ำ"] * 3 + ["x" * 50_000]))
    merged = names.unify_names(fact_rows(spark, {"sex": "M"}, {"sex": "m "}, {"sex": "M", "cause": "M"}))
    assert {(r.sex, r.cause) for r in merged.collect()} == {("M", None), ("M", "M")} and merged.count() == 2
    assert names.unify_names(fact_rows(spark)).count() == 0


def test_rows_of_a_frequent_name_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(4000).selectExpr("id", "if(id % 4 = 0, null, if(id % 40 = 1, 'm ', 'M')) AS sex")
        found = names.respell(rows, ("sex",)).groupBy(F.spark_partition_id()).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("sex") == "M").alias("named")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.n for r in found) == 4000 and sum(r.named for r in found) == 3000
    assert max(r.n for r in found) < 1000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_of_the_fact_table(spark, data_root, folder):
    cleaned = cleaning.transform_year(spark, f"{data_root}/{folder}").select(*FACT_COLUMNS)
    published = loading.unify_names(spark, f"{data_root}/{folder}")
    got = Counter(flat(published.select(*FACT_COLUMNS).collect()))
    expected = Counter(unified(flat(cleaned.collect())))
    assert got == expected, diff(got, expected)
    again = names.unify_names(published)
    assert again.exceptAll(published.select(*FACT_COLUMNS)).count() == 0 and again.count() == published.count()


def test_medians(spark):
    groups = {"one": [3.5], "even": [1.0, 9.25], "same": [2.0] * 7, "close": [1.001, 1.002, 1.003, 1.004],
              "apart": [-5.0, 1.0, 1.0, 80.0, 81.0], "cells": [i / 64 for i in range(1, 1000)]}
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, value double")
    found = {r.g: r["median"] for r in names.medians(values, ["g"]).collect()}
    assert found == {g: pytest.approx(median(vs)) for g, vs in groups.items()}


def test_positions_of_odd_rows(spark):
    def at(*location):
        return {"location": location}

    fact = fact_rows(
        spark, at("s", "d", "P", 13.0, 100.0), at("s", "d", "p ", 100.5, 14.0), at("t", "d", "P", 20.0, 97.0),
        at("S", "D", "P", None, None), at("S", "D", "P", None, None), at("u", "d", "p", 0.0, 0.0), at("s", None, "p", 13.0, None),
        at("s", "d", "-", None, None), at("s", "d", None, float("nan"), 100.0), at(None, None, "q", 5.0, 106.0), at(None, None, None, 21.0, 97.0))
    got = spark_rows(names.locate_deaths(fact))
    expected = located(flat(fact.collect()))
    assert got == expected, diff(got, expected)
    assert Counter(r[-1] for r in got.elements()) == {"given": 4, "swapped": 1, "sub_district": 2, "district": 1, "province": 1, None: 2}
    assert names.locate_deaths(fact_rows(spark)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_positions_of_delivered_records(spark, data_root, folder):
    cleaned = cleaning.transform_year(spark, f"{data_root}/{folder}").select(*FACT_COLUMNS)
    got = spark_rows(cleaning.locate_deaths(spark, f"{data_root}/{folder}"))
    expected = located(flat(cleaned.collect()))
    assert got == expected, diff(got, expected)
