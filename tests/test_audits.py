"""Queries without an exact SQL twin: approximate bounds, name variants, stored side outputs."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadledger.jobs import cleaning, reports
from roadledger.operators import approximate, audits, quality
from roadledger.operators.cleaning import clean_records
from roadledger.schema import MISSING_TOKENS
from roadledger.sources.tables import read_table


def test_province_name_variants_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    values = [r[0] for r in read_table(spark, d, "death_records").select("death_province").collect()]
    counts = Counter(v for v in values if v is not None and v not in MISSING_TOKENS)
    groups = defaultdict(set)
    for v in counts:
        groups[unicodedata.normalize("NFKC", v.strip())].add(v)
    expected = {
        k: (sorted(vs), sum(counts[v] for v in vs)) for k, vs in groups.items() if len(vs) >= 2
    }
    got = {r["name_key"]: (r["spellings"], r["row_count"]) for r in cleaning.province_name_variants(spark, d).collect()}
    assert got == expected


def test_province_variants_fold_sara_am(spark):
    # Invented names: the same word with U+0E33 and with U+0E4D U+0E32, plus padding.
    raw = spark.createDataFrame([("กำแพง",), ("กําแพง",), (" กำแพง ",), ("NA",), (None,)], "death_province string")
    rows = audits.province_name_variants(raw).collect()
    assert len(rows) == 1 and rows[0]["row_count"] == 3 and len(rows[0]["spellings"]) == 3


def test_approx_distinct_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        batch = clean_records(read_table(spark, f"{data_root}/{folder}", "death_records"))
        exact = {r[0]: r[1] for r in batch.groupBy("dead_year").agg(F.countDistinct("dead_id")).collect()}
        got = {r[0]: r[1] for r in approximate.distinct_people(batch).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_age_quantiles_within_rank_bounds(spark, data_root):
    d = f"{data_root}/odd"
    ages = defaultdict(list)
    for r in read_table(spark, d, "fact_accidents").select("dead_year", "age").collect():
        if r["age"] is not None:
            ages[r["dead_year"]].append(r["age"])
    for r in reports.approx_age_quantiles(spark, d).collect():
        values = sorted(ages[r["dead_year"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_provinces_thresholds(spark, data_root):
    d = f"{data_root}/odd"
    fact = read_table(spark, d, "fact_accidents")
    counts = Counter((r[0], r[1]) for r in fact.select("dead_year", "location.province").collect())
    totals = Counter()
    for (y, _), n in counts.items():
        totals[y] += n
    got = {(r[0], r[1]): r[2] for r in reports.approx_top_provinces(spark, d).collect()}
    for (y, p), n in counts.items():
        if p is None:
            continue
        if n >= 0.05 * totals[y]:
            assert (y, p) in got
        if n < 0.04 * totals[y]:
            assert (y, p) not in got
    assert all(abs(got[k] - counts[k]) <= 0.01 * totals[k[0]] for k in got)


def test_age_check_and_unexpected_values(spark, data_root):
    d = f"{data_root}/odd"
    batch = clean_records(read_table(spark, d, "death_records"))
    check = {r["dead_year"]: r for r in cleaning.age_quality_check(spark, d).collect()}
    rows = batch.select("dead_year", "age").collect()
    for y, r in check.items():
        ages = [x["age"] for x in rows if x["dead_year"] == y]
        non_null = [a for a in ages if a is not None]
        bad = [a for a in non_null if a < 0 or a > 120]
        assert (r["element_count"], r["missing_count"], r["unexpected_count"]) == (len(ages), len(ages) - len(non_null), len(bad))
        assert r["success"] == (not bad)
    listed = quality.unexpected_values(batch).collect()
    per_year = defaultdict(list)
    for r in listed:
        per_year[r["dead_year"]].append((r["position"], r["age"], r["row_count"]))
    for y, items in per_year.items():
        items.sort()
        assert len(items) <= 20
        counts = [(-c, a) for _, a, c in items]
        assert counts == sorted(counts)


def test_rejected_rows_are_quarantined(spark, data_root):
    d = f"{data_root}/odd"
    out = {(r["year_be"], r["reason"]): r["row_count"] for r in cleaning.rejected_rows(spark, d).collect()}
    raw = read_table(spark, d, "death_records")
    kept = clean_records(raw)
    assert sum(out.values()) + kept.count() <= raw.count()
    assert set(r for _, r in out) <= {"year_mismatch", "negative_age"}


def test_delivery_changes_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_table(spark, d, "death_records")
    firsts = {}
    for r in raw.groupBy("year_be", "file_id").agg(F.min("landed_at").alias("t")).collect():
        firsts.setdefault(r["year_be"], []).append((r["t"], r["file_id"]))
    rows_of = {}
    expected = {}
    for year, items in firsts.items():
        items.sort()
        for (_, prev), (_, cur) in zip(items, items[1:]):
            for fid in (prev, cur):
                if fid not in rows_of:
                    rows_of[fid] = {tuple(x) for x in clean_records(raw.where(F.col("file_id") == fid)).collect()}
            a, b = rows_of[cur], rows_of[prev]
            expected[(year, cur)] = (prev, len(a - b), len(b - a), len(a & b))
    got = {(r[0], r[1]): tuple(r[2:]) for r in cleaning.delivery_changes(spark, d).collect()}
    assert got == expected
