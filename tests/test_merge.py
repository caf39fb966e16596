"""The upsert and its reports against a plain-Python MERGE, on invented and on real rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from roadledger.operators import merge as M
from roadledger.operators.cleaning import clean_records
from roadledger.schema import FACT_SCHEMA
from roadledger.sources import zones
from roadledger.sources.fact_store import FactStore
from roadledger.sources.tables import read_table
from tests import brute
from tests.helpers import diff, spark_rows


def _fact_rows(spark, rows):
    """Invented fact rows: (dead_id, dead_year, age); other columns fixed."""
    loc = ("s", "d", "p", 1.0, 2.0)
    full = [(i, y, a, "m", None, None, None, None, None, None, None, loc) for i, y, a in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_merge_cases(spark):
    target = _fact_rows(
        spark,
        [("a", 2012, 10), ("b", 2012, 20), ("b", 2012, 21), ("a", 2011, 30), (None, 2012, 40), ("d", 2013, 60)],
    )
    source = _fact_rows(
        spark,
        [("a", 2012, None), ("b", 2012, 22), ("c", 2012, 50), ("c", 2012, 51), (None, 2012, 41), ("d", 2013, 61), ("d", 2013, 62)],
    )
    got = Counter((r["dead_id"], r["dead_year"], r["age"]) for r in M.merge(target, source).collect())
    assert got == Counter(
        [
            ("a", 2012, None),
            ("b", 2012, 22),
            ("b", 2012, 22),
            ("a", 2011, 30),
            ("c", 2012, 50),
            ("c", 2012, 51),
            (None, 2012, 40),
            (None, 2012, 41),
            ("d", 2013, 60),
        ]
    )
    summary = {r["dead_year"]: r for r in M.change_summary(target, source).collect()}
    assert summary[2013]["status"] == "failed" and summary[2013]["result_rows"] == 1
    assert summary[2011]["status"] == "untouched"
    s12 = summary[2012]
    assert (s12["status"], s12["updated_rows"], s12["inserted_rows"], s12["result_rows"]) == ("merged", 3, 3, 7)


def _flat(df):
    return df.select(*[c for c in df.columns if c != "location"], "location")


def test_merge_matches_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        target = read_table(spark, d, "fact_accidents")
        source = clean_records(read_table(spark, d, "death_records"))
        expected = brute.merge(list(spark_rows(target).elements()), list(spark_rows(source).elements()))
        got = spark_rows(M.merge(target, source))
        assert got == expected, diff(got, expected)


def test_change_reports_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    target = read_table(spark, d, "fact_accidents")
    source = clean_records(read_table(spark, d, "death_records"))
    t_rows = list(spark_rows(target).elements())
    s_rows = list(spark_rows(source).elements())
    years = {r[1] for r in t_rows} | {r[1] for r in s_rows}
    expected = {}
    for y in years:
        t = [r for r in t_rows if r[1] == y]
        s = [r for r in s_rows if r[1] == y]
        rows, status = brute.merge_year(t, s)
        skeys = {brute.key(r) for r in s if r[0] is not None}
        tkeys = {brute.key(r) for r in t if r[0] is not None}
        upd = sum(1 for r in t if r[0] is not None and brute.key(r) in skeys) if status == "merged" else 0
        ins = sum(1 for r in s if r[0] is None or brute.key(r) not in tkeys) if status == "merged" else 0
        expected[y] = (len(t), len(s), status, upd, ins, len(rows))
    got = {r[0]: tuple(r[1:]) for r in M.change_summary(target, source).collect()}
    assert got == expected

    names = ["age", "sex", "risk_helmet", "risk_safetybelt", "dead_date_final", "date_rec", "time_rec", "cause", "vehicle_merge_final", "location"]
    changes = Counter()
    for tr in t_rows:
        if tr[0] is None:
            continue
        for sr in s_rows:
            if brute.key(sr) == brute.key(tr):
                for i, n in enumerate(names):
                    if tr[2 + i] != sr[2 + i]:
                        changes[(tr[1], n)] += 1
    got_changes = {(r["dead_year"], r["column_name"]): r["changed_pairs"] for r in M.column_changes(target, source).collect()}
    assert got_changes == dict(changes)

    conflicts = Counter()
    for tr in t_rows:
        if tr[0] is not None:
            conflicts[brute.key(tr)] += 1
    s_count = Counter(brute.key(r) for r in s_rows if r[0] is not None)
    expected_conflicts = {k: (conflicts[k], s_count[k]) for k in conflicts if s_count[k] >= 2}
    got_conflicts = {(r[0], r[1]): (r[2], r[3]) for r in M.key_conflicts(target, source).collect()}
    assert got_conflicts == expected_conflicts


def test_merge_plan_has_no_full_outer_join_or_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    target = read_table(spark, d, "fact_accidents")
    source = clean_records(read_table(spark, d, "death_records"))
    plan = M.merge(target, source, failed=[2016])._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_merge_with_a_hot_key_and_many_null_ids(spark):
    """A third of the target shares one key; a third of the source has no id."""
    # Invented rows: 300 copies of one key among 600 target rows; 200 NULL-id source rows.
    target_rows = [("hot", 2012, i % 7) for i in range(300)] + [(f"k{i}", 2012, i) for i in range(300)]
    source_rows = [("hot", 2012, 99)] + [(None, 2012, i) for i in range(200)] + [(f"k{i}", 2012, -i) for i in range(0, 400, 2)]
    target = _fact_rows(spark, target_rows)
    source = _fact_rows(spark, source_rows)
    got = spark_rows(M.merge(target.repartition(8), source.repartition(8)))
    expected = brute.merge(list(spark_rows(target).elements()), list(spark_rows(source).elements()))
    assert got == expected, diff(got, expected)
    summary = M.change_summary(target, source).collect()[0]
    assert (summary["updated_rows"], summary["inserted_rows"]) == (300 + 150, 200 + 50)


def test_batches_in_turn_equal_merges_one_after_another(spark):
    """Invented batches with few ids, so that they often repeat keys and depend on each other's failure."""
    rng = random.Random(5)
    for _ in range(4):
        years = [2011, 2012, 2013]
        ids = ["a", "b", "c", "d", "e", "f", "g", "h", None]

        def rows(n):
            return [(rng.choice(ids), rng.choice(years), rng.randrange(100)) for _ in range(n)]

        target = _fact_rows(spark, rows(3))
        turns = [_fact_rows(spark, sorted(set(rows(n)), key=str)) for n in (5, 4, 6, 5)]
        expected = list(spark_rows(target).elements())
        for batch in turns:
            expected = list(brute.merge(expected, list(spark_rows(batch).elements())).elements())
        batches = turns[0].withColumn("turn", F.lit(1))
        for number, batch in enumerate(turns[1:], start=2):
            batches = batches.unionByName(batch.withColumn("turn", F.lit(number)))
        failed = M.failed_batches(target, batches)
        got = spark_rows(M.apply_merge(target, M.as_one_batch(batches, failed)))
        assert got == Counter(expected), diff(got, Counter(expected))
        in_turn = M.merge_in_turn(target, batches.join(failed, ["dead_year", "turn"], "left_anti"))
        assert spark_rows(in_turn) == got
        # The spans of all rows give the last state too, and the one before each batch.
        spans = M.row_spans(target, batches.join(failed, ["dead_year", "turn"], "left_anti")).collect()
        state = list(spark_rows(target).elements())
        for number in range(5):
            if number:
                state = list(brute.merge(state, list(spark_rows(turns[number - 1]).elements())).elements())
            held = Counter()
            for r in spans:
                if r["since"] <= number and (r["until"] is None or r["until"] > number):
                    held[r["dead_id"], r["dead_year"], r["age"]] += r["copies"]
            assert held == Counter(row[:3] for row in state)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_merges_shuffle_every_row_once(spark):
    """However many steps a merge has, they all use one shuffle, and its rows are ranged by year for the writer."""
    # Invented rows.
    target = _fact_rows(spark, [(f"k{i}", 2011 + i % 4, i) for i in range(40)])
    source = _fact_rows(spark, [(f"k{i}", 2011 + i % 4, -i) for i in range(20, 60)])
    assert _shuffles(M.merge_rows(target, source)) == 1
    batches = source.withColumn("turn", F.lit(1))
    assert _shuffles(M.merge_in_turn(target, batches)) == 1
    in_order = M.merge_rows(target, source).select(F.spark_partition_id().alias("part"), "dead_year").groupBy("part").agg(
        F.min("dead_year").alias("first"), F.max("dead_year").alias("last")).orderBy("part").collect()
    assert all(before["last"] <= after["first"] for before, after in zip(in_order, in_order[1:]))


def test_a_batch_fails_by_different_rows_only(spark):
    """Equal rows of a delivery are one row; rows that differ in where a value is missing are two."""
    # Invented rows: "a" comes twice and equal, "b" with its one place name in different fields.
    target = _fact_rows(spark, [("a", 2012, 1), ("b", 2013, 1)])
    twice = _fact_rows(spark, [("a", 2012, 2), ("a", 2012, 2), ("n", 2012, 3), (None, 2012, 4), (None, 2012, 4)])
    moved = [F.struct(F.lit(a).alias("sub_district"), F.lit(b).alias("district"), "location.province", "location.latitude", "location.longitude")
             for a, b in (("x", None), (None, "x"))]
    other = _fact_rows(spark, [("b", 2013, 2)])
    batches = twice.unionByName(other.withColumn("location", moved[0])).unionByName(other.withColumn("location", moved[1])).withColumn("turn", F.lit(1))
    failed = M.failed_batches(target, batches)
    assert [tuple(r) for r in failed.collect()] == [(2013, 1)]
    merged = M.merge_in_turn(target, batches.join(failed, ["dead_year", "turn"], "left_anti"))
    assert Counter(r[:3] for r in merged.collect()) == Counter([("a", 2012, 2), ("n", 2012, 3), (None, 2012, 4), ("b", 2013, 1)])


def test_a_merge_gets_as_many_partitions_as_its_rows_need(spark, monkeypatch):
    """A task's share of the rows stays the same however many there are, whatever the session's settings."""
    monkeypatch.setattr(M, "ROWS_PER_PART", 50, raising=False)
    # Invented rows.
    target = _fact_rows(spark, [(f"k{i}", 2011 + i % 2, i) for i in range(400)])
    source = _fact_rows(spark, [(f"k{i}", 2011 + i % 2, -i) for i in range(200, 600)] + [(None, 2011, i) for i in range(200)])
    for merged in (M.merge_rows(target, source), M.merge_in_turn(target, source.withColumn("turn", F.lit(1)))):
        parts = merged.groupBy(F.spark_partition_id().alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("dead_year").alias("years")).collect()
        assert sum(r["n"] for r in parts) == 800
        assert max(r["n"] for r in parts) < 100 and {r["years"] for r in parts} == {1}


def test_written_rows_of_a_year_lie_by_place(spark, tmp_path):
    """Like names lie together, which keeps files and the shuffles that read them small."""
    # Invented rows.
    place = F.struct(*[F.concat(F.lit(f"{part} "), F.col("age") % n).alias(name) for part, name, n in (
        ("s", "sub_district", 7), ("d", "district", 5), ("p", "province", 3))], *[F.lit(1.0).alias(c) for c in ("latitude", "longitude")])
    rows = _fact_rows(spark, [(f"k{i}", 2012, i) for i in range(200)]).withColumn("location", place).coalesce(1)
    zones.write_curated(rows, f"{tmp_path}/curated")
    store = FactStore(spark, f"{tmp_path}/fact")
    store.publish(rows, [2012])
    for folder in (f"{tmp_path}/curated/dead_year=2012", store.current_pointers()[0]["location"]):
        places = [tuple(r) for r in spark.read.parquet(folder).select("location.province", "location.district", "location.sub_district").collect()]
        assert len(places) == 200 and places == sorted(places)
