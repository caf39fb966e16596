"""End-to-end loads replayed in plain Python, plus restart and failure behaviour."""

from __future__ import annotations

from collections import Counter


import pytest
from pyspark.sql import functions as F

from roadledger.operators.cleaning import clean_records, type_records
from roadledger.operators.periods import pending_periods
from roadledger.plans import loads
from roadledger.plans.loads import Workspace
from roadledger.schema import FACT_COLUMNS, RAW_COLUMNS
from roadledger.sources import zones
from roadledger.sources.load_log import read_logs
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.workspace import new_run_dir
from tests import brute
from tests.helpers import diff, spark_rows


def _ws(spark, name):
    return Workspace(new_run_dir(spark, name))


def test_yearly_load_matches_brute_force_and_logs(spark, data_root):
    d = f"{data_root}/odd"
    ws = _ws(spark, "test_yearly_load")
    out = spark_rows(loads.yearly_load(spark, d, ws, 2555))
    target = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    raw = read_table(spark, d, "death_records").where(F.col("year_be") == 2555)
    source = list(spark_rows(clean_records(raw)).elements())
    expected = brute.merge(target, source)
    assert out == expected, diff(out, expected)
    log = read_logs(spark, ws.load_log).collect()
    assert log and {r["year_be"] for r in log} == {2555}
    # Running again merges the same batch into the result: NULL-id rows go in once more,
    # unless keys inserted twice the first time now make the year fail.
    again = spark_rows(loads.yearly_load(spark, d, ws, 2555))
    assert again == brute.merge(list(expected.elements()), source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_periods_matches_brute_force_and_resumes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ws = _ws(spark, "test_load_periods")
    out = spark_rows(loads.load_periods(spark, d, ws))
    pending = pending_periods(read_table(spark, d, "file_manifest"), read_table(spark, d, "load_log"))
    ids = {r["file_id"] for r in pending.collect()}
    records = []
    for r in read_table(spark, d, "source_files").where(F.col("file_id").isin(list(ids))).collect():
        records += brute.delivery_records(r["file_id"], r["year_be"], bytes(r["body"])) or []
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", year_be int, file_id long"
    source = list(spark_rows(clean_records(spark.createDataFrame(records, schema))).elements())
    target = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    expected = brute.merge(target, source)
    assert out == expected, diff(out, expected)
    log = read_logs(spark, ws.load_log).collect()
    assert {r["file_id"] for r in log} == ids
    # A second run only retries deliveries that failed; the table does not change.
    assert spark_rows(loads.load_periods(spark, d, ws)) == expected
    successes = [r for r in read_logs(spark, ws.load_log).collect() if r["status"] == "success"]
    assert len(successes) == sum(1 for r in log if r["status"] == "success")


def test_load_periods_recovers_after_stop_between_publish_and_log(spark, data_root):
    d = f"{data_root}/sf0.01"
    ws = _ws(spark, "test_load_resume")
    first = spark_rows(loads.load_periods(spark, d, ws))
    # Simulate a stop before the log was written: a fresh workspace log, same store.
    ws2 = Workspace(ws.root + "_restart")
    store_pointers = spark.read.parquet(f"{ws.store}/pointers")
    store_pointers.write.parquet(f"{ws2.store}/pointers")
    again = spark_rows(loads.load_periods(spark, d, ws2))
    assert again == first


def test_stage_batch_replaces_and_rejects(spark, data_root):
    d = f"{data_root}/odd"
    ws = _ws(spark, "test_stage")
    batch = clean_records(read_table(spark, d, "death_records").where(F.col("year_be") == 2555))
    first = loads.stage_batch(spark, batch, ws, 1)
    n = first.count()
    assert loads.stage_batch(spark, batch, ws, 1).count() == n
    with pytest.raises(ValueError):
        loads.stage_batch(spark, batch.drop("sex"), ws, 1)
    with pytest.raises(ValueError):
        loads.stage_batch(spark, batch.withColumn("location", F.lit(None).cast(batch.schema["location"].dataType)), ws, 1)
    assert zones.read_staging(spark, ws.staging(1)).count() == n
    assert loads.stage_batch(spark, batch.withColumn("sex", F.lit(None)), ws, 2).schema["sex"].dataType.simpleString() == "string"


def test_merge_all_and_rebuild(spark, data_root):
    d = f"{data_root}/odd"
    target = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    source_df = clean_records(read_table(spark, d, "death_records"))
    source = list(spark_rows(source_df).elements())
    assert spark_rows(loads.merge_all(spark, d, _ws(spark, "test_merge_all"))) == brute.merge(target, source)
    ws = _ws(spark, "test_rebuild")
    rebuilt = loads.rebuild_fact(spark, d, ws)
    assert spark_rows(rebuilt) == spark_rows(source_df)
    assert spark_rows(loads.rebuild_fact(spark, d, ws)) == spark_rows(source_df)


def test_reload_republished_years(spark, data_root):
    d = f"{data_root}/odd"
    years = [r["year_be"] for r in read_table(spark, d, "file_manifest").where("version >= 2").select("year_be").distinct().collect()]
    target = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    raw = read_table(spark, d, "death_records").where(F.col("year_be").isin(years))
    source = list(spark_rows(clean_records(raw)).elements())
    out = spark_rows(loads.reload_republished_years(spark, d, _ws(spark, "test_reload")))
    assert out == brute.merge(target, source)


def test_store_reads_only_current_pointers(spark, data_root):
    from roadledger.sources.fact_store import FactStore

    d = f"{data_root}/odd"
    ws = _ws(spark, "test_store")
    store = FactStore(spark, ws.store)
    fact = read_table(spark, d, "fact_accidents")
    store.adopt(table_path(d, "fact_accidents"), [2012, 2013])
    assert spark_rows(store.read()) == spark_rows(fact.where(F.col("dead_year").isin(2012, 2013)))
    store.publish(fact.where("dead_year = 2012 AND age > 50"), [2012])
    expected = spark_rows(fact.where("dead_year = 2013 OR (dead_year = 2012 AND age > 50)"))
    assert spark_rows(store.read()) == expected


def test_transform_reports_rows_read_and_written(spark, data_root):
    d = f"{data_root}/odd"
    ws = _ws(spark, "test_batch_counts")
    raw = read_table(spark, d, "death_records")
    curated = loads.transform_to_curated(spark, raw, ws, 7)
    report = {r["year_be"]: (r["rows_read"], r["rows_written"]) for r in spark.read.parquet(ws.report("batch_counts", 7)).collect()}
    read = {r["year_be"]: r["count"] for r in raw.groupBy("year_be").count().collect()}
    written = {r["dead_year"] + 543: r["count"] for r in clean_records(raw).groupBy("dead_year").count().collect()}
    assert report == {y: (read.get(y, 0), written.get(y, 0)) for y in set(read) | set(written)}
    assert curated.count() == sum(written.values())


def brute_latest(fact, records):
    """The whole table when each key's last-landed record wins; ``records`` are (row, landed_at)."""
    latest = {}
    for row, at in records:
        if row[0] is not None:
            top = latest.setdefault(row[:2], (at, set()))
            if at > top[0]:
                top = latest[row[:2]] = (at, set())
            if at == top[0]:
                top[1].add(row)
    winners = {key: rows for key, (_, rows) in latest.items() if len(rows) == 1}
    disputed = {row for _, rows in latest.values() if len(rows) > 1 for row in rows}
    kept = {row for row in fact if row[:2] not in winners} | {row for row, _ in records if row[0] is None}
    return kept.union(*winners.values()), disputed


@pytest.mark.parametrize("folder, coarse", [("odd", 1), ("odd", 10**9), ("sf0.01", 1)])
def test_latest_records_win_and_a_second_run_changes_nothing(spark, data_root, tmp_path, folder, coarse):
    """With ``coarse`` landing times many corrections land at the same moment."""
    d = str(tmp_path)
    landed = F.timestamp_seconds(F.floor(F.unix_timestamp("landed_at") / coarse) * coarse)
    raw = read_table(spark, f"{data_root}/{folder}", "death_records").withColumn("landed_at", landed)
    raw.union(raw.limit(100)).write.parquet(f"{d}/death_records.parquet")
    read_table(spark, f"{data_root}/{folder}", "fact_accidents").write.parquet(f"{d}/fact_accidents.parquet")
    typed = type_records(raw, keep=("year_be", "landed_at")).where("passes_filters")
    records = [(row[:-1], row[-1]) for row in spark_rows(typed.select(*FACT_COLUMNS, "landed_at"))]
    expected, disputed = brute_latest(spark_rows(read_table(spark, d, "fact_accidents")), records)
    assert disputed or coarse == 1
    ws = _ws(spark, "test_latest")
    out = spark_rows(loads.load_latest_records(spark, d, ws))
    assert out == Counter(expected), diff(out, Counter(expected))
    assert spark_rows(loads.load_latest_records(spark, d, ws)) == out
    aside = spark.read.parquet(f"{ws.root}/reports/disputed_records").drop("run")
    assert set(spark_rows(aside)) == disputed and read_logs(spark, ws.load_log).count() == 2 * raw.select("file_id").distinct().count()
