"""The dashboard, kept fact versions, released deliveries and kept workspaces, through their jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadledger.jobs import loading, reports, streams
from roadledger.operators.cleaning import clean_records
from roadledger.plans.loads import Workspace, open_store
from roadledger.schema import FACT_COLUMNS, RAW_SCHEMA
from roadledger.sources.fact_store import FactStore
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import WORKSPACE_SETTING, path_exists
from roadledger.streaming import release
from tests import brute
from tests.helpers import spark_rows


@pytest.fixture
def workspace(spark, tmp_path):
    spark.conf.set(WORKSPACE_SETTING, str(tmp_path / "workspace"))
    yield Workspace(str(tmp_path / "workspace"))
    spark.conf.unset(WORKSPACE_SETTING)
    for view in ("fact_accidents", "chart_annual", "chart_monthly", "chart_daily"):
        spark.sql(f"DROP VIEW IF EXISTS {view}")


def test_dashboard_shows_the_load_and_a_second_run_changes_nothing(spark, data_root, workspace):
    d = f"{data_root}/sf0.01"
    pending = {r.file_id for r in loading.pending_periods(spark, d).collect()}
    first = spark_rows(loading.refresh_dashboard(spark, d))
    fact = open_store(spark, workspace, d).read()
    assert spark_rows(spark.table("fact_accidents")) == spark_rows(fact)
    assert fact.count() > read_table(spark, d, "fact_accidents").count()
    expected = Counter(("annual", r.year, None, None, r.dead_count) for r in reports.report_annual(spark, d).collect())
    expected += Counter(("monthly", None, r.month, None, r.dead_count) for r in reports.report_monthly(spark, d).collect())
    expected += Counter(("daily", None, r.month, r.day_of_month, r.dead_count) for r in reports.report_holiday_daily(spark, d).collect())
    assert first == expected == sum((spark_rows(spark.table(f"chart_{c}")) for c in ("annual", "monthly", "daily")), Counter())
    # What is pending still, failed; it is tried again in vain.
    left = {r.file_id for r in loading.pending_periods(spark, d).collect()}
    assert left < pending
    assert spark_rows(loading.refresh_dashboard(spark, d)) == first
    attempts = {r.file_id: r.attempts for r in loading.load_run_history(spark, d).collect()}
    given = {r.file_id for r in read_table(spark, d, "source_files").collect()}
    assert all(attempts[f] >= 1 for f in pending & given)
    current = {r.location for r in open_store(spark, workspace, d).versions(1).collect()}
    written = spark.read.parquet(f"{workspace.store}/pointers").where(F.col("location").contains("/data/v=")).select("location").distinct()
    assert all(path_exists(spark, r.location) == (r.location in current) for r in written.collect())


def in_three_deliveries(spark, d):
    """The raw rows of two years, dealt to three made-up deliveries each; the first has few rows."""
    part = F.pmod(F.xxhash64("dead_conso_id", "age"), F.lit(3))
    raw = read_table(spark, d, "death_records").where("year_be in (2555, 2556)")
    raw = raw.withColumn("file_id", (F.col("year_be") * 10 + part).cast("long"))
    return raw.withColumn("landed_at", F.timestamp_seconds(2_000_000_000 - F.col("file_id")).cast("timestamp"))


def test_versions_of_the_last_two_deliveries_are_kept(spark, data_root, workspace, tmp_path):
    d = str(tmp_path)
    raw = in_three_deliveries(spark, f"{data_root}/odd")
    raw.write.parquet(f"{d}/death_records.parquet")
    read_table(spark, f"{data_root}/odd", "fact_accidents").where("dead_year <> 2013").write.parquet(f"{d}/fact_accidents.parquet")
    history = {}
    for year in {r.dead_year for r in read_table(spark, d, "fact_accidents").select("dead_year").distinct().collect()} | {2013}:
        rows = list(spark_rows(read_table(spark, d, "fact_accidents").where(F.col("dead_year") == year)).elements())
        history[year] = [(0, None, rows)] if rows else []
        for file_id in sorted((r.file_id for r in raw.where(F.col("year_be") == year + 543).select("file_id").distinct().collect()), reverse=True):
            batch = list(spark_rows(clean_records(raw.where(F.col("file_id") == file_id))).elements())
            merged, status = brute.merge_year(rows, batch)
            if status == "merged":
                rows = merged
                history[year].append((history[year][-1][0] + 1 if history[year] else 1, file_id, rows))
    expected = {(y, v, f, len(rows), i == 0) for y, h in history.items() for i, (v, f, rows) in enumerate(h[:-3:-1])}
    assert {tuple(r) for r in loading.keep_fact_versions(spark, d).collect()} == expected
    store = open_store(spark, workspace, d)
    current = Counter(row for h in history.values() for row in h[-1][2])
    assert spark_rows(spark.table("fact_accidents").select(*FACT_COLUMNS)) == spark_rows(store.read()) == current
    # A bad load is undone.
    store.roll_back([2012])
    assert spark_rows(store.read([2012])) == Counter(history[2012][-2][2])
    assert spark_rows(spark.table("fact_accidents").where("dead_year = 2012")) == Counter(history[2012][-2][2])
    # A version that is being read survives a clean-up, and goes with the next one.
    with store.reading([2013]) as rows:
        for _ in range(2):
            store.publish(store.read([2012, 2013]).where("age > 30"), [2012, 2013])
        store.remove_superseded(keep=1)
        assert spark_rows(rows) == Counter(history[2013][-1][2])
    place = store.versions(9).where(F.col("dead_year") == 2013).collect()
    store.remove_superseded(keep=1)
    assert [path_exists(spark, r.location) for r in place if not r.is_current] == [False] * (len(place) - 1)


def test_versions_are_written_once_however_many_deliveries_land(spark, data_root, workspace, tmp_path, monkeypatch):
    d = str(tmp_path)
    in_three_deliveries(spark, f"{data_root}/odd").write.parquet(f"{d}/death_records.parquet")
    read_table(spark, f"{data_root}/odd", "fact_accidents").limit(0).write.parquet(f"{d}/fact_accidents.parquet")
    written, shown = [], []
    write, show = FactStore._write, FactStore.create_view
    monkeypatch.setattr(FactStore, "_write", lambda self, *a: written.append(write(self, *a)) or written[-1])

    def show_and_count(self, *a, **named):
        show(self, *a, **named)
        shown.append(spark.table("fact_accidents").count())

    monkeypatch.setattr(FactStore, "create_view", show_and_count)
    kept = loading.keep_fact_versions(spark, d).collect()
    assert len(written) == 2
    # The SQL name shows the table before the run, after each turn and after the publish.
    assert len(shown) == 5 and shown == sorted(shown) and shown[1] < shown[2] < shown[3]
    assert shown[0] == 0 and shown[3] == shown[4] == sum(r.row_count for r in kept if r.is_current)


RAW = {1: 3, 2: 2, 3: 4, 4: 1, 5: 2}
RECEIPTS = {1: 3, 2: 5, 3: 3, 5: 2, 6: 0, 7: 1}


@pytest.mark.parametrize("order", [0, 1, 2])
def test_deliveries_are_released_once_whatever_the_order(spark, workspace, tmp_path, order):
    """Made-up lines and receipts arrive in three parts; after each the stream starts anew."""
    names = RAW_SCHEMA.names
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    lines = spark.createDataFrame(
        [(f, n) for f, count in RAW.items() for n in range(count)], "file_id long, n int",
    ).withColumns({
        **{c: F.lit("same") for c in names[:16]}, "year_be": F.lit(2555), "landed_at": F.lit("2020-01-01").cast("timestamp")})
    receipts = spark.createDataFrame(list(RECEIPTS.items()), "file_id long, line_count long").withColumn(
        "closed_at", F.lit("2020-01-02").cast("timestamp"))
    for part in range(3):
        turn = (part + order) % 3
        kept = lines.where((F.col("file_id") + F.col("n")) % 3 == turn).select(*names)
        kept.coalesce(1).write.mode("append").parquet(f"{tmp_path}/death_records.parquet")
        receipts.where(F.col("file_id") % 3 == turn).coalesce(1).write.mode("append").parquet(f"{tmp_path}/delivery_receipts.parquet")
        found = streams.stream_release_deliveries(spark, str(tmp_path)).collect()
    assert {(r.file_id, r.landed_lines, r.line_count, r.status) for r in found} == {
        (1, 3, 3, "complete"), (2, 2, 5, "short"), (3, 4, 3, "over"), (4, 1, None, "open"), (5, 2, 2, "complete"),
        (6, 0, 0, "complete"), (7, 0, 1, "short")} and len(found) == 7
    released = release.released_rows(spark, workspace.released)
    assert released.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    assert spark_rows(released) == spark_rows(lines.where("file_id in (1, 5)").select(*names))


def test_a_delivery_put_aside_is_one_file(spark, tmp_path):
    """Made-up lines of three deliveries, each in all files that arrive."""
    names = [n for n in RAW_SCHEMA.names if n not in ("file_id", "landed_at", "year_be")]
    lines = spark.range(600).select(
        *(F.col("id").cast("string").alias(n) for n in names), F.lit(2555).alias("year_be"), (F.col("id") % 3).alias("file_id"),
        F.lit("2020-01-01").cast("timestamp").alias("landed_at")).select(*RAW_SCHEMA.names)
    lines.repartition(12).write.parquet(f"{tmp_path}/lines")
    stream = spark.readStream.schema(RAW_SCHEMA).parquet(f"{tmp_path}/lines")
    release.hold_lines(stream, f"{tmp_path}/held", f"{tmp_path}/progress").awaitTermination()
    assert spark_rows(release.released_rows(spark, f"{tmp_path}/held")) == spark_rows(lines)
    # A task takes a range of the lines, so only deliveries at the edges are split.
    assert len(list(tmp_path.glob("held/file_id=*/*.parquet"))) <= 3 + 8 - 1


def test_streams_resume_in_a_kept_workspace(spark, data_root, workspace, tmp_path):
    d = str(tmp_path)
    raw = in_three_deliveries(spark, f"{data_root}/odd")
    read_table(spark, f"{data_root}/odd", "fact_accidents").write.parquet(f"{d}/fact_accidents.parquet")
    for part in (2, 1, 0):
        raw.where(F.col("file_id") % 10 == part).coalesce(1).write.mode("append").parquet(f"{d}/death_records.parquet")
        upserted = spark_rows(streams.stream_upsert(spark, d))
        counted = sum(r.dead_count for r in streams.stream_daily_counts(spark, d).collect())
    starts = spark.read.json(f"{workspace.root}/checkpoints/upsert/offsets/*").count()
    assert starts > 3
    assert counted == clean_records(raw).where("dead_date_final is not null").count()
    assert spark_rows(reports.fact_enriched(spark, d).select("dead_year")) == Counter((row[1],) for row in upserted.elements())
