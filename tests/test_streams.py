"""Streams agree with their batch equivalents, and a restart neither loses nor repeats input."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadledger.jobs import loading, streams
from roadledger.operators.cleaning import clean_records, type_records
from roadledger.plans.loads import Workspace, open_store
from roadledger.schema import FACT_COLUMNS
from roadledger.sources.snapshots import read_snapshot
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.workspace import new_run_dir
from roadledger.streaming import monitors, upsert
from tests import brute
from tests.helpers import spark_rows


def test_delivery_audit_stream_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    assert spark_rows(streams.stream_delivery_audit(spark, d)) == spark_rows(loading.delivery_audit(spark, d))


def test_daily_counts_stream_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    batch = clean_records(read_table(spark, d, "death_records"))
    expected = spark_rows(batch.where("dead_date_final IS NOT NULL").groupBy("dead_date_final").count())
    assert spark_rows(streams.stream_daily_counts(spark, d)) == expected


def test_age_monitor_stream_equals_batch(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_table(spark, d, "death_records")
    per_file = Counter()
    rows = {}
    for fid in [r["file_id"] for r in raw.select("file_id").distinct().collect()]:
        b = clean_records(raw.where(F.col("file_id") == fid)).collect()
        if b:
            ages = [r["age"] for r in b]
            bad = sum(1 for a in ages if a is not None and (a < 0 or a > 120))
            rows[fid] = (len(b), sum(a is None for a in ages), bad, bad == 0)
    got = {r["file_id"]: tuple(r)[1:] for r in streams.stream_age_monitor(spark, d).collect()}
    assert got == rows and not per_file


def test_upsert_stream_equals_sequential_deliveries(spark, data_root):
    d = f"{data_root}/odd"
    raw = read_table(spark, d, "death_records")
    order = raw.groupBy("file_id").agg(F.min("landed_at").alias("t")).orderBy("t", "file_id").collect()
    table = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    for r in order:
        batch = list(spark_rows(clean_records(raw.where(F.col("file_id") == r["file_id"]))).elements())
        table = list(brute.merge(table, batch).elements())
    expected = Counter(table)
    ws = Workspace(new_run_dir(spark, "test_stream_upsert"))
    store = open_store(spark, ws, d)
    checkpoint = f"{ws.root}/checkpoints/upsert"
    q = upsert.upsert_stream(spark, monitors.table_stream(spark, table_path(d, "death_records")), store, ws, checkpoint)
    q.awaitTermination()
    assert spark_rows(store.read()) == expected
    # Restarting from the checkpoint finds no new input and changes nothing.
    q = upsert.upsert_stream(spark, monitors.table_stream(spark, table_path(d, "death_records")), store, ws, checkpoint)
    q.awaitTermination()
    assert spark_rows(store.read()) == expected
    # Replaying the same input under a fresh checkpoint applies no delivery twice.
    q = upsert.upsert_stream(spark, monitors.table_stream(spark, table_path(d, "death_records")), store, ws, checkpoint + "2")
    q.awaitTermination()
    assert spark_rows(store.read()) == expected


def test_upsert_stream_takes_deliveries_in_pieces(spark, data_root, tmp_path):
    """Three deliveries a year, each split over two micro-batches, the first of which is replayed."""
    d = f"{data_root}/odd"
    # The real rows are dealt to invented deliveries; the higher the number, the earlier it landed.
    part = F.pmod(F.xxhash64("dead_conso_id", "age"), F.lit(3))
    records = read_table(spark, d, "death_records").where("year_be in (2555, 2556)")
    raw = (
        records.withColumn("file_id", (F.col("year_be") * 10 + part).cast("long"))
        .withColumn("landed_at", F.timestamp_seconds(2_000_000_000 - F.col("file_id")).cast("timestamp"))
    )
    arrivals = str(tmp_path / "death_records")
    pieces = [raw.where(F.pmod(F.xxhash64("dead_conso_id", "sex", "time_rec"), F.lit(2)) == n) for n in (0, 1)]
    table = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
    cleaned = type_records(raw, keep=("year_be", "file_id")).where("passes_filters")
    batches = spark_rows(cleaned.select("file_id", *FACT_COLUMNS))
    deliveries = sorted({r[0] for r in batches}, reverse=True)
    assert len(deliveries) == 6
    for file_id in deliveries:
        table = list(brute.merge(table, [r[1:] for r in batches if r[0] == file_id]).elements())
    ws = Workspace(str(tmp_path / "workspace"))
    store = open_store(spark, ws, d)
    for piece, checkpoint in zip([pieces[0], None, pieces[1]], ["a", "b", "a"], strict=True):
        if piece is not None:
            piece.coalesce(1).write.mode("append").parquet(arrivals)
        stream = monitors.table_stream(spark, arrivals)
        upsert.upsert_stream(spark, stream, store, ws, str(tmp_path / checkpoint)).awaitTermination()
    assert spark_rows(store.read()) == Counter(table)
    # A load in between would be lost by the next rebuild, so the store refuses to go on.
    store.publish(store.read([2012]), [2012])
    with pytest.raises(ValueError, match="another load"):
        store.read_before(upsert.STREAM_TAG, [2012])


def test_later_deliveries_extend_a_year(spark, data_root, tmp_path, monkeypatch):
    """Deliveries that land in turn are merged alone; one whose publish failed, and a late one, rebuild the year."""
    d = f"{data_root}/odd"
    records = read_table(spark, d, "death_records").where("year_be = 2555").withColumn(
        "part", F.pmod(F.xxhash64("dead_conso_id", "age"), F.lit(5)))
    # The real rows are dealt to invented deliveries; every one also brings a first part of the year again, changed.
    again = records.where("part = 0").withColumn("age", F.lit("44"))
    ws = Workspace(str(tmp_path / "workspace"))
    store = open_store(spark, ws, d)
    ways, chosen = [], upsert.years_to_extend
    monkeypatch.setattr(upsert, "years_to_extend", lambda *a: ways.append(chosen(*a)) or ways[-1])
    delivered = {}

    def deliver(number):
        rows = records.where(F.col("part") == number).union(again.withColumn("sex", F.lit(str(number)))).drop("part")
        rows = rows.withColumn("file_id", F.lit(number).cast("long")).withColumn(
            "landed_at", F.timestamp_seconds(F.lit(2_000_000_000 + number)).cast("timestamp"))
        delivered[number] = list(spark_rows(clean_records(rows)).elements())
        upsert.apply_micro_batch(spark, store, ws, rows)

    def expected():
        table = list(spark_rows(read_table(spark, d, "fact_accidents")).elements())
        for number in sorted(delivered):
            table = list(brute.merge(table, delivered[number]).elements())
        return Counter(table)

    deliver(1)
    deliver(2)
    assert spark_rows(store.read()) == expected()
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("storage is away")))
        deliver(3)
    deliver(4)
    deliver(0)
    assert ways == [[], [2012], [2012], [], []]
    assert spark_rows(store.read()) == expected()


def test_repeats_go_before_the_shuffle_and_digests_can_expire(spark, data_root, tmp_path):
    raw, other = (read_table(spark, f"{data_root}/odd", "death_records").where(F.col("year_be") == y) for y in (2555, 2556))
    arrivals = str(tmp_path / "death_records")
    at = lambda text, rows=raw: rows.withColumn("landed_at", F.lit(text).cast("timestamp")).coalesce(1)
    # The same lines arrive over and over, then again long after, when others have moved the time on.
    first = at("2020-01-01")
    for rows in (first.union(first).union(first).coalesce(1), at("2020-01-02"), at("2020-06-01", other), at("2021-01-01")):
        rows.write.mode("append").parquet(arrivals)
        for name, forget_after in (("kept", None), ("expiring", "30 days")):
            query = monitors.daily_counts_stream(
                monitors.table_stream(spark, arrivals), str(tmp_path / name), str(tmp_path / f"{name}-progress"), forget_after)
            query.awaitTermination()
    once, others = (clean_records(rows).where("dead_date_final is not null").count() for rows in (raw, other))
    total = lambda name: read_snapshot(spark, str(tmp_path / name), monitors.DAILY_COUNTS).agg(F.sum("dead_count")).first()[0]
    assert (total("kept"), total("expiring")) == (once + others, 2 * once + others)
    batch = pa.RecordBatch.from_pydict({"file_id": [1, 1, 2, None, None], "_digest": ["a", "a", "a", "b", "b"]})
    assert [b.num_rows for b in monitors.first_of_each(iter([batch, batch]))] == [3, 0]


def test_memory_of_repeats_is_bounded():
    """A task that sees ever new rows keeps no more than its table of remembered ones."""
    batches = (
        pa.RecordBatch.from_pydict({"file_id": [1] * 10_000, "_digest": [f"{i:064x}" for i in range(n, n + 10_000)]})
        for n in range(0, 450_000, 10_000))
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in monitors.first_of_each(batches)) == 450_000
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def _split_table(data_dir: str, name: str, key: str):
    """A table's rows in two halves by ``key`` (first and second half of its sorted values)."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/{name}.parquet")
    keys = sorted(set(table.column(key).to_pylist()))
    first = pa.array(keys[: len(keys) // 2], type=table.schema.field(key).type)
    mask = pc.is_in(table.column(key), value_set=first)
    return table.filter(mask), table.filter(pc.invert(mask))


def test_stream_restart_neither_loses_nor_repeats(spark, data_root):
    import os
    import tempfile

    import pyarrow.parquet as pq

    d = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="roadledger-stream-")
    arrivals = f"{root}/death_records"
    os.makedirs(arrivals)
    early, late = _split_table(d, "death_records", "file_id")
    pq.write_table(early, f"{arrivals}/part-1.parquet")
    out_counts, ck_counts = f"{root}/daily", f"{root}/ck_daily"
    out_age, ck_age = f"{root}/age", f"{root}/ck_age"

    def run():
        stream = monitors.table_stream(spark, arrivals)
        monitors.daily_counts_stream(stream, out_counts, ck_counts).awaitTermination()
        stream = monitors.table_stream(spark, arrivals)
        monitors.age_monitor_stream(stream, out_age, ck_age).awaitTermination()

    run()
    pq.write_table(late, f"{arrivals}/part-2.parquet")
    run()
    run()
    raw = read_table(spark, d, "death_records")
    batch = clean_records(raw)
    expected = spark_rows(batch.where("dead_date_final IS NOT NULL").groupBy("dead_date_final").count())
    assert spark_rows(read_snapshot(spark, out_counts, monitors.DAILY_COUNTS)) == expected
    ages = {r["file_id"]: r["element_count"] for r in read_snapshot(spark, out_age, monitors.AGE_CHECKS).collect()}
    per_file = {
        r["file_id"]: r["count"]
        for r in raw.select("file_id").distinct().collect()
        for r in [{"file_id": r["file_id"], "count": clean_records(raw.where(F.col("file_id") == r["file_id"])).count()}]
    }
    assert ages == {k: v for k, v in per_file.items() if v > 0}


def test_delivery_audit_stream_reports_each_delivery_once_across_restarts(spark, data_root):
    import os
    import tempfile

    import pyarrow.parquet as pq

    d = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="roadledger-audit-")
    arrivals = f"{root}/source_files"
    os.makedirs(arrivals)
    early, late = _split_table(d, "source_files", "file_id")
    out, checkpoint = f"{root}/audit", f"{root}/ck"

    def run():
        monitors.delivery_audit_stream(monitors.table_stream(spark, arrivals), out, checkpoint).awaitTermination()

    pq.write_table(early, f"{arrivals}/part-1.parquet")
    run()
    pq.write_table(late, f"{arrivals}/part-2.parquet")
    run()
    run()
    got = spark_rows(spark.read.parquet(out))
    assert got == spark_rows(loading.delivery_audit(spark, d))
    assert max(got.values()) == 1
