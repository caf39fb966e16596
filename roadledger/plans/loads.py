"""Loads: deliveries to raw zone, raw zone to curated batches, batches to the fact store.

Every load works on many years in one Spark job per step rather than one
job per year: years are independent (the merge key contains the year), so
the steps partition by year naturally.  Spark's driver only handles metadata
-- year lists, delivery ids, per-year outcomes -- never data rows.

A load's steps, each written before the next reads it (which also cuts
lineage):

1. land deliveries in the raw zone (CSV per year and delivery);
2. clean the raw rows into curated batches (Parquet per ``dead_year``);
3. stage the batch in the declared fact schema (run-scoped folder);
4. merge, and publish the years without key conflicts atomically in the
   fact store; drop staging;
5. append one load-log row per delivery: ``success`` or ``failed``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import merge as merge_ops
from roadledger.operators.cleaning import clean_years, rows_per_year
from roadledger.operators.dimensions import build_dim_date, build_dim_time
from roadledger.operators.latest import latest_records
from roadledger.operators.periods import FAILED, SUCCESS, pending_periods
from roadledger.operators.reports import key_coverage
from roadledger.schema import BE_OFFSET
from roadledger.sources import deliveries, zones
from roadledger.sources.delivery_files import DeliveredFiles, read_delivered_files
from roadledger.sources.fact_store import FactStore
from roadledger.sources.load_log import append_log, read_logs
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.workspace import kept_workspace, new_run_id, remove_own_path


@dataclass(frozen=True)
class Workspace:
    """Folders of one deployment, all under ``root`` on shared storage."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def store(self) -> str:
        return f"{self.root}/fact"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def streamed(self) -> str:
        return f"{self.root}/streamed"

    @property
    def held(self) -> str:
        return f"{self.root}/held"

    @property
    def released(self) -> str:
        return f"{self.root}/released"

    def staging(self, run_id: int) -> str:
        return f"{self.root}/staging/run={run_id}"

    def report(self, name: str, run_id: int) -> str:
        return f"{self.root}/reports/{name}/run={run_id}"


def open_store(spark: SparkSession, ws: Workspace, data_dir: str, table: str = "fact_accidents") -> FactStore:
    """The workspace's fact store; a new store starts from the input fact table, read in place."""
    store = FactStore(spark, ws.store)
    if not store.current_pointers():
        fact = read_table(spark, data_dir, table)
        years = [int(r["dead_year"]) for r in fact.select("dead_year").distinct().collect()]
        store.adopt(table_path(data_dir, table), years)
    return store


def published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of the kept workspace, if the session names one, else the input table."""
    workspace = kept_workspace(spark)
    if workspace:
        return open_store(spark, Workspace(workspace), data_dir).read()
    return read_table(spark, data_dir, "fact_accidents")


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input load log and that of the kept workspace, if the session names one."""
    workspace = kept_workspace(spark)
    return read_logs(spark, table_path(data_dir, "load_log"), Workspace(workspace).load_log if workspace else None)


def _distinct_values(df: DataFrame, column: str = "dead_year") -> list[int]:
    """Distinct non-NULL integer values of a metadata column (years, delivery ids), sorted."""
    return sorted(int(r[column]) for r in df.select(column).distinct().collect() if r[column] is not None)


def transform_to_curated(spark: SparkSession, raw: DataFrame, ws: Workspace, run_id: int) -> DataFrame:
    """Clean ``raw`` into curated batches, replacing those years; report counts per batch year.

    One aggregate of the raw rows per batch year gives both the years to read
    back and the rows read; one aggregate of the written rows gives the rows
    written.  Both are a row per year, so the report is built from them.
    """
    read = rows_per_year(raw)
    folders = [f"dead_year={y - BE_OFFSET}" for y in read]
    zones.empty_partitions(spark, ws.curated, folders, zones.CURATED_SCHEMA, "parquet")
    zones.write_curated(clean_years(raw, read), ws.curated)
    curated = zones.read_curated(spark, ws.curated).where(F.col("dead_year").isin([y - BE_OFFSET for y in read]))
    written = {
        int(r["dead_year"]) + BE_OFFSET: int(r["n"])
        for r in curated.groupBy("dead_year").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = [(y, read.get(y, 0), written.get(y, 0)) for y in sorted(set(read) | set(written))]
    counts = spark.createDataFrame(rows, "year_be int, rows_read long, rows_written long")
    zones.write_small(counts, ws.report("batch_counts", run_id))
    return curated


def stage_batch(spark: SparkSession, batch: DataFrame, ws: Workspace, run_id: int) -> DataFrame:
    """Replace the run's staging folder with ``batch`` after the schema checks."""
    path = ws.staging(run_id)
    zones.write_staging(batch, path)
    return zones.read_staging(spark, path)


@dataclass
class MergeOutcome:
    merged_years: list[int]
    failed_years: list[int]


def merge_staged(
    spark: SparkSession,
    store: FactStore,
    staged: DataFrame,
    ws: Workspace,
    run_id: int,
    file_ids: dict[int, list[int]] | None = None,
) -> MergeOutcome:
    """Merge a staged batch into the store; publish conflict-free years, report failed ones."""
    years = _distinct_values(staged)
    if not years:
        return MergeOutcome([], [])
    merged = merge_ops.merge_rows(store.read(years), staged)
    failed, conflicts = store.publish_merge(merged, years, run_id=run_id, file_ids=file_ids)
    if conflicts is not None:
        zones.write_report(conflicts, ws.report("merge_conflicts", run_id))
    return MergeOutcome([y for y in years if y not in failed], failed)


def load_raw_years(
    spark: SparkSession,
    raw: DataFrame,
    store: FactStore,
    ws: Workspace,
    run_id: int,
    file_ids: dict[int, list[int]] | None = None,
) -> MergeOutcome:
    """Clean, stage and merge raw rows of any number of batch years."""
    curated = transform_to_curated(spark, raw, ws, run_id)
    staged = stage_batch(spark, curated, ws, run_id)
    try:
        return merge_staged(spark, store, staged, ws, run_id, file_ids=file_ids)
    finally:
        remove_own_path(spark, ws.staging(run_id))


def _log_outcomes(spark: SparkSession, ws: Workspace, run_id: int, started: _dt.datetime, rows: list[tuple]) -> None:
    if rows:
        df = spark.createDataFrame(rows, "file_id long, year_be int, status string")
        append_log(spark, ws.load_log, run_id, df, started)


@contextmanager
def _logged_if_failed(
    spark: SparkSession, ws: Workspace, run_id: int, started: _dt.datetime, loads: list[tuple[int, int]]
) -> Iterator[None]:
    """Log every ``(file_id, year_be)`` as failed when the load inside raises, and raise again."""
    try:
        yield
    except Exception:
        _log_outcomes(spark, ws, run_id, started, [(f, y, FAILED) for f, y in loads])
        raise


def yearly_load(spark: SparkSession, data_dir: str, ws: Workspace, year_be: int = 2555) -> DataFrame:
    """Reload one Buddhist-Era year from the raw zone into the fact store and log the run."""
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id()
    store = open_store(spark, ws, data_dir)
    raw = read_table(spark, data_dir, "death_records").where(F.col("year_be") == year_be)
    announced = read_table(spark, data_dir, "file_manifest").where(F.col("year_be") == year_be)
    files = _distinct_values(raw, "file_id") or _distinct_values(announced, "file_id")
    with _logged_if_failed(spark, ws, run_id, started, [(f, year_be) for f in files]):
        outcome = load_raw_years(spark, raw, store, ws, run_id)
    status = FAILED if outcome.failed_years else SUCCESS
    _log_outcomes(spark, ws, run_id, started, [(f, year_be, status) for f in files])
    return store.read()


def reload_republished_years(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Reload every year with a republished delivery (manifest version 2 or more)."""
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id()
    store = open_store(spark, ws, data_dir)
    manifest = read_table(spark, data_dir, "file_manifest")
    republished = manifest.where(F.col("version") >= 2).select("file_id", "year_be").distinct().collect()
    years = sorted({int(r["year_be"]) for r in republished})
    if years:
        raw = read_table(spark, data_dir, "death_records").where(F.col("year_be").isin(years))
        attempted = [(int(r["file_id"]), int(r["year_be"])) for r in republished]
        with _logged_if_failed(spark, ws, run_id, started, attempted):
            outcome = load_raw_years(spark, raw, store, ws, run_id)
        failed_be = {y + BE_OFFSET for y in outcome.failed_years}
        rows = [
            (int(r["file_id"]), int(r["year_be"]), FAILED if int(r["year_be"]) in failed_be else SUCCESS)
            for r in republished
        ]
        _log_outcomes(spark, ws, run_id, started, rows)
    return store.read()


def merge_all(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Merge the cleaned batches of the whole raw zone into the fact store, year by year."""
    run_id = new_run_id()
    store = open_store(spark, ws, data_dir)
    raw = read_table(spark, data_dir, "death_records")
    load_raw_years(spark, raw, store, ws, run_id)
    return store.read()


def load_latest_records(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Load the whole raw zone so that each person's last-landed record wins; no year fails.

    Records that landed at the same moment and differ are kept in ``reports/disputed_records``.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id()
    store = open_store(spark, ws, data_dir)
    raw = read_table(spark, data_dir, "death_records")
    loads = [(int(r["file_id"]), int(r["year_be"])) for r in raw.select("file_id", "year_be").distinct().collect()]
    by_year: dict[int, list[int]] = {}
    for file_id, year_be in loads:
        by_year.setdefault(year_be - BE_OFFSET, []).append(file_id)
    with _logged_if_failed(spark, ws, run_id, started, loads):
        years = sorted({*store.years(), *by_year})
        disputed = store.publish_undisputed(latest_records(store.read(), raw), years, run_id, by_year)
        zones.write_report(disputed, ws.report("disputed_records", run_id))
    _log_outcomes(spark, ws, run_id, started, [(f, y, SUCCESS) for f, y in loads])
    return store.read()


def rebuild_fact(
    spark: SparkSession, data_dir: str, ws: Workspace, refine: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Rebuild the fact store from the whole raw zone, replacing every year at once.

    ``refine`` may change the cleaned rows, though not their years, before they are published.
    """
    run_id = new_run_id()
    store = FactStore(spark, ws.store)
    raw = read_table(spark, data_dir, "death_records")
    curated = transform_to_curated(spark, raw, ws, run_id)
    new_years = _distinct_values(curated)
    old_years = store.years()
    store.publish(refine(curated), sorted(set(new_years) | set(old_years)), run_id=run_id)
    return store.read()


def extract_deliveries(spark: SparkSession, source_files: DataFrame, ws: Workspace, run_id: int) -> DataFrame:
    """Decode deliveries, land accepted ones in the raw zone, report rejects and rows per delivery.

    Returns the landed records of these deliveries, read back from the raw zone.
    """
    parsed = deliveries.parse_bodies(source_files)
    return land_deliveries(spark, deliveries.audit(parsed), deliveries.records(parsed), ws, run_id)


def land_deliveries(spark: SparkSession, audited: DataFrame, records: DataFrame, ws: Workspace, run_id: int) -> DataFrame:
    """Land the records of decoded deliveries as ``extract_deliveries`` does."""
    zones.write_report(audited, ws.report("delivery_audit", run_id))
    audit_back = spark.read.parquet(ws.report("delivery_audit", run_id))
    zones.write_report(deliveries.rejected(audit_back), ws.report("rejected_deliveries", run_id))
    without_rows = audit_back.where("accepted and data_rows = 0").select("year_be", "file_id").collect()
    folders = [f"year_be={r['year_be']}/file_id={r['file_id']}" for r in without_rows]
    zones.empty_partitions(spark, ws.raw, folders, zones.RAW_SCHEMA, "csv")
    zones.write_raw_zone(records, ws.raw)
    landed = [int(r["file_id"]) for r in audit_back.where("accepted").select("file_id").collect()]
    return zones.read_raw_zone(spark, ws.raw).where(F.col("file_id").isin(landed))


def recover_applied(spark: SparkSession, store: FactStore, ws: Workspace, log: DataFrame) -> None:
    """Log as done the deliveries a publish applied but whose log row a stop prevented."""
    missing = store.applied_files().join(log.where(F.col("status") == SUCCESS), "file_id", "left_anti")
    rows = [(int(r["file_id"]),) for r in missing.collect()]
    if rows:
        started = _dt.datetime.now(_dt.timezone.utc)
        applied = store.pointers().select("dead_year", F.explode("file_ids").alias("file_id"))
        outcomes = applied.join(missing, "file_id").select(
            "file_id", (F.col("dead_year") + BE_OFFSET).cast("int").alias("year_be"), F.lit(SUCCESS).alias("status")
        ).distinct()
        append_log(spark, ws.load_log, new_run_id(), outcomes, started)


def load_periods(spark: SparkSession, data_dir: str, ws: Workspace, files: DeliveredFiles | None = None) -> DataFrame:
    """Load every pending delivery end to end, from file bytes to the fact store.

    The deliveries are ``files``, or else the bodies in the ``source_files`` table.

    Restartable: deliveries already applied (by pointer) or logged as
    successful are not pending, so a second run after a stop resumes with
    what is left and applies nothing twice.  An empty pending list is a no-op.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id()
    store = open_store(spark, ws, data_dir)
    given_log = table_path(data_dir, "load_log")
    recover_applied(spark, store, ws, read_logs(spark, given_log, ws.load_log))
    log = read_logs(spark, given_log, ws.load_log)
    manifest = read_table(spark, data_dir, "file_manifest")
    bodies = read_table(spark, data_dir, "source_files") if files is None else files.audited
    pending = pending_periods(manifest, log).join(bodies.select("file_id"), "file_id", "left_semi")
    pending_rows = pending.select("file_id", "year_be").collect()
    if not pending_rows:
        return store.read()
    ids = [int(r["file_id"]) for r in pending_rows]
    attempted = [(int(r["file_id"]), int(r["year_be"])) for r in pending_rows]
    with _logged_if_failed(spark, ws, run_id, started, attempted):
        chosen = bodies.where(F.col("file_id").isin(ids))
        if files is None:
            landed = extract_deliveries(spark, chosen, ws, run_id)
        else:
            landed = land_deliveries(spark, chosen, files.records(ids), ws, run_id)
        audit_rows = spark.read.parquet(ws.report("delivery_audit", run_id)).select("file_id", "accepted").collect()
        accepted = {int(r["file_id"]) for r in audit_rows if r["accepted"]}
        by_year: dict[int, list[int]] = {}
        for r in pending_rows:
            if int(r["file_id"]) in accepted:
                by_year.setdefault(int(r["year_be"]) - BE_OFFSET, []).append(int(r["file_id"]))
        outcome = load_raw_years(spark, landed, store, ws, run_id, file_ids=by_year)
    failed_be = {y + BE_OFFSET for y in outcome.failed_years}
    rows = []
    for r in pending_rows:
        fid, ybe = int(r["file_id"]), int(r["year_be"])
        ok = fid in accepted and ybe not in failed_be
        rows.append((fid, ybe, SUCCESS if ok else FAILED))
    _log_outcomes(spark, ws, run_id, started, rows)
    return store.read()


def load_announced_files(spark: SparkSession, data_dir: str, ws: Workspace, folder: str) -> DataFrame:
    """Load the pending deliveries that lie as CSV files under ``folder``; say what became of each.

    One row per delivery that is pending or has a file.  Its status is the first that applies:
    ``unannounced`` (a file without an announcement), ``done`` (loaded earlier), ``missing``
    (announced, no file yet), ``rejected`` (lacks a source column), ``failed`` or ``loaded``.
    """
    files = read_delivered_files(spark, folder)
    manifest = read_table(spark, data_dir, "file_manifest")
    given_log = table_path(data_dir, "load_log")
    recover_applied(spark, open_store(spark, ws, data_dir), ws, read_logs(spark, given_log, ws.load_log))
    pending = pending_periods(manifest, read_logs(spark, given_log, ws.load_log)).select(
        "file_id", F.col("year_be").alias("announced_year"), F.lit(True).alias("pending")).checkpoint()
    fact = load_periods(spark, data_dir, ws, files)
    loaded = read_logs(spark, given_log, ws.load_log).where(F.col("status") == SUCCESS).select(
        "file_id", F.lit(True).alias("loaded")).distinct()
    announced = manifest.select("file_id", F.lit(True).alias("announced")).distinct()
    seen = files.audited.select("file_id", "year_be", "data_rows", "accepted")
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(F.col("pending").isNull(), "done")
        .when(F.col("accepted").isNull(), "missing")
        .when(~F.col("accepted"), "rejected")
        .when(F.col("loaded").isNull(), "failed")
        .otherwise("loaded"))
    outcome = (
        seen.join(pending, "file_id", "full").join(announced, "file_id", "left").join(loaded, "file_id", "left")
        .select("file_id", F.coalesce("year_be", "announced_year").cast("int").alias("year_be"), status.alias("status"), "data_rows"))
    per_year = fact.groupBy((F.col("dead_year") + BE_OFFSET).cast("int").alias("year_be")).agg(F.count(F.lit(1)).alias("n"))
    return outcome.join(per_year, "year_be", "left").select(
        "file_id", "year_be", "status", "data_rows", F.coalesce("n", F.lit(0)).cast("long").alias("year_fact_rows"))


def publish_star_schema(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Make the fact table and both dimensions readable by name in SQL; return how their keys line up.

    ``fact_accidents`` is a view of the store's current versions, which every later load moves.
    """
    store = open_store(spark, ws, data_dir)
    store.create_view()
    for name, path in zip(("dim_date", "dim_time"), write_dimensions(spark, ws), strict=True):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return key_coverage(spark, store.read())


def write_dimensions(spark: SparkSession, ws: Workspace) -> tuple[str, str]:
    """Create or replace the calendar and clock dimension tables, each ordered by its key.

    Returns their folders.  The tables are small and fixed in size (8,401
    and 1,440 rows), so each is written as one sorted file that BI tools
    and the reports can share.
    """
    date_path, time_path = f"{ws.root}/dim_date", f"{ws.root}/dim_time"
    build_dim_date(spark).coalesce(1).write.mode("overwrite").parquet(date_path)
    build_dim_time(spark).coalesce(1).write.mode("overwrite").parquet(time_path)
    return date_path, time_path
