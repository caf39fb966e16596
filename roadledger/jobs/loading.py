"""Load jobs: deliveries, merges, reloads and rebuilds of the fact store.

Each job runs in the workspace that the setting ``roadledger.workspace``
names, so that loads add up, or else in a fresh one under the shared root.
A new workspace's fact store starts from the input ``fact_accidents`` table.
A job returns the published table (or what it landed) after the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import merge as merge_ops
from roadledger.operators import history, names, periods
from roadledger.operators.cleaning import clean_records, clean_years, rows_per_year
from roadledger.plans import dashboard, loads, versions
from roadledger.plans.loads import Workspace
from roadledger.sources import deliveries, zones
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import new_run_dir, new_run_id, workspace_root


def _ws(spark: SparkSession, job: str) -> Workspace:
    return Workspace(workspace_root(spark, job))


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned batches of the whole raw zone, as a plan (for reports that use them once)."""
    return clean_records(read_table(spark, data_dir, "death_records"))


def _written_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned batches, written once to a run folder and read back.

    Reports that use the batch in several branches (keyed rows, NULL-id
    rows, key counts) read this copy, so cleaning does not run once per
    branch.
    """
    ws = Workspace(new_run_dir(spark, "cleaned_batches"))
    raw = read_table(spark, data_dir, "death_records")
    zones.write_curated(clean_years(raw, rows_per_year(raw)), ws.curated)
    return zones.read_curated(spark, ws.curated)


def extract_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode new deliveries and land accepted ones in the raw zone."""
    ws = _ws(spark, "extract_deliveries")
    return loads.extract_deliveries(spark, read_table(spark, data_dir, "source_files"), ws, new_run_id())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charset, header variant, missing and extra columns, rows and acceptance per delivery."""
    return deliveries.audit(deliveries.parse_bodies(read_table(spark, data_dir, "source_files")))


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced deliveries not yet loaded successfully."""
    return periods.pending_periods(read_table(spark, data_dir, "file_manifest"), loads.all_logs(spark, data_dir))


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, latest status, success and stuck runs per announced delivery."""
    return periods.load_run_history(read_table(spark, data_dir, "file_manifest"), loads.all_logs(spark, data_dir))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every cleaned yearly batch into the fact table, each year all-or-nothing."""
    return loads.merge_all(spark, data_dir, _ws(spark, "merge_upsert"))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where one fact row would match several cleaned rows."""
    return merge_ops.key_conflicts(loads.published_fact(spark, data_dir), _batches(spark, data_dir))


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: what the upsert changes, or that it fails."""
    return merge_ops.change_summary(loads.published_fact(spark, data_dir), _batches(spark, data_dir))


def merge_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, which payload columns a reload would change for existing keys."""
    return merge_ops.column_changes(loads.published_fact(spark, data_dir), _written_batches(spark, data_dir))


def yearly_load(spark: SparkSession, data_dir: str, year_be: int = 2555) -> DataFrame:
    """Reload one Buddhist-Era year end to end and log the run."""
    return loads.yearly_load(spark, data_dir, _ws(spark, "yearly_load"), year_be)


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending delivery from bytes to the fact table."""
    return loads.load_periods(spark, data_dir, _ws(spark, "load_periods"))


def load_announced_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load pending deliveries from the CSV files under `folder` and report what became of each."""
    return loads.load_announced_files(spark, data_dir, _ws(spark, "load_announced_files"), folder)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending deliveries and refresh the annual, monthly and holiday charts from them."""
    return dashboard.refresh_dashboard(spark, data_dir, _ws(spark, "refresh_dashboard"))


def keep_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries as they landed, keeping each year's current and previous version."""
    return versions.keep_versions(spark, data_dir, _ws(spark, "keep_fact_versions"))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the fact table and its dimensions for SQL users, and check that their keys line up."""
    return loads.publish_star_schema(spark, data_dir, _ws(spark, "publish_star_schema"))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person's record; keys of unknown order are kept aside in `reports/record_history`."""
    path = _ws(spark, "record_history").report("record_history", new_run_id())
    versions = history.record_versions(read_table(spark, data_dir, "death_records"))
    versions.write.partitionBy("unordered").parquet(path)
    return spark.read.schema(versions.schema).parquet(path).where("not unordered").drop("unordered")


def stale_fact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys that the raw zone no longer supports, and whether the person is still delivered."""
    return history.stale_records(read_table(spark, data_dir, "death_records"), loads.published_fact(spark, data_dir))


def load_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole raw zone, each person's last-landed record winning."""
    return loads.load_latest_records(spark, data_dir, _ws(spark, "load_latest_records"))


def reload_republished_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every year whose delivery was republished."""
    return loads.reload_republished_years(spark, data_dir, _ws(spark, "reload_republished_years"))


def rebuild_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the whole raw zone."""
    return loads.rebuild_fact(spark, data_dir, _ws(spark, "rebuild_fact"))


def unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table with one spelling per province, district, vehicle, cause and sex."""
    return loads.rebuild_fact(spark, data_dir, _ws(spark, "unify_names"), names.unify_names)
