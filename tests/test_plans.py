"""Physical plans: native expressions only, broadcast dimensions, pruned and filtered scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadledger.jobs import reports
from roadledger.operators import cleaning
from roadledger.operators.cleaning import clean_records
from roadledger.plans.loads import Workspace, open_store
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import new_run_dir
from tests.helpers import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, data_root):
    plan = _plan(clean_records(read_table(spark, f"{data_root}/sf0.01", "death_records")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_calendar_reports_broadcast_dimensions_and_prune_columns(spark, data_root):
    d = f"{data_root}/sf0.01"
    for job in (reports.report_annual, reports.report_hourly, reports.report_weekday_hour, reports.fact_enriched):
        plan = _plan(job(spark, d))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, job.__name__
        assert "SortMergeJoin" not in plan, job.__name__
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
    annual = reports.report_annual(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dead_date_final:bigint>" in annual


def test_store_reads_only_requested_years(spark, data_root):
    d = f"{data_root}/sf0.01"
    store = open_store(spark, Workspace(new_run_dir(spark, "test_plans")), d)
    plan = _plan(store.read([2012]))
    assert "dead_year" in plan and "2012" in plan
    assert store.read([2012]).select(F.countDistinct("dead_year")).first()[0] == 1


def test_batch_year_filter_reaches_the_scan(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "death_records").where(F.col("year_be") == 2555)
    plan = _plan(clean_records(raw))
    assert "PushedFilters: [IsNotNull(year_be), EqualTo(year_be,2555)]" in plan


def test_years_are_cleaned_and_brought_apart_in_one_shuffle(spark, data_root, monkeypatch):
    """Each partition has one year, so writing by year needs no other shuffle; large years get several partitions."""
    raw = read_table(spark, f"{data_root}/odd", "death_records")
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 300)
    counts = cleaning.rows_per_year(raw)
    years = cleaning.clean_years(raw, counts)
    assert _plan(years).count("Exchange ") == 1
    assert spark_rows(years) == spark_rows(clean_records(raw))
    parts = years.groupBy(F.spark_partition_id().alias("part")).agg(F.count_distinct("dead_year").alias("years")).collect()
    assert {r["years"] for r in parts} == {1}
    assert max(counts.values()) > 300 and len(parts) > len(counts)
