"""Dashboard charts, refreshed from what a load has just published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import reports
from roadledger.plans.loads import Workspace, load_periods, open_store
from roadledger.sources.snapshots import read_snapshot, replace_table

CHARTS = {
    "annual": reports.report_annual,
    "monthly": reports.report_monthly,
    "daily": reports.report_holiday_daily,
}
KEYS = ("year", "month", "day_of_month")
BAR_SCHEMA = "chart string, year long, month long, day_of_month long, dead_count long"


def refresh_dashboard(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Load all pending deliveries and refresh the charts from the new fact table.

    The fact table is named in SQL as ``fact_accidents`` and each chart's table as ``chart_annual``,
    ``chart_monthly`` and ``chart_daily``.  A chart changes as a whole: its name moves to a new table
    once that is written.  The files of fact versions that the load replaced are removed.
    """
    load_periods(spark, data_dir, ws)
    store = open_store(spark, ws, data_dir)
    store.create_view()
    with store.reading() as fact:
        for chart, report in CHARTS.items():
            counted = report(spark, fact)
            keys = [(F.col(k) if k in counted.columns else F.lit(None)).cast("long").alias(k) for k in KEYS]
            bars = counted.select(F.lit(chart).alias("chart"), *keys, F.col("dead_count").cast("long"))
            folder = replace_table(bars.coalesce(1), f"{ws.root}/charts/{chart}")
            spark.sql(f"CREATE OR REPLACE VIEW chart_{chart} AS SELECT * FROM parquet.`{folder}`")
    store.remove_superseded(keep=1)
    return read_charts(spark, ws)


def read_charts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The bars of all charts as last refreshed."""
    first, *others = (read_snapshot(spark, f"{ws.root}/charts/{chart}", BAR_SCHEMA) for chart in CHARTS)
    for other in others:
        first = first.unionByName(other)
    return first
