"""Crash zones: neighbouring map cells with many deaths, joined into areas of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators.components import components
from roadledger.sources.workspace import shared_root

CELLS_PER_DEGREE = 100
#: A cell's number is its row times ROW plus its place in the row.  The row is wide enough that
#: a neighbour beyond the map's edge never has the number of a real cell.
LAST_LAT, LAST_LON = 90 * CELLS_PER_DEGREE, 180 * CELLS_PER_DEGREE
ROW = 2 * LAST_LON + 3


def crash_zones(fact: DataFrame) -> DataFrame:
    """One row per zone of touching hot cells: its extent, cells and deaths.

    A cell of 0.01 degrees is hot when it has more deaths than the mean cell with deaths.
    Rows without a position on the map are left out.  Deaths are counted per cell first, so
    all later steps work on cells, whose number the map bounds.
    """
    shared_root(fact.sparkSession)
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    cells = (
        fact.where(lat.between(-90, 90) & lon.between(-180, 180))
        .groupBy(F.floor(lat * CELLS_PER_DEGREE).cast("long").alias("lat_cell"),
                 F.floor(lon * CELLS_PER_DEGREE).cast("long").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("deaths"))
        .withColumn("node", (F.col("lat_cell") + LAST_LAT) * ROW + F.col("lon_cell") + LAST_LON + 1)
        .checkpoint())
    total, number = cells.agg(F.coalesce(F.sum("deaths"), F.lit(0)), F.count(F.lit(1))).first()
    hot = cells.where(F.col("deaths") * number > total)
    later = F.explode(F.array(*(F.col("node") + step for step in (1, ROW - 1, ROW, ROW + 1))))
    touching = hot.select(F.col("node").alias("a"), later.alias("b")).join(
        hot.select(F.col("node").alias("b")), "b", "left_semi")
    zoned = hot.join(components(touching), "node", "left").withColumn("zone", F.coalesce("component", "node"))
    return zoned.groupBy("zone").agg(
        F.min("lat_cell").alias("min_lat_cell"), F.max("lat_cell").alias("max_lat_cell"),
        F.min("lon_cell").alias("min_lon_cell"), F.max("lon_cell").alias("max_lon_cell"),
        F.count(F.lit(1)).alias("cell_count"), F.sum("deaths").alias("dead_count"),
    ).select(
        "min_lat_cell", (F.col("zone") % ROW - LAST_LON - 1).alias("first_lon_cell"),
        "max_lat_cell", "min_lon_cell", "max_lon_cell", "cell_count", "dead_count")
