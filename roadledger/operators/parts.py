"""Partitions that hold rows of one year each, and few enough of them for the memory of a task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def part_of_year(rows_in_year: dict[int, int], rows_per_part: int, *together: str | Column) -> tuple[Column, int]:
    """The number of each row's partition, for ``repartitionById``, and how many partitions there are.

    ``rows_in_year`` has the rows of each ``dead_year``.  A year gets as many partitions as keep them
    at ``rows_per_part`` rows on average, whatever the session's number of shuffle partitions is.
    Rows of a year that are equal in ``together`` share one.  Partitions follow each other by year.
    """
    places, total = [], 0
    for year, rows in sorted(rows_in_year.items()):
        parts = -(-rows // rows_per_part)
        places += [F.lit(year).cast("long"), F.struct(F.lit(total).alias("first"), F.lit(parts).alias("parts"))]
        total += parts
    if not places:
        return F.lit(0), 1
    place = F.create_map(*places)[F.col("dead_year")]
    part = place["first"] + F.pmod(F.xxhash64(*together), place["parts"])
    return F.coalesce(part, F.lit(0)).cast("int"), total
