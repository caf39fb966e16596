"""One spelling for every name, and a place on the map for every death.

The same province, vehicle or cause is delivered in several spellings: with white space around
it, in other letter case, or with Thai vowels as other code points.  Spellings that agree after
Unicode normalisation are one name, and its usual spelling is the one that most rows have.
"""

from __future__ import annotations

import string
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadledger.schema import FACT_COLUMNS, LOCATION_FIELDS
from roadledger.sources.workspace import new_run_dir

#: The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
NAME_COLUMNS = ("sex", "cause", "vehicle_merge_final", "sub_district", "district", "province")

#: Thailand's extent in degrees.
LATITUDES, LONGITUDES = (5, 21), (97, 106)
AREAS = ("sub_district", "district", "province")
CELLS_PER_DEGREE = 100
#: A key with at least one in so many rows is frequent.
OFTEN = 1000


@F.pandas_udf(StringType())
def _nfkc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFKC", v), na_action="ignore")


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def respellings(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column, stored, spelling) for every stored value that is frequent or not its name's usual spelling.

    Adds ``often`` and ``spread`` for ``look_up``.  Ties go to the smallest spelling by code point, and blank text has the spelling NULL.  Rows are
    counted per stored value first, so names are normalised once each.  The result is a written
    table: Spark knows its true size and broadcasts it only if it is small.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "respellings")
    stored = rows.unpivot([], list(columns), "column", "stored").where("stored is not null")
    counted = stored.groupBy("column", "stored").agg(F.count(F.lit(1)).alias("n"))
    name = F.translate(_stripped(_nfkc("stored")), string.ascii_uppercase, string.ascii_lowercase)
    counted.select("*", _stripped(F.col("stored")).alias("spelling"), name.alias("name")).write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    usual = (
        values.groupBy("column", "name", "spelling").agg(F.sum("n").alias("n"))
        .groupBy("column", "name").agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("usual")))
    totals = values.groupBy("column").agg(F.sum("n").alias("total"))
    named = values.join(usual, ["column", "name"]).join(F.broadcast(totals), "column").withColumn("often", is_often("n", "total"))
    named.where("often or stored <> usual or usual = ''").select(
        "column", "stored", F.expr("nullif(usual, '')").alias("spelling"), "often", F.lit(0).cast("long").alias("spread"),
    ).write.parquet(f"{folder}/changed")
    return spark.read.parquet(f"{folder}/changed")


def is_often(n: str, total: str) -> Column:
    """Whether a key has so many of the rows that one task should not get them all; few keys can."""
    return F.col(n) * OFTEN >= F.col(total)


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """`rows` with the column `value` of `table`, which has at most one row per key; NULL if there is none.

    `table` also says which keys are had `often`, at most OFTEN of them: these are broadcast.  Their rows,
    and those with a NULL key, are then spread over all tasks, while the others meet the rest of the table
    by key.  For that, its written column `spread` is 0 throughout.
    """
    often = table.where("often").select(*keys, F.col("often").alias("_often"), F.col(value).alias("_first"))
    rest = table.where("not often").select(*keys, F.col("spread").alias("_spread"), F.col(value).alias("_second"))
    settled = F.col("_often").isNotNull()
    for key in keys:
        settled = settled | F.col(key).isNull()
    found = rows.join(F.broadcast(often), keys, "left").withColumn(
        "_spread", F.when(settled, F.xxhash64(*rows.columns)).otherwise(F.lit(0).cast("long")))
    found = found.join(rest, [*keys, "_spread"], "left")
    return found.select(*rows.columns, F.when(F.col("_often"), F.col("_first")).otherwise(F.col("_second")).alias(value))


def respell(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """`rows` with the usual spelling of every name in `columns`, each column on its own."""
    changed = respellings(rows, columns)
    for c in columns:
        mine = changed.where(F.col("column") == c).select(
            F.col("stored").alias(c), F.struct("spelling").alias("_found"), "often", "spread")
        rows = look_up(rows, mine, [c], "_found")
        rows = rows.withColumn(c, F.when(F.col("_found").isNull(), F.col(c)).otherwise(F.col("_found.spelling"))).drop("_found")
    return rows


def unify_names(fact: DataFrame) -> DataFrame:
    """Fact rows with one spelling per name; rows that are then equal appear once."""
    flat = fact.select(*(c for c in FACT_COLUMNS if c != "location"), "location.*")
    named = respell(flat, NAME_COLUMNS).withColumn("location", F.struct(*LOCATION_FIELDS))
    return named.select(*FACT_COLUMNS).dropDuplicates()


def medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, median) of the column `value`; with an even number of values the mean of the middle two.

    Exact, and no task holds the values of a whole group: those are counted per cell of 0.01 first,
    and only the cells in the middle are looked at value by value.
    """
    counted = values.groupBy(*keys, F.floor(F.col("value") * CELLS_PER_DEGREE).alias("_cell"), "value").agg(
        F.count(F.lit(1)).alias("_n")).checkpoint()
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0))
    cells = counted.groupBy(*keys, "_cell").agg(F.sum("_n").alias("_n")).select(
        *keys, "_cell", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = cells.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto")
    within = Window.partitionBy(*keys, "_cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(middle, [*keys, "_cell"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_n") < rank) & (F.col("_upto") >= rank), F.col("value")))

    return ranked.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("median"))


def _areas() -> Column:
    """The areas that hold a row's place, smallest first; a name that is missing ends the smaller ones."""
    sub, district, province = (F.col(f"{a}_name") for a in AREAS)
    none = F.lit("")
    candidates = F.array(*(
        F.struct(F.lit(i).alias("size"), s.alias("in_sub"), d.alias("in_district"), province.alias("in_province"),
                 known.alias("known"))
        for i, (s, d, known) in enumerate([
            (sub, district, (sub != "") & (district != "") & (province != "")),
            (none, district, (district != "") & (province != "")),
            (none, none, province != "")])))
    return F.inline(F.filter(candidates, lambda a: a.known))


def locate_deaths(fact: DataFrame) -> DataFrame:
    """Every fact row with a position in Thailand, and how it was found.

    ``given`` as stored, ``swapped`` if latitude and longitude stood in each other's place, else the
    medians of the located deaths in the same ``sub_district``, ``district`` or ``province``, the
    smallest that has any.  Areas match by name in any spelling; a name without a letter is none.
    Rows that fit nowhere keep NULL in all three columns.
    """
    spark = fact.sparkSession
    names = tuple(f"{a}_name" for a in AREAS)
    folder = new_run_dir(spark, "locate_deaths")
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    given = lat.between(*LATITUDES) & lon.between(*LONGITUDES)
    swapped = lon.between(*LATITUDES) & lat.between(*LONGITUDES)
    rows = fact.select(
        "dead_id", "dead_year", "dead_date_final", *(F.col(f"location.{a}").alias(a) for a in AREAS),
        *(F.col(f"location.{a}").alias(f"{a}_name") for a in AREAS),
        F.when(given, lat).when(swapped, lon).alias("latitude"), F.when(given, lon).when(swapped, lat).alias("longitude"),
        F.when(given, "given").when(swapped, "swapped").alias("located_by"))
    respell(rows, names).withColumns(
        {n: F.when(F.col(n).rlike(r"\p{L}"), F.col(n)).otherwise("") for n in names}).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    area = ["size", "in_sub", "in_district", "in_province"]
    located = rows.where("located_by is not null").select(_areas(), "latitude", "longitude")
    values = located.unpivot(area, ["latitude", "longitude"], "axis", "value")
    # One size of area at a time, as a task keeps the different values that it has seen.
    middles = reduce(DataFrame.unionByName, (
        medians(values.where(F.col("size") == size), [*area, "axis"]) for size in range(len(AREAS))))
    centres = middles.groupBy(*area).agg(
        *(F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a) for a in ("latitude", "longitude")))
    missing = F.col("located_by").isNull()
    wanted = rows.where(missing).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    found = wanted.select(*names, _areas()).join(centres, area).groupBy(*names).agg(
        F.min(F.struct("size", "latitude", "longitude")).alias("centre"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    wanted.join(found, list(names), "left").crossJoin(F.broadcast(total)).select(
        *names, "centre", is_often("n", "total").alias("often"), F.lit(0).cast("long").alias("spread")).write.parquet(f"{folder}/places")
    # Located rows look nothing up.
    filled = look_up(
        rows.withColumns({n: F.when(missing, F.col(n)) for n in names}), spark.read.parquet(f"{folder}/places"), list(names), "centre")
    area_name = F.coalesce(*(F.when(F.col("centre.size") == i, a) for i, a in enumerate(AREAS)))
    return filled.select(
        "dead_id", "dead_year", "dead_date_final", *AREAS,
        F.when(missing, F.col("centre.latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(missing, F.col("centre.longitude")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(missing, area_name).otherwise(F.col("located_by")).alias("located_by"))
