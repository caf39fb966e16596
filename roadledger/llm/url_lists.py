"""Web captures judged by the filter lists as they stood when each page was fetched.

List changes are dated: an entry is added to a list and may be removed later.  Each
change becomes an interval in which it holds, and a capture meets the interval that
covers its fetch time.  An entry names a host and covers its subdomains too.

Captures meet entries in an equality join on the host or one of its parent domains,
so a list of any size works, and Spark can split the join where one host has a large
share of the captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of an http(s) URL, without user, port or final dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(host != "", host)


def with_parents(host: Column) -> Column:
    """A host and its parent domains of two labels or more: a.b.example.com gives three."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) in which a host is on a list.

    `changes` has list_name, host, changed_at and active (true: added, false: removed).
    The interval of the last change is open (valid_to null).  Of several changes of an
    entry at one time, a removal wins.  Rows with a null host, list or time are ignored.
    """
    entry = W.partitionBy("list_name", "host").orderBy("changed_at")
    return (
        changes.dropna(subset=["list_name", "host", "changed_at"])
        .groupBy("list_name", F.lower("host").alias("host"), "changed_at")
        .agg(F.min(F.coalesce("active", F.lit(False))).alias("active"))
        .withColumn("valid_to", F.lead("changed_at").over(entry))
        .where("active")
        .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per distinct (capture_id, url, fetched_at): is it allowed, and if not, why.

    Returns capture_id, url, fetched_at, host, blocked and blocked_by (the sorted
    `list: host` entries that were active).  A capture without a host or a fetch time
    matches no entry.  Repeated captures count once.
    """
    captures = captures.select("capture_id", "url", "fetched_at").withColumn("host", host_of(F.col("url")))
    intervals = validity(changes).withColumnRenamed("host", "domain")
    asked = captures.where("host is not null and fetched_at is not null").withColumn(
        "domain", F.explode(with_parents(F.col("host"))))
    met = asked.join(intervals, [
        asked["domain"] == intervals["domain"],
        asked["fetched_at"] >= intervals["valid_from"],
        F.coalesce(asked["fetched_at"] < intervals["valid_to"], F.lit(True)),
    ]).select(*captures.columns, F.concat_ws(": ", "list_name", intervals["domain"]).alias("entry"))
    nothing = captures.withColumn("entry", F.lit(None).cast("string"))
    return (
        met.unionByName(nothing).groupBy(*captures.columns)
        .agg(F.sort_array(F.collect_set("entry")).alias("blocked_by"))
        .select("capture_id", "url", "fetched_at", "host",
                (F.size("blocked_by") > 0).alias("blocked"), "blocked_by"))
