"""Upsert of cleaned batches into the fact table on ``(dead_id, dead_year)``.

Semantics follow SQL MERGE, one ``dead_year`` at a time:

* a NULL ``dead_id`` never matches, so such source rows are always
  inserted and such target rows always kept;
* a target row matching two or more source rows fails its whole year,
  which then stays exactly as it was;
* otherwise every matched target row (each duplicate separately) takes the
  source row's values, NULLs included; unmatched source rows are inserted
  once each; unmatched target rows stay.

Both sides are shuffled once: their rows are put together and dealt out by year and
key, to as many partitions as keep each of them small.  Then each task folds equal
rows into one with a count, so that what is left of a key are its different rows, a
handful, even if the key is very frequent.  Rows with a NULL id are dealt out by their
values.  As a partition has one year, the result can be written by year as it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadledger.operators.parts import part_of_year
from roadledger.schema import FACT_COLUMNS, LOCATION_FIELDS, MERGE_KEY, PAYLOAD_COLUMNS

#: Rows of both sides that meet in one task, on average at most.  It holds them several times over.
ROWS_PER_PART = 250_000
#: What the rows of a key are equal in after ``_folded``.
_SAME_KEY = [*MERGE_KEY, "apart", "part"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("dead_id").isNotNull())


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("dead_id").isNull())


def key_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per non-NULL merge key (partial aggregate before the shuffle)."""
    return _keyed(df).groupBy(*MERGE_KEY).agg(F.count(F.lit(1)).alias(name))


def key_conflicts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Keys present in the target that two or more source rows carry: ``target_rows``, ``source_rows``."""
    multi = key_counts(source, "source_rows").where(F.col("source_rows") >= 2)
    return key_counts(target, "target_rows").join(multi, MERGE_KEY, "inner").select(
        *MERGE_KEY, "target_rows", "source_rows"
    )


def failed_years(target: DataFrame, source: DataFrame) -> list[int]:
    """Years whose merge must fail; at most one entry per year, collected as metadata."""
    rows = key_conflicts(target, source).select("dead_year").distinct().collect()
    return sorted(int(r["dead_year"]) for r in rows)


def _folded(sides: DataFrame, side: str) -> DataFrame:
    """Equal rows of a ``side`` as one with ``copies``; a key's rows share a partition, and years follow each other.

    Adds ``apart``, which tells rows without an id from each other, as they need not meet, and ``part``,
    the partition.  The rows of each year are counted first, to give it enough partitions.
    """
    apart = F.when(F.col("dead_id").isNull(), F.xxhash64(side, *PAYLOAD_COLUMNS))
    counts = sides.where("dead_year IS NOT NULL").groupBy("dead_year").agg(F.count(F.lit(1)).alias("n")).collect()
    part, parts = part_of_year({int(r["dead_year"]): int(r["n"]) for r in counts}, ROWS_PER_PART, "dead_id", "apart")
    return (
        sides.withColumn("apart", apart).withColumn("part", part).repartitionById(parts, "part")
        .groupBy(*FACT_COLUMNS, side, "apart", "part").agg(F.count(F.lit(1)).alias("copies")))


def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every row of the merge of ``source`` into ``target``, and the keys that forbid it, in one pass.

    Adds ``conflict``, ``target_rows`` and ``source_rows``.  A year that has a row with ``conflict``
    must keep its old rows; the counts say how often both sides have that row's key.
    """
    payload = F.struct(*PAYLOAD_COLUMNS)
    sides = target.select(*FACT_COLUMNS, F.lit(False).alias("new")).unionByName(
        source.select(*FACT_COLUMNS, F.lit(True).alias("new")))
    key = W.partitionBy(*_SAME_KEY)
    met = _folded(sides, "new").select(
        *MERGE_KEY, "new", "copies", payload.alias("own"),
        F.max(F.when(F.col("new"), payload)).over(key).alias("update"),
        F.sum(F.when(F.col("new"), 0).otherwise(F.col("copies"))).over(key).alias("target_rows"),
        F.sum(F.when(F.col("new"), F.col("copies")).otherwise(0)).over(key).alias("source_rows"))
    values = F.when(~F.col("new") & (F.col("source_rows") == 1), F.col("update")).otherwise(F.col("own"))
    values = F.when(F.col("dead_id").isNull(), F.col("own")).otherwise(values)
    return (
        met.where(~F.col("new") | (F.col("target_rows") == 0))
        .withColumn("values", values).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            *MERGE_KEY, "values.*",
            (F.col("dead_id").isNotNull() & (F.col("target_rows") > 0) & (F.col("source_rows") > 1)).alias("conflict"),
            "target_rows", "source_rows"))


def apply_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge rows of ``source`` into ``target``, assuming no year has a key conflict.

    Callers drop the source rows of failed years first (see ``merge``).
    Returns every resulting row of the years present in ``target`` or
    ``source``.
    """
    return merge_rows(target, source).select(*FACT_COLUMNS)


def merge(target: DataFrame, source: DataFrame, failed: list[int] | None = None) -> DataFrame:
    """The whole table after merging ``source`` into ``target`` year by year.

    ``failed`` lists years to leave untouched; computed when not given.
    Target years without source rows pass through without any join.
    """
    if failed is None:
        failed = failed_years(target, source)
    ok_source = source.where(~F.col("dead_year").isin(failed)) if failed else source
    # Years are metadata (one value per calendar year): collected, then used as
    # a literal filter that Parquet pushes down and partitioned stores prune by.
    years = [int(r["dead_year"]) for r in ok_source.select("dead_year").distinct().collect()]
    in_years = F.coalesce(F.col("dead_year").isin(years), F.lit(False))
    merged = apply_merge(target.where(in_years), ok_source)
    return merged.unionByName(target.where(~in_years).select(*FACT_COLUMNS))


def failed_batches(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches that change nothing when all are merged one after another: ``dead_year``, ``turn``.

    ``batches`` holds fact rows with ``turn``, the number of their batch in its year.  A batch
    fails if it has different rows of a key that the target, or an earlier batch that did not
    fail itself, has brought in.  Keys and a digest of the rows decide that, and only they are
    shuffled: no batch is merged to find out.
    """
    values = [F.col(c) for c in PAYLOAD_COLUMNS if c != "location"] + [F.col(f"location.{f}") for f in LOCATION_FIELDS]
    # A hash skips NULLs, so it also takes in where they are.
    digest = F.xxhash64(*[part for value in values for part in (value, value.isNull())])
    rows = _keyed(batches).select(*MERGE_KEY, "turn", digest.alias("digest")).repartition(*MERGE_KEY)
    uses = rows.groupBy(*MERGE_KEY, "turn").agg((F.min("digest") < F.max("digest")).alias("differ"))
    repeated = (
        uses.groupBy(*MERGE_KEY).agg(F.bool_or("differ").alias("any"), F.collect_list(F.struct("turn", "differ")).alias("uses"))
        .where("any")
    )
    old_keys = _keyed(target).select(*MERGE_KEY).distinct().withColumn("old", F.lit(True))
    doubtful = (
        repeated.join(old_keys, MERGE_KEY, "left")
        .select("dead_year", "old", "uses", F.explode(F.filter("uses", lambda u: u["differ"])).alias("use"))
        .select(
            "dead_year", F.col("use.turn").alias("turn"), F.coalesce("old", F.lit(False)).alias("old"),
            F.explode_outer(F.expr("transform(filter(uses, u -> u.turn < use.turn), u -> u.turn)")).alias("earlier"),
        )
        .groupBy("dead_year", "turn").agg(F.bool_or("old").alias("old"), F.collect_set("earlier").alias("earlier"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "old", "earlier")))

    def judge(failed: Column, batch: Column) -> Column:
        brought_in = F.exists(batch["earlier"], lambda turn: ~F.array_contains(failed, turn))
        return F.when(batch["old"] | brought_in, F.array_append(failed, batch["turn"])).otherwise(failed)

    return (
        doubtful.groupBy("dead_year").agg(in_order.alias("batches"))
        .select("dead_year", F.explode(F.aggregate("batches", F.array().cast("array<int>"), judge)).alias("turn"))
    )


def as_one_batch(batches: DataFrame, failed: DataFrame) -> DataFrame:
    """One batch that changes the target as ``batches`` do in turn, without the ``failed`` ones.

    A key takes the values of the last batch that has it.  If an earlier one inserted several
    rows of the key, each of them takes those values.
    """
    applied = batches.join(failed, ["dead_year", "turn"], "left_anti")
    last = (
        _keyed(applied).groupBy(*MERGE_KEY, "turn").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*MERGE_KEY).agg(
            F.max("turn").alias("turn"),
            F.when(F.count(F.lit(1)) > 1, F.min_by("n", "turn")).otherwise(1).alias("copies"))
    )
    keyed = (
        _keyed(applied).join(last, [*MERGE_KEY, "turn"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    )
    return keyed.select(*FACT_COLUMNS).unionByName(_unkeyed(applied).select(*FACT_COLUMNS))


def row_spans(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Every row that some state of the table holds while ``batches`` are merged in turn, each once.

    A row counts ``copies`` times from turn ``since`` on, before turn ``until`` (NULL: to the end).  The
    target is turn 0.  ``batches`` must not hold failed ones (see ``failed_batches``); equal rows of a
    batch count once.
    """
    sides = target.select(*FACT_COLUMNS, F.lit(0).alias("since")).unionByName(
        batches.select(*FACT_COLUMNS, F.col("turn").cast("int").alias("since")))
    folded = _folded(sides, "since").withColumn("copies", F.when(F.col("since") == 0, F.col("copies")).otherwise(1))
    key = W.partitionBy(*_SAME_KEY)
    later = key.orderBy(F.desc("since")).rangeBetween(W.unboundedPreceding, -1)
    met = folded.withColumns({"until": F.min("since").over(later), "first": F.min("since").over(key)})
    brought_in = F.sum(F.when(F.col("since") == F.col("first"), F.col("copies"))).over(key)
    keyed = F.col("dead_id").isNotNull()
    return met.select(
        *FACT_COLUMNS, "since", F.when(keyed, F.col("until")).alias("until"),
        F.when(keyed & (F.col("since") > F.col("first")), brought_in).otherwise(F.col("copies")).alias("copies"))


def merge_in_turn(target: DataFrame, batches: DataFrame) -> DataFrame:
    """The table after merging ``batches`` one after another, from one pass over all rows (see ``row_spans``)."""
    last = row_spans(target, batches).where("until IS NULL")
    return last.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*FACT_COLUMNS)


def change_summary(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per year: rows before, status, updated and inserted rows, rows after.

    Reads the merge key of both sides once; counts per key say all the rest.
    """
    sides = target.select(*MERGE_KEY, F.lit(False).alias("new")).unionByName(source.select(*MERGE_KEY, F.lit(True).alias("new")))
    keys = sides.groupBy(*MERGE_KEY).agg(F.count_if(~F.col("new")).alias("old_n"), F.count_if("new").alias("new_n"))
    old_n, new_n = F.col("old_n"), F.col("new_n")
    matched = F.col("dead_id").isNotNull() & (old_n > 0) & (new_n > 0)
    years = keys.groupBy("dead_year").agg(
        F.sum(old_n).alias("target_rows"), F.sum(new_n).alias("source_rows"), F.bool_or(matched & (new_n > 1)).alias("failed"),
        F.sum(F.when(matched, old_n).otherwise(0)).alias("updated"), F.sum(F.when(matched, 0).otherwise(new_n)).alias("inserted"))
    status = F.when(F.col("failed"), "failed").when(F.col("source_rows") > 0, "merged").otherwise("untouched")
    updated, inserted = (F.when(F.col("failed"), 0).otherwise(F.col(c)) for c in ("updated", "inserted"))
    return years.select(
        "dead_year", "target_rows", "source_rows", status.alias("status"), updated.alias("updated_rows"),
        inserted.alias("inserted_rows"), (F.col("target_rows") + inserted).alias("result_rows"))


def _value_text(c: str) -> Column:
    """Exact, NULL-safe text of a payload column (NULL is its own value)."""
    if c == "location":
        return F.to_json(F.struct(*[F.col(f"location.{f}").alias(f) for f in LOCATION_FIELDS]))
    return F.to_json(F.struct(F.col(c).alias("v")))


def _counted_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Changed pairs of keys with several source rows: ``dead_year`` and a count per payload column.

    Pairs are counted, never built: per key, pairs = target rows x source rows, and equal pairs per
    column = sum over values of target count x source count.  So a key held by many rows costs a
    few aggregates, not a cross product.
    """
    def exploded(df: DataFrame, count_name: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _value_text(c).alias("value")) for c in PAYLOAD_COLUMNS])
        return (
            df.select(*MERGE_KEY, F.explode(entries).alias("e"))
            .groupBy(*MERGE_KEY, "e.column_name", "e.value")
            .agg(F.count(F.lit(1)).alias(count_name))
        )

    equal = exploded(target, "t_n").join(exploded(source, "s_n"), [*MERGE_KEY, "column_name", "value"])
    pairs = key_counts(target, "t_n").join(key_counts(source, "s_n"), MERGE_KEY)
    same = F.col("t_n") * F.col("s_n")
    return pairs.select("dead_year", *[same.alias(c) for c in PAYLOAD_COLUMNS]).unionByName(
        equal.select("dead_year", *[F.when(F.col("column_name") == c, -same).otherwise(0).alias(c) for c in PAYLOAD_COLUMNS]))


def column_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per year and payload column, (target row, source row) pairs of one key whose values differ.

    A key usually has one source row, which each of its target rows is compared with directly.
    Only keys with several are counted by value.
    """
    source = _keyed(source).withColumn("_rows", F.count(F.lit(1)).over(W.partitionBy(*MERGE_KEY)))
    target = _keyed(target).select(*FACT_COLUMNS)
    single = source.where("_rows = 1").select(*MERGE_KEY, *[F.col(c).alias(f"_s_{c}") for c in PAYLOAD_COLUMNS])
    # A required and a nullable struct differ in type, not in value.
    compared = target.join(single, MERGE_KEY).select(
        "dead_year", *[(~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).cast("long").alias(c) for c in PAYLOAD_COLUMNS])
    several = source.where("_rows > 1").drop("_rows")
    doubtful = target.join(several.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_semi")
    totals = compared.unionByName(_counted_changes(doubtful, several)).groupBy("dead_year").agg(
        *[F.sum(c).alias(c) for c in PAYLOAD_COLUMNS])
    return totals.unpivot("dead_year", PAYLOAD_COLUMNS, "column_name", "changed_pairs").where("changed_pairs > 0")
