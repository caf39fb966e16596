"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source form a stream: its documents in a fixed random order, cut into
blocks of equal size.  The mix is a schedule of slots, each taking one block.  A source
owns a stretch of the slot numbers as long as its share; bit reversal (the van der Corput
sequence) spreads each stretch evenly over time, so every part of the schedule has about
the target proportions.  The slots of a source take its blocks in turn, beginning anew
when the stream ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import saved

#: Words taken by one slot.
BLOCK = 1024
#: Columns that the mix adds to the documents.
ADDED = ("source_no", "source_size", "target", "taken")
#: Rows summed within one window; larger groups are summed in buckets first.
WINDOW_ROWS = 4096


def source_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share `total` by weight, giving no source over `most` times its size.

    What a full source cannot take is shared again among the others by weight.  If all
    are full, the sum stays below `total`.
    """
    targets = [0.0] * len(sizes)
    open_sources = {i for i, size in enumerate(sizes) if size > 0}
    left = float(total)
    while open_sources:
        share = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if share * weights[i] >= most * sizes[i]}
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def running_total(df: DataFrame, group: str, order: str, value: str, out: str, rows: int) -> DataFrame:
    """`df` with the sum of `value` over the rows of its `group` before it in `order`.

    `order` is spread evenly over 0 to 2**62, so its leading part divides any group into
    buckets of a few thousand rows; a group of any size is never sorted in one task.
    """
    shift = 62 - max(0, (rows // WINDOW_ROWS).bit_length())
    df = df.withColumn("_bucket", F.shiftright(order, shift))
    earlier = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = W.partitionBy(group, "_bucket").orderBy(order, value).rowsBetween(W.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(out, F.col("_start") + F.col("_inside")).drop("_bucket", "_start", "_inside"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents with what the mix takes of each, and the schedule itself.

    `docs` has doc_id, source and size (words; null counts as 0).  Sources in code point
    order, null last, get the weights in turn, and together `total` times all words.  One
    row per source comes to Spark's driver.

    Returns `docs` with source_size, target and taken (all words of it in the mix, repeats
    counted; columns of these names are replaced), and the schedule: slot, row (of the document), first and last word (exclusive)
    to take.  The result depends only on the rows and the seed.  Equal rows may swap places.
    """
    docs = saved(
        docs.drop(*ADDED).withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
        .withColumn("row", F.monotonically_increasing_id()))
    found = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))],
                             total * sum(sizes), most)
    plan, first_slot = [], 0
    for i, (row, target) in enumerate(zip(found, targets, strict=True)):
        size, words = row["size"], round(target)
        blocks = -(-size // BLOCK)
        epochs, rest = divmod(words, size) if size else (0, 0)
        slots = epochs * blocks + -(-rest // BLOCK)
        plan.append((i, row["source"], size, float(target), words, blocks, first_slot, slots))
        first_slot += slots
    sources = docs.sparkSession.createDataFrame(
        plan, "source_no int, _source string, source_size long, target double, words long, "
              "blocks long, first_slot long, slots long")
    docs = docs.join(F.broadcast(sources.select("source_no", "_source", "source_size", "target")),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    stream = docs.where("size > 0").select(
        "row", "source_no", "size",
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2).alias("order"))
    stream = running_total(stream, "source_no", "order", "size", "start", sum(r["rows"] for r in found))
    parts = stream.withColumn("block", F.explode(F.sequence(
        F.expr(f"start div {BLOCK}"), F.expr(f"(start + size - 1) div {BLOCK}")))).select(
        "source_no", "block", "row", "start",
        F.greatest("start", F.col("block") * BLOCK).alias("low"),
        F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK).alias("high"))

    slots = _slots(sources, first_slot)
    taken = slots.join(parts, ["source_no", "block"]).select(
        "slot", "row", (F.col("low") - F.col("start")).alias("first"),
        (F.least("high", F.col("until")) - F.col("start")).alias("last")).where("last > first")
    sums = taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    result = docs.join(sums, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return result.drop("source_no"), taken


def _slots(sources: DataFrame, count: int) -> DataFrame:
    """The schedule of `count` slots: slot, source_no, block, and the stream position to stop at."""
    bits = max(1, (count - 1).bit_length())
    chunk = 65_536
    positions = (
        sources.where("slots > 0")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {chunk}"))))
        .repartition("source_no", "_chunk")
        .withColumn("_position", F.explode(F.sequence(
            F.col("first_slot") + F.col("_chunk") * chunk,
            F.col("first_slot") + F.least("slots", (F.col("_chunk") + 1) * chunk) - 1))))
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("_position"), bits, "0")), 2, 10).cast("long")
    slots = positions.select(
        "source_no", "source_size", "words", "blocks", reversed_bits.alias("slot"),
        F.shiftleft(reversed_bits, 62 - bits).alias("order"), F.lit(1).alias("one"))
    slots = running_total(slots, "source_no", "order", "one", "rank", count)
    epoch = F.expr("rank div blocks")
    return slots.select(
        "slot", "source_no", F.expr("rank % blocks").alias("block"),
        (F.col("words") - epoch * F.col("source_size")).alias("until"))
