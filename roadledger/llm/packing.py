"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all pieces are then packed by a grouping
genetic algorithm.  A solution is a set of sequences, and crossover works on whole
sequences: a child inherits well-filled ones from one parent, drops the other parent's
sequences that hold the same pieces, and places what that displaces by best fit.

Pieces are dealt at random into groups of a few thousand, or of more if they are short, so
that the last sequence of a group, partly filled, is one of hundreds.  Groups pack almost as
densely as the whole but can be solved in parallel.  Several islands evolve each group apart and hand
their best solution to the next island between rounds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import saved
from .tokens import token_ids

#: Pieces solved together, and more if they fill fewer sequences than this; islands of each
#: group, rounds between migrations.
GROUP_PIECES = 4096
GROUP_SEQUENCES = 512
ISLANDS = 2
ROUNDS = 2
GENERATIONS = 6


def cut_documents(docs: DataFrame, text: str, vocabulary: str, end: int, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens: the columns of `docs` but the text, and the piece.

    Adds piece (from 0), start and length in tokens and ids (binary, little-endian unsigned
    32-bit).  Every text is followed by the id `end`, so an empty or null one has one token.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in {text, "piece", "start", "length", "ids"}]
    encoded = docs.select(*others, token_ids(F.col(text), vocabulary, end).alias("_ids"))
    tokens = F.expr("octet_length(_ids) div 4")

    def piece(number: Column) -> Column:
        start = number * capacity
        length = F.least(F.lit(capacity), tokens - start)
        return F.struct(
            number.cast("int").alias("piece"), start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            F.substring("_ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"))

    numbers = F.sequence(F.lit(0), F.expr(f"int((octet_length(_ids) div 4 - 1) div {capacity})"))
    return encoded.select(*others, F.inline(F.transform(numbers, piece)))


def with_ids(packed: DataFrame, docs: DataFrame, text: str, vocabulary: str, end: int) -> DataFrame:
    """`packed` pieces with the token `ids` that each puts into its sequence.

    Texts are tokenized again rather than their ids kept while packing, as ids take three times
    the room.  `docs` and `packed` share a column `document`, which is the same for
    equal texts only.  The places of one document are gathered, so no document may repeat without bound.
    """
    places = packed.groupBy("document").agg(F.collect_list(F.struct(*(c for c in packed.columns if c != "document"))).alias("_places"))
    texts = docs.groupBy("document").agg(F.first(text).alias("_text"))
    encoded = places.join(texts, "document").select("_places", token_ids(F.col("_text"), vocabulary, end).alias("_ids"))
    return encoded.select("_ids", F.inline("_places")).withColumn(
        "ids", F.substring("_ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))).drop("_ids")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with sequence_id and offset: where each lies among sequences of `capacity` tokens.

    Needs a column `length` from 1 to `capacity`.  Repeated rows are packed as often as they
    occur.  Offsets leave no gap.  Ids are unique, not consecutive.
    """
    rows = saved(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    small = rows.where(F.col("length") < capacity)
    count, total = small.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, min(-(-count // GROUP_PIECES), total // (GROUP_SEQUENCES * capacity)))
    problems = (
        small.groupBy(F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("group"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "_row")), asc=False).alias("items"))
        .select("group", F.col("items.length").alias("lengths"), F.col("items._row").alias("rows"))
        .withColumn("island", F.explode(F.lit(list(range(ISLANDS)))))
        .withColumn("elites", F.array().cast("array<array<int>>")))
    for number in range(ROUNDS):
        problems = problems.repartition(max(groups, 2), "group", "island").mapInPandas(
            lambda frames, number=number: _evolve(frames, capacity, number), problems.schema)
        if number < ROUNDS - 1:
            neighbours = F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))
            problems = (
                problems.withColumn("island", F.explode(F.array_distinct(neighbours)))
                .groupBy("group", "island")
                .agg(F.first("lengths").alias("lengths"), F.first("rows").alias("rows"),
                     F.flatten(F.collect_list("elites")).alias("elites"))
                .select("group", "lengths", "rows", "island", "elites"))
    best = problems.groupBy("group").agg(F.min_by(
        F.struct("rows", F.get("elites", 0).alias("places")),
        F.struct(F.array_max(F.get("elites", 0)), "island")).alias("best"))
    placed = best.select("group", F.inline(F.arrays_zip(
        F.col("best.rows").alias("_row"), F.col("best.places").alias("place"))))
    placed = placed.select("_row", (F.col("group") * 2**24 + F.col("place")).alias("sequence_id"))
    joined = rows.join(placed, "_row", "left").withColumn(
        "sequence_id", F.coalesce("sequence_id", -1 - F.col("_row")))
    before = W.partitionBy("sequence_id").orderBy("_row")
    return joined.withColumn("offset", F.sum("length").over(before) - F.col("length")).drop("_row")


def _evolve(frames: Iterator[pd.DataFrame], capacity: int, number: int) -> Iterator[pd.DataFrame]:
    """Some generations of every island; each row leaves with its best solution only."""
    for frame in frames:
        best = []
        for row in frame.itertuples():
            rng = np.random.default_rng([row.group, row.island, number])
            elites = [np.asarray(e) for e in row.elites]
            best.append([evolve(np.asarray(row.lengths), capacity, elites, rng)])
        yield frame.assign(elites=best)


def evolve(lengths: np.ndarray, capacity: int, elites: list[np.ndarray], rng: np.random.Generator,
           generations: int = GENERATIONS) -> np.ndarray:
    """Sequence number of each piece (lengths in falling order), from 0 without gaps.

    Stops as soon as no solution can have fewer sequences.
    """
    fewest = -(-int(lengths.sum()) // capacity)
    population = elites or [best_fit(lengths, capacity, np.arange(len(lengths)))]
    while len(population) < 4:
        noisy = lengths * rng.uniform(0.8, 1.0, len(lengths))
        population.append(best_fit(lengths, capacity, np.argsort(-noisy, kind="stable")))
        if population[0].max() + 1 <= fewest:
            break
    for _ in range(generations):
        population.sort(key=lambda p: _cost(p, lengths, capacity))
        if population[0].max() + 1 <= fewest:
            break
        mother, father = population[0], population[int(rng.integers(1, len(population)))]
        population[-1] = cross(mother, father, lengths, capacity, rng)
        population.append(cross(father, mother, lengths, capacity, rng))
        population = sorted(population, key=lambda p: _cost(p, lengths, capacity))[:4]
    return min(population, key=lambda p: _cost(p, lengths, capacity))


def _cost(places: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Sequences used; among equals, uneven filling is better, as it leaves room to close one."""
    fill = np.bincount(places, lengths) / capacity
    return len(fill), -float((fill**2).sum())


def cross(receiver: np.ndarray, giver: np.ndarray, lengths: np.ndarray, capacity: int,
          rng: np.random.Generator) -> np.ndarray:
    """Child of two solutions: full sequences of `giver`, then what fits of `receiver`."""
    fill = np.bincount(giver, lengths)
    given = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.5)
    injected = given[giver]
    broken = np.zeros(receiver.max() + 1, bool)
    broken[receiver[injected]] = True
    places = np.where(injected, giver, np.where(broken[receiver], -1, receiver + len(fill)))
    return best_fit(lengths, capacity, np.flatnonzero(places < 0), places)


def best_fit(lengths: np.ndarray, capacity: int, order: np.ndarray,
             places: np.ndarray | None = None) -> np.ndarray:
    """Put the pieces in `order` each where the least room is left, opening sequences as needed."""
    places = np.full(len(lengths), -1) if places is None else places.copy()
    used, dense = np.unique(places[places >= 0], return_inverse=True)
    places[places >= 0] = dense
    room = capacity - np.bincount(dense, lengths[places >= 0], len(used)).astype(int)
    free = sorted((int(r), i) for i, r in enumerate(room) if r)
    opened = len(used)
    for item in order.tolist():
        size = int(lengths[item])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            left, place = free.pop(at)
        else:
            left, place, opened = capacity, opened, opened + 1
        places[item] = place
        if left > size:
            insort(free, (left - size, place))
    return places
