"""Near-duplicate documents by shingle overlap, with every link confirmed on full sets.

1. Each text becomes the set of its distinct shingles: runs of three words, or as many as asked.  Texts with equal sets
   are represented by one of them.
2. MinHash bands bring candidates together.  Within a band, odd sketches compare them:
   the minima of a one-permutation MinHash are folded into a parity bitmap, and the number
   of differing bits of two bitmaps estimates a high similarity closely.  Candidates that
   come near the threshold form families.
3. Members of a family are compared on their full sets, and the confirmed links give the
   components.

Bands and families of any size are compared in blocks, each pair of blocks by one task, and
each task returns only as many links as connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import ceil, expm1, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.operators.components import components

from .statistics import words
from .storage import saved

#: A band is the combined minimum of BAND_ROWS hashes.  There are as many bands as it takes
#: for two texts at the threshold to share none of them with a probability of MISSED at most.
BAND_ROWS, MISSED = 3, 2e-6
#: Minima folded into a sketch, and its bits.
SAMPLES, SKETCH_BITS = 1024, 2048
#: Sketches may miss the true similarity by this many standard deviations.
DEVIATIONS = 4.1
#: And by this many minima, which matters for short texts.
SLACK = 2
#: Rows compared in one block.
BLOCK_ROWS = 1024

SIGNATURE = pa.struct([
    ("n_shingles", pa.int64()), ("digest", pa.binary()), ("sampled", pa.int32()),
    ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
SIGNATURE_TYPE = ("struct<n_shingles: bigint, digest: binary, sampled: int, "
                  "bands: array<bigint>, sketch: binary>")


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text with A-Z in lower case; other letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(words(F.translate(text, upper, upper.lower())), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_count(threshold: float) -> int:
    """Bands needed to bring texts of this similarity together."""
    return ceil(log(MISSED) / log(1 - min(threshold, 0.99) ** BAND_ROWS))


def margin(threshold: float) -> float:
    """How far below the threshold the sketches of two texts at the threshold may put them."""
    apart = 2 * (1 - threshold) * SAMPLES
    folded = SKETCH_BITS / 4 * expm1(4 * apart / SKETCH_BITS) - apart
    return DEVIATIONS * sqrt(threshold * (1 - threshold) / SAMPLES + folded / (2 * SAMPLES) ** 2)


def shingles(hashes: np.ndarray, length: int = 3) -> np.ndarray:
    """Sorted distinct shingles of `length` words; a text of fewer words is one shingle."""
    h = hashes.astype(np.int64).view(np.uint64)
    if not len(h):
        return h
    if len(h) < length:
        h = np.r_[h, np.arange(length - len(h), dtype=np.uint64)]
    count = len(h) - length + 1
    mixed = _mix(h[:count])
    for k in range(1, length):
        mixed = _mix(mixed + h[k:k + count])
    return np.unique(mixed)


def _signature(hashes: np.ndarray, factors: np.ndarray, length: int) -> dict:
    found = shingles(hashes, length)
    if not len(found):
        return {"n_shingles": 0, "digest": b"", "sampled": 0, "bands": [], "sketch": b""}
    lowest = np.array([(found * f).min() for f in factors]).reshape(-1, BAND_ROWS)
    band = np.arange(len(lowest), dtype=np.uint64)
    for column in lowest.T:
        band = _mix(band + column)
    bins = found >> np.uint64(64 - SAMPLES.bit_length() + 1)
    minima = found[np.r_[True, bins[1:] != bins[:-1]]]
    odd = np.bincount(_mix(minima) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return {"n_shingles": len(found), "digest": blake2b(found.tobytes(), digest_size=16).digest(),
            "sampled": len(minima), "bands": band.view(np.int64), "sketch": np.packbits(odd.astype(bool)).tobytes()}


def _arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow list column as numpy arrays."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    for end in ends.tolist():
        yield values[start:end]
        start = end


def signatures(text: Column, length: int, bands: int) -> Column:
    """Shingle count, digest of the set, MinHash bands and odd sketch of a text."""
    def run(hashes: pa.Array) -> pa.Array:
        factors = np.random.default_rng(1).integers(0, 2**63, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return pa.array([_signature(h, factors, length) for h in _arrays(hashes)], SIGNATURE)

    return F.arrow_udf(run, SIGNATURE_TYPE)(word_hashes(text))


def shingle_sets(text: Column, length: int) -> Column:
    """Sorted distinct shingles of a text."""
    def run(hashes: pa.Array) -> pa.Array:
        return pa.array([shingles(h, length).view(np.int64) for h in _arrays(hashes)], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<bigint>")(word_hashes(text))


def near_duplicates(docs: DataFrame, percent: int = 85, length: int = 3) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    Two documents are linked if their common shingles of `length` words are at least `percent`
    of all their shingles; a component is what links connect, named by its smallest doc_id, whose document
    is kept.  A text without words has no shingles and stays alone.  Rows with the same doc_id
    are in one component.  A null doc_id has a null component and is kept.
    """
    texts = docs.select("doc_id", "text")
    marked = saved(texts.select("doc_id", signatures(F.col("text"), length, band_count(percent / 100)).alias("s")).select("doc_id", "s.*"))
    sets = saved(
        marked.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
            F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "sampled", "bands", "sketch"))))
    families = components(_near_links(sets, percent / 100))
    links = _confirmed_links(texts, families, percent, length)
    found = components(links).withColumnRenamed("node", "id")
    names = sets.select("digest", "id").join(found, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    result = marked.select("doc_id", "n_shingles", "digest").join(names, "digest", "left")
    result = result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """`members` with `block_pair`: groups of over two blocks meet block by block."""
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.when(F.col("_n") <= 2 * BLOCK_ROWS, 1).otherwise(F.ceil(F.col("_n") / BLOCK_ROWS)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("_blocks")).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda b: (b != F.col("_own")) | (F.col("_blocks") == 1)),
        lambda b: F.least(b, F.col("_own")) * F.col("_blocks") + F.greatest(b, F.col("_own")))
    return (members.join(sizes, group).withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("block_pair", F.explode(pairs)).drop("_n", "_blocks", "_own"))


def _by_group(df: DataFrame, group: str, links: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct links (a, b) that `links` finds among the rows of each group and pair of blocks."""
    keys = [group, "block_pair"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches, keys):
            a, b = links(table)
            if len(a):
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    dealt = df.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def _tables(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by `keys`."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        changed[0] = last is not None and last != tuple(c[0] for c in columns)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        last = tuple(c[-1] for c in columns)
        start = 0
        for at in np.flatnonzero(changed).tolist():
            if at > start:
                waiting.append(pa.Table.from_batches([batch.slice(start, at - start)]))
            yield pa.concat_tables(waiting).combine_chunks()
            waiting, start = [], at
        waiting.append(pa.Table.from_batches([batch.slice(start)]))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def connect(count: int, row: Callable[[int], np.ndarray], order: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect `count` items as all their links would.

    `row(i)` tells which items are linked to item i.  Rows are computed in `order`, those
    outside the largest component first, until all items without one are in one component:
    every link across components has then been seen.
    """
    label = np.arange(count)
    left = order
    links = []
    while (label[left] != label[left[0]]).any():
        outside = label[left] != np.bincount(label).argmax()
        i = int(left[outside.argmax() if links else 0])
        links += _join(i, row(i), label)
        left = left[left != i]
    return links


def _join(i: int, linked: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """Merge the components of the items linked to `i`, and return one link for each."""
    others = np.flatnonzero(linked & (label != label[i]))
    if not len(others):
        return []
    labels, first = np.unique(label[others], return_index=True)
    label[np.isin(label, labels)] = label[i]
    return [(i, int(j)) for j in others[first]]


def _near_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links between sets of one band whose sketches come near the threshold."""
    members = _in_blocks(sets.select("id", F.explode("bands").alias("band")), "band")
    members = members.join(sets.select("id", "n_shingles", "sampled", "sketch"), "id")
    lowest = threshold - margin(threshold)

    def near(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes, sampled = (table[c].to_numpy() for c in ("id", "n_shingles", "sampled"))
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)

        def filled(count: np.ndarray) -> np.ndarray:
            """Bins that a set of `count` shingles is expected to fill."""
            return -SAMPLES * np.expm1(count * np.log1p(-1 / SAMPLES))

        def row(i: int) -> np.ndarray:
            unequal = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
            apart = -SKETCH_BITS / 2 * np.log1p(-np.minimum(2 * unequal / SKETCH_BITS, 0.999))
            both = sampled + sampled[i]
            union = both * filled((sizes + sizes[i]) / (1 + threshold)) / (filled(sizes) + filled(sizes[i]))
            return (both - apart) / 2 + SLACK >= lowest * union

        links = np.array(connect(len(ids), row, np.arange(len(ids))), int).reshape(-1, 2)
        return ids[links[:, 0]], ids[links[:, 1]]

    return _by_group(members, "band", near)


def _confirmed_links(texts: DataFrame, families: DataFrame, percent: int, length: int) -> DataFrame:
    """Links within families that hold on the full sets."""
    members = _in_blocks(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "family")
    full = (texts.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
            .select(F.col("doc_id").alias("id"), shingle_sets(F.col("text"), length).alias("shingles")).distinct())
    members = members.join(full, "id")

    def linked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        lists = table["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        distinct, codes, counts = np.unique(
            lists.flatten().to_numpy(), return_inverse=True, return_counts=True)

        def row(i: int) -> np.ndarray:
            own = np.zeros(len(distinct), np.int64)
            own[codes[starts[i]:starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(own[codes], starts)
            return 100 * common >= percent * (sizes + sizes[i] - common)

        central = np.add.reduceat(counts[codes], starts) / sizes
        links = np.array(connect(len(ids), row, np.argsort(-central, kind="stable")), int).reshape(-1, 2)
        return ids[links[:, 0]], ids[links[:, 1]]

    return _by_group(members, "family", linked)
