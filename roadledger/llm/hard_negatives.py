"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is rotated and keeps one bit a dimension, with two numbers beside the code: the
vector's alignment with its code, and the length of the part that the code misses.  Counting
common bits then gives an estimate of an inner product, and the Cauchy-Schwarz inequality an
interval that is sure to hold the exact one.  Only pairs whose interval reaches into the wanted
range are scored on the whole vectors, in integers, so nothing is missed.

The rows are packed into blocks.  The anchors travel to the blocks, not the rows to the anchors,
and each meeting of two blocks returns its few best pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Rows, and anchors, of a block.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 512
#: The anchors are sent to at most so many lanes of blocks, or to one for every LANE_BLOCKS blocks.
LANES, LANE_BLOCKS = 256, 64
#: Anchors compared at a time, and pairs scored at a time.
STRIP, PAIRS = 64, 16_384
#: Bits that a component of an anchor is rounded to before bits are counted.
ANCHOR_BITS = 6

BLOCK = "ids binary, labels binary, vectors binary, codes binary, alignments binary, missed binary"


def _rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _packed_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _common_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits each code in `a` shares with each in `b`."""
    total = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T, strict=True):
        total += np.bitwise_count(x[:, None] & y)
    return total


def _encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The one-bit codes, each vector's alignment with its code, and the length that the code misses."""
    turned = vectors @ rotation
    alignments = np.abs(turned).mean(axis=1)
    missed = np.linalg.norm(turned - np.where(turned > 0, 1, -1) * alignments[:, None], axis=1)
    return _packed_bits(turned > 0), alignments, missed


def _bounds(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval that holds the inner product of each rotated anchor and each coded row.

    A row is alignment * code + rest, the rest being at right angles to its code.  So the product is
    alignment * <anchor, code>, give or take the anchor's part beyond the code times the rest.
    """
    width = anchors.shape[1]
    low = anchors.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(anchors, axis=1, keepdims=True) / (2**ANCHOR_BITS - 1), 1e-9)
    level = np.rint((anchors - low) / step).astype(np.int64)
    error = np.abs(anchors - low - step * level).sum(axis=1, keepdims=True)
    inside = sum(_common_bits(_packed_bits(level >> bit & 1), codes) << bit for bit in range(ANCHOR_BITS))
    set_bits = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    with_code = 2 * (low * set_bits + step * inside) - (low * width + step * level.sum(axis=1, keepdims=True))
    squared = (anchors**2).sum(axis=1, keepdims=True)
    beyond = np.sqrt(np.maximum(squared - np.maximum(np.abs(with_code) - error, 0)**2 / width, 0))
    lengths = np.sqrt(missed**2 + alignments**2 * width)
    margin = alignments * error + beyond * missed + 1e-9 * np.sqrt(squared) * lengths + 1e-6
    return with_code * alignments - margin, with_code * alignments + margin


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Of each row; minus infinity if it has fewer."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k, None]


def _scores(anchors: np.ndarray, rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The exact inner products of the given pairs."""
    out = np.zeros(len(pairs[0]), np.int64)
    for i in range(0, len(out), PAIRS):
        at = slice(i, i + PAIRS)
        out[at] = np.einsum("ij,ij->i", anchors[pairs[0][at]], rows[pairs[1][at]])
    return out


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the `k` highest scores of each group are; of equal ones the smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < k]


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """`rows` (id, label, vector) packed into blocks of `size` rows at most, with their codes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(width)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = np.zeros((part.num_rows, width), np.int64)
                lengths = np.diff(part["vector"].offsets.to_numpy())
                vectors[np.arange(width) < lengths[:, None]] = part["vector"].flatten().to_numpy()
                columns = part["id"].to_numpy(), part["label"].to_numpy(), vectors, *_encode(vectors, rotation)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in columns], [c.split()[0] for c in BLOCK.split(", ")])

    return saved(rows.mapInArrow(pack, BLOCK))


def _meet(blocks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every block of rows beside every block of anchors."""
    count = blocks.count()
    lanes = max(1, min(count, max(LANES, count // LANE_BLOCKS)))
    rows = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    anchors = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns))
    return rows.join(anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))), "lane").drop("lane")


def _read(row: dict, name: str, kind: type, width: int = 0) -> np.ndarray:
    values = np.frombuffer(row[name], kind)
    return values.reshape(-1, width) if width else values


def _strips(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """For some anchors at a time and a block: both sides' ids, labels and vectors, the bounds, the pair of blocks."""
    rotation = _rotation(width)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            coded = _read(row, "codes", np.uint64, width // 64), _read(row, "alignments", float), _read(row, "missed", float)
            block = _read(row, "ids", np.int64), _read(row, "labels", np.int64), _read(row, "vectors", np.int64, width)
            anchors = [_read(row, f"anchor_{c}", np.int64, w) for c, w in (("ids", 0), ("labels", 0), ("vectors", width))]
            for start in range(0, len(anchors[0]), STRIP):
                at = slice(start, start + STRIP)
                strip = [x[at] for x in anchors]
                yield strip, block, _bounds(strip[2] @ rotation, *coded), row, at


def find_positives(blocks: DataFrame, anchors: DataFrame, width: int, k: int) -> DataFrame:
    """The `k` other rows of the same label that score highest with each anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, labels, vectors), (row_ids, row_labels, rows), (low, high), _, _ in _strips(batches, width):
            same = (labels[:, None] == row_labels) & (ids[:, None] != row_ids)
            least = _kth_largest(np.where(same, low, -np.inf), k)
            pairs = np.nonzero(same & (high >= least))
            score = _scores(vectors, rows, pairs)
            best = _first(pairs[0], score, row_ids[pairs[1]], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[best]) for x in (ids[pairs[0]], row_ids[pairs[1]], score)], ["anchor_id", "positive_id", "positive_score"])

    found = _meet(blocks, anchors).mapInArrow(find, "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("turn", rank).where(F.col("turn") <= k)


def find_negatives(blocks: DataFrame, anchors: DataFrame, width: int, k: int, low_percent: int, high_percent: int) -> DataFrame:
    """The `k` highest-scoring rows of other labels inside each positive's range.

    The blocks of anchors have one row for each anchor and positive; `scores` holds the positives' scores.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, labels, vectors), (row_ids, row_labels, rows), (low, high), row, at in _strips(batches, width):
            positive_ids, scores = (_read(row, f"anchor_{c}", np.int64)[at] for c in ("positives", "scores"))
            floor, ceiling = -(-low_percent * scores // 100)[:, None], (high_percent * scores // 100)[:, None]
            other = labels[:, None] != row_labels
            sure = other & (low >= floor) & (high <= ceiling)
            least = np.maximum(_kth_largest(np.where(sure, low, -np.inf), k), floor)
            pairs = np.nonzero(other & (high >= least) & (low <= ceiling))
            score = _scores(vectors, rows, pairs)
            within = (score >= floor[pairs[0], 0]) & (score <= ceiling[pairs[0], 0])
            anchor, found, score = pairs[0][within], pairs[1][within], score[within]
            best = _first(anchor, score, row_ids[found], k)
            anchor, found, score = anchor[best], found[best], score[best]
            columns = ids[anchor], positive_ids[anchor], scores[anchor], row_ids[found], score
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _meet(blocks, anchors).mapInArrow(find, ", ".join(f"{name} long" for name in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _with_positives(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of anchors that also hold the positive of each row and its score."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ANCHORS):
                part = batch.slice(start, BLOCK_ANCHORS)
                vectors = np.zeros((part.num_rows, width), np.int64)
                vectors[np.arange(width) < np.diff(part["vector"].offsets.to_numpy())[:, None]] = part["vector"].flatten().to_numpy()
                columns = [part[c].to_numpy() for c in ("id", "label", "positive_id", "positive_score")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (*columns, vectors)],
                    ["ids", "labels", "positives", "scores", "vectors"])

    return saved(rows.mapInArrow(pack, "ids binary, labels binary, positives binary, scores binary, vectors binary"))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives.

    `rows` has `id` (long), `label` (long) and `vector` (array of long); `is_anchor` picks the
    anchors by `id`.  A score is the inner product with the anchor.  Positives are the highest
    scoring other rows of the anchor's label.  Negatives are the highest scoring rows of other
    labels whose score is between `low_percent` and `high_percent` of the positive's; of equal
    scores the smaller id comes first.

    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.  Rows with a null id, label, vector or component take no part.  Of rows that
    share an id the one with the smallest label and vector counts.  A shorter vector is filled up with zeros.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = saved(
        rows.where(F.coalesce(whole, F.lit(False))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        .select(F.col("id").cast("long"), F.col("row.label").cast("long").alias("label"), F.col("row.vector").cast("array<long>").alias("vector")))
    width = -(-max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1) // 64) * 64
    blocks = _blocks(rows, BLOCK_ROWS, width)
    anchors = saved(rows.where(is_anchor))
    few = max(1, anchors.count() // BLOCK_ANCHORS)
    found = saved(find_positives(blocks, _blocks(anchors.repartition(few), BLOCK_ANCHORS, width), width, positives))
    pairs = found.join(anchors, F.col("anchor_id") == F.col("id")).select("id", "label", "vector", "positive_id", "positive_score")
    held = _with_positives(pairs.repartition(few), width)
    return find_negatives(blocks, held, width, negatives, low_percent, high_percent).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
