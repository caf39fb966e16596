"""Ranked search: the best documents for each item, by the terms they share.

The terms of all items form one automaton with a word boundary on both sides of each term.  It
reads every document's text once and counts the items' terms there, so the documents need no
index.  Rare terms weigh more than common ones, and long documents count for less.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
lower-cased.  A null text has no terms.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Items are searched in groups of at most so many pairs of an item and one of its terms (or of one
#: item).  What a task holds of the items is bounded by this; more items take more passes.
GROUP_PAIRS = 500_000
#: Scores that a task works out at a time.
CHUNK = 2_000_000

_BREAKS = bytes(i for i in range(128) if chr(i) not in string.ascii_letters + string.digits)
_FOLD = bytes.maketrans(string.ascii_uppercase.encode() + _BREAKS, string.ascii_lowercase.encode() + b" " * len(_BREAKS))


def folded(text: bytes | None) -> bytes:
    """A text in UTF-8 with A-Z in lower case and a space for every character between terms."""
    return (text or b"").translate(_FOLD)


def _groups(items: DataFrame) -> Iterator[dict]:
    """The terms of the items, by item, in groups that fit in a task."""
    group, pairs = {}, 0
    texts = items.groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    for item, texts in texts.toLocalIterator():
        terms = {term.decode() for text in texts for term in folded(text.encode()).split()}
        if group and pairs + len(terms) > GROUP_PAIRS:
            yield group
            group, pairs = {}, 0
        group[item] = terms
        pairs += len(terms)
    if group:
        yield group


def _count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document, its number of terms `n` and how often (`tf`) it holds which of `terms`."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].cast(pa.binary()):
                text = folded(text.as_py())
                sizes.append(len(text.split()))
                found.append(Counter(map(itemgetter(1), automaton.iter(f" {text.decode()} "))) if shared.value else {})
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())),
                pa.array((list(x.values()) for x in found), pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n long, terms array<int>, tf array<long>")


def _best(held: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The `k` best of (item, score, doc_id) for each item; of equal scores the smaller doc_id."""
    item, score, doc = held
    order = np.lexsort((doc, -score, item))
    item = item[order]
    first = np.flatnonzero(np.r_[True, item[1:] != item[:-1]]) if len(item) else np.zeros(0, int)
    rank = np.arange(len(item)) - np.repeat(first, np.diff(np.r_[first, len(item)]))
    kept = order[rank < k]
    return held[0][kept], score[kept], doc[kept]


def _rank_documents(counted: DataFrame, weights: np.ndarray, items: list[np.ndarray], n_items: int, k: int) -> DataFrame:
    """Each partition's `k` best documents for each item: `item`, `doc_id`, `score`.

    `weights` has the weight of each term, `items` the numbers of the items that have it.
    """
    sizes = np.array([len(x) for x in items], np.int64)
    shared = counted.sparkSession.sparkContext.broadcast((weights, sizes, np.cumsum(sizes) - sizes, np.concatenate(items)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sizes, starts, having = shared.value
        held = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(n_items, np.int64)
        for batch in batches:
            docs, m = (batch[c].to_numpy() for c in ("doc_id", "m"))
            row = np.repeat(np.arange(len(docs)), np.diff(batch["terms"].offsets.to_numpy()))
            term, tf = (batch[c].flatten().to_numpy() for c in ("terms", "tf"))
            part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
            ends = np.searchsorted(row, np.arange(len(docs) + 1))
            work = np.r_[0, np.cumsum(sizes[term])][ends]
            start = 0
            while start < len(docs):
                stop = max(start + 1, min(start + CHUNK // n_items, np.searchsorted(work, work[start] + CHUNK, "right") - 1))
                at = slice(ends[start], ends[stop])
                many = sizes[term[at]]
                within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                item = having[np.repeat(starts[term[at]], many) + within]
                scores = np.zeros((stop - start, n_items), np.int64)
                np.add.at(scores.ravel(), np.repeat(row[at] - start, many) * n_items + item, np.repeat(part[at], many))
                if len(scores) > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                doc, item = np.nonzero(scores >= least)
                new = item, scores[doc, item], docs[start + doc]
                held = _best(tuple(map(np.concatenate, zip(held, new, strict=True))), k)
                full = np.bincount(held[0], minlength=n_items) == k
                lowest = np.full(n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, held[0], held[1])
                least = np.where(full, np.maximum(least, lowest), least)
                start = stop
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held[0], held[2], held[1])], ["item", "doc_id", "score"])

    return counted.mapInArrow(score, "item long, doc_id long, score long")


def _search_group(docs: DataFrame, group: dict, k: int) -> DataFrame:
    spark = docs.sparkSession
    numbers: dict[str, list[int]] = {}
    for number, terms in enumerate(group.values()):
        for term in terms:
            numbers.setdefault(term, []).append(number)
    counted = saved(_count_terms(docs, list(numbers)))
    total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = F.col("count")
    weight = F.floor(1000 * F.log(F.lit(2.0 * total[0] + 2) / (2 * df + 1))).alias("weight")
    weights = np.zeros(len(numbers), np.int64)
    for term, value in counted.select(F.explode("terms").alias("term")).groupBy("term").count().select("term", weight).collect():
        weights[term] = value
    named = counted.where("doc_id is not null and size(terms) > 0").select(
        "doc_id", F.expr(f"10 + (90 * n * {total[0]}L) div {max(total[1], 1)}L").alias("m"), "terms", "tf")
    best = _rank_documents(named, weights, [np.array(x) for x in numbers.values()] or [np.zeros(0, int)], len(group), k)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(group)), "item long, item_id long")
    return saved(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents (`doc_id`, `text`) for every item (`item_id`, `text`), best first.

    Returns `item_id`, `rank` (from 1), `doc_id` and `score`.  Documents without a common term
    are left out, so an item can have fewer than `k`; equal scores are in the order of doc_id.
    Rows with one item_id, null included, are one item with the terms of all of them.  A document
    without a doc_id counts in the statistics but can't be named in a result.  Repeated documents
    are ranked each.
    """
    found = [_search_group(docs, group, k) for group in _groups(items.select(F.col("item_id").cast("long"), "text"))]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in found[1:]:
        found[0] = found[0].unionAll(more)
    return found[0]
