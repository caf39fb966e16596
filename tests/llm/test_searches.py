"""Lexical search, contamination and hard negatives against plain counts, on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadledger.llm import contamination, hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = np.random.default_rng(5)
WORDS = ["the", "The", "of", "Über", "é", "a1", "x-y", "日本", "tea", "TEA", "kilo", "watt"]


def made_up_text(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


ITEMS = [(1, made_up_text(15)), (2, "tea, kilo!"), (3, None), (4, ""), (5, "nowhere found"), (6, "of"),
         (None, "watt of the"), (2, "watt"), (6, "of")]
DOCS = [(i, made_up_text(int(n))) for i, n in enumerate(RNG.integers(1, 60, 40))]
DOCS += [(50, None), (51, ""), (52, "...!"), (53, "x " * 30_000 + ITEMS[0][1]), (54, ITEMS[0][1].upper()), (55, ITEMS[0][1]),
         (55, ITEMS[0][1]), (56, "the tea;kilo-watt"), (None, "tea " + ITEMS[0][1])]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("word", F.lit("clash"))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("doc_id", F.lit("clash"))


def ranked(k):
    counts = [Counter(terms(text)) for _, text in DOCS]
    n = sum(1 for c in counts if c)
    length = sum(sum(c.values()) for c in counts)
    held = Counter(t for c in counts for t in c)
    for item in {i for i, _ in ITEMS}:
        wanted = {t for i, text in ITEMS if i == item for t in terms(text)}
        scores = []
        for (doc, _), c in zip(DOCS, counts):
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("pairs, chunk", [(500_000, 2_000_000), (5, 7)])
def test_search_ranks_as_a_plain_count_does(docs, items, monkeypatch, pairs, chunk):
    monkeypatch.setattr(lexical_search, "GROUP_PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    found = [tuple(row) for row in lexical_search.search(docs, items, 4).collect()]
    assert Counter(found) == Counter(ranked(4))


def test_search_without_rows(docs, items):
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), items).count() == 0


def hits(text, length):
    found, named, own = set(), set(), terms(text)
    for item, passage in ITEMS:
        words = terms(passage)
        for i in range(max(len(words) - length + 1, 1) if words else 0):
            run = words[i:i + length]
            for k in range(len(own) - len(run) + 1):
                if own[k:k + len(run)] == run:
                    found |= set(range(k, k + len(run)))
                    named |= {str(item)} - {"None"}
    return len(own), len(found), tuple(sorted(named))


@pytest.mark.parametrize("rows", [500_000, 0])
def test_passages_match_a_plain_search(docs, items, monkeypatch, rows):
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", rows)
    found = [(row[0], row[1], row[2], tuple(row[3])) for row in contamination.contaminated(docs, items, 4).collect()]
    assert Counter(found) == Counter((doc, *hits(text, 4)) for doc, text in DOCS)


def test_no_passages_without_items_or_documents(docs, items):
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert {row.n_hit for row in contamination.contaminated(docs, items.limit(0)).collect()} == {0}


def test_words_may_lie_a_little_apart(spark):
    docs = spark.createDataFrame(
        [(1, "alpha beta gamma"), (2, "alpha or beta gamma"), (3, "alpha, and then much later beta gamma"), (4, "gamma beta alpha"), (5, "alpha gamma")],
        "doc_id long, text string")
    passages, _ = contamination.item_passages(spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"))
    rarest = contamination.rarest_words(docs, passages, most=3)
    index = contamination.index_words(docs, rarest)
    numbers = {row[0]: row[1] for row in docs.select(F.xxhash64("doc_id", "text"), "doc_id").collect()}
    for slack, expected in ((0, {1}), (1, {1, 2}), (5, {1, 2, 3, 4})):
        assert {numbers[row.document] for row in contamination.look_up(index, rarest, slack).collect()} == expected


def plain_negatives(rows, anchors):
    for a, label, vector in rows:
        if a in anchors:
            score = {i: sum(x * y for x, y in zip(v, vector)) for i, _, v in rows}
            order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
            for p in [r[0] for r in order if r[1] == label and r[0] != a][:3]:
                fit = [r[0] for r in order if r[1] != label and 30 * score[p] <= 100 * score[r[0]] <= 90 * score[p]]
                yield from ((a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:4], 1))


@pytest.mark.parametrize("width, block", [(64, 4096), (70, 50), (3, 4096)])
def test_hard_negatives_match_plain_scores(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    centres = RNG.normal(0, 60, (6, width))
    rows = [(i, int(RNG.integers(3)), [int(x) for x in centres[i % 6] + RNG.normal(0, 30, width)]) for i in range(300)]
    rows += [(i + 300, 1, rows[i][2]) for i in range(20)] + [(400, 2, [0] * width), (401, 2, [5])]
    odd = [(None, 1, [1]), (500, None, [1]), (501, 1, None), (502, 1, [1, None]), rows[7]]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").withColumn("lane", F.lit("clash"))
    anchors = {0, 7, 77, 300, 400, 401}
    found = hard_negatives.hard_negatives(df, F.col("id").isin(anchors), 3, 4)
    assert Counter(tuple(row) for row in found.collect()) == Counter(plain_negatives(rows, anchors))
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_intervals_hold_every_product_and_rule_most_pairs_out():
    rows = RNG.normal(0, 32, (500, 64)).astype(np.int64)
    rows[250:] = rows[:250] + RNG.normal(0, 4, (250, 64)).astype(np.int64)
    rotation = hard_negatives._rotation(64)
    low, high = hard_negatives._bounds(rows @ rotation, *hard_negatives._encode(rows, rotation))
    exact = rows @ rows.T
    assert ((low <= exact) & (exact <= high)).all()
    assert (high < 0.9 * np.diag(exact)[:, None]).mean() > 0.9
