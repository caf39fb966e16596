"""Near duplicates, packing, mixing, URL lists, fixity and the pipeline on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadledger.llm import fixity, mixing, near_duplicates, packing, url_lists


def exact_components(rows, percent=85, length=3):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("measure", [(85, 3), (80, 5)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, measure):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, "one two")]
    for family in range(4):
        words = [f"w{rng.randrange(10**5)}" for _ in range(120 * (family + 1))]
        for _ in range(25):
            copy = [w if rng.random() > 0.04 * rng.random() else "new" + w for w in words]
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(df, *measure).collect()}
    assert found == {i: (c, i == c) for i, c in exact_components(rows, *measure).items()}


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("lengths", [[], [4096], [1], [4096, 4095, 1, 1, 2048, 2048, 3000, 1096, 1000]])
def test_packing_is_tight_and_gapless(spark, lengths):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    placed = defaultdict(list)
    for r in packing.pack(df, 4096).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for own in placed.values() for _, n in own) == sorted(lengths)
    for own in placed.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 4096
    assert len(placed) == {0: 0, 1: 1, 9: 5}[len(lengths)]


def test_short_pieces_leave_one_sequence_partly_filled(spark):
    df = spark.range(40_000).select(F.lit(20).cast("long").alias("length"))
    assert packing.pack(df, 4096).select("sequence_id").distinct().count() == -(-40_000 // (4096 // 20))


def test_targets_respect_the_ceiling():
    assert mixing.source_targets([10, 100, 0], [3, 1, 2], 165, 2) == [20, 145, 0]
    assert mixing.source_targets([10], [1], 100, 2) == [20]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", i % 50 * 40) for i in range(600)] + [(600, "tiny", 1), (600, "tiny", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("target", F.lit("the caller's"))
    runs = [mixing.mix(df.repartition(n))[0].collect() for n in (2, 5)]
    assert sorted((r.doc_id, r.size, r.taken) for r in runs[0]) == sorted((r.doc_id, r.size, r.taken) for r in runs[1])
    taken = defaultdict(int)
    for r in runs[0]:
        assert r.taken <= 2 * r.size
        taken[r.source, r.target] += r.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())


def test_captures_meet_the_lists_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("ads", "Example.com", day(2), True), ("ads", "example.com", day(5), False), ("bad", "a.example.com", day(4), True),
         ("bad", None, day(1), True)], "list_name string, host string, changed_at timestamp, active boolean")
    captures = spark.createDataFrame(
        [(n, "http://u@A.example.com.:80/x", day(n)) for n in range(1, 7)] + [(7, "notexample.com", day(3)), (8, None, None)],
        "capture_id long, url string, fetched_at timestamp")
    found = {r.capture_id: r.blocked_by for r in url_lists.judge_captures(captures, changes).collect()}
    ads, bad = "ads: example.com", "bad: a.example.com"
    assert found == {1: [], 2: [ads], 3: [ads], 4: [ads, bad], 5: [bad], 6: [bad], 7: [], 8: []}


def test_audit_locates_damage(spark):
    rows = [(a, 30_000 * i, b"x" * i if i else None) for a in (1, 2) for i in range(60)]
    # A deliberately damaged copy: changed bytes, a lost record and one too many.
    copy = [(a, o, b"changed" if (a, o) == (1, 90_000) else c) for a, o, c in rows if (a, o) != (2, 600_000)] + [(2, 5, b"new")]
    original, replica = (spark.createDataFrame(r, "archive int, offset long, content binary") for r in (rows, copy))
    found = {(r.archive, r.offset): r.state for r in fixity.audit(original, replica).collect()}
    assert len(found) == 121
    assert {k: v for k, v in found.items() if v != "intact"} == {(1, 90_000): "damaged", (2, 600_000): "missing", (2, 5): "extra"}


def test_audit_pairs_records_of_one_offset(spark):
    columns = "archive int, offset long, content binary"
    original = spark.createDataFrame([(1, 0, b"a"), (1, 0, b"b"), (1, 0, b"c"), (1, 9, b"d")], columns)
    replica = spark.createDataFrame([(1, 0, b"b"), (1, 0, b"changed"), (1, 9, b"d")], columns)
    states = sorted((r.offset, r.state) for r in fixity.audit(original, replica).collect())
    assert states == [(0, "damaged"), (0, "intact"), (0, "missing"), (9, "intact")]


def test_pipeline_drops_a_copy_with_a_fifth_appended(spark, tmp_path):
    words = [f"w{i}" for i in range(600)]
    docs = spark.createDataFrame([(1, " ".join(words[:500])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()] == [1]


def test_pipeline_keeps_different_texts_of_one_id(spark, tmp_path):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, b + " more"), (3, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, a), (1, a), (2, b), (3, c)]


def test_pipeline_stages_leave_other_columns_alone(spark, tmp_path):
    rows = [(i, " ".join(f"{i}w{k}" for k in range(60)), "s", "mine", i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _number string, _copies long")
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= set(rows) and not kept.isEmpty()


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(100)) for _ in range(40)]
    # Made-up personal data.
    texts = [*clean, clean[0], clean[1] + " x", "too short", None, "same " * 50, clean[2][::-1] + " me@mail.example.com"]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        seen.append({r.doc_id for r in kept.collect()})
        assert kept.columns == docs.columns
    assert seen == [{*range(42), 45}, {*range(40), 45}, {*range(40), 45}]
    assert "[email]" in kept.where("doc_id = 45").first().text
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len({r.doc_id for r in packed}) <= 41
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in kept.collect()}
    for r in packed:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length]
