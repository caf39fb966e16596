"""Statistics, fingerprints, quality, tokens and personal data on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadledger.llm import fingerprints, personal_data, quality_classifier, quality_rules, tokens
from roadledger.llm.ragged_bpe import RaggedBpe
from roadledger.llm.statistics import with_statistics

VOCABULARIES = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t", "one", "a b c d", "a b c d e f a b c d e f", "x\n\nx\n y\nx", "# | <b> 50%", "ÀÉ ß\x0bq \x85 z",
       "word " * 3000, "It's  <|endoftext|>I'LL\n\n  İstanbul ΟΔΟΣ 日本 x́ 123 \xa0 end ", "same text", "same text"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("n_words", F.lit("old"))


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_a_plain_count(texts):
    for row in with_statistics(texts).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counted(ODD[row.doc_id] or "")


def test_statistics_leave_other_columns_alone(texts):
    found = with_statistics(texts.select("text", F.lit("mine").alias("_words"), F.lit(7).alias("_hashes"))).first()
    assert (found["_words"], found["_hashes"], found.n_words) == ("mine", 7, 0)


def test_fingerprints_estimate_shared_shingles(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 1200)]
    pairs = [(" ".join(words), " ".join(words[:keep] + [f"v{i}" for i in range(1200 - keep)])) for keep in (0, 600, 900, 1200)]
    pairs += [("", None), ("", "a"), ("a b", "a b")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    found = [r[0] for r in df.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert found == pytest.approx([0, 1 / 3, 0.6, 1, 1, 0, 1], abs=0.15)
    assert found[3:] == [1, 1, 0, 1]


def test_token_counts_and_ids_match_the_library(texts):
    counts, ids = (os.path.join(VOCABULARIES, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    rows = texts.select("doc_id", tokens.token_count(F.col("text"), counts).alias("n"),
                        tokens.token_ids(F.col("text"), ids, end=1).alias("ids")).collect()
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.n == len(Tokenizer.from_file(counts).encode(text, add_special_tokens=False).ids)
        expected = Tokenizer.from_file(ids).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 1]


RULES = RaggedBpe(os.path.join(VOCABULARIES, "word_bpe_49k.json"))
LIBRARY = Tokenizer.from_file(os.path.join(VOCABULARIES, "word_bpe_49k.json"))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aabcdehilnorst", min_size=1, max_size=40), min_size=1, max_size=20))
def test_batched_merges_match_one_by_one(words):
    ids, counts = RULES.encode([w.encode() for w in words])
    assert ids.tolist() == LIBRARY.encode(" ".join(words), add_special_tokens=False).ids
    assert counts.sum() == len(ids)


def test_base_spans():
    # Made-up personal data.
    text = "a@b.c_d@e.f 1.2.3.4 1.2.3.400 4111 1111 1111 1111 4111 1111 1111 1112 +1 (017) 555-7713, @x.y"
    spans = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert spans == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.base_spans("4111-1111-1111-1111") == [("card", 0, 19)]
    assert personal_data.base_spans("1" * 50_000 + "@" * 50_000) == []


def test_weak_supervision_finds_announced_secrets(spark):
    # Made-up access tokens; the plain number and the long word are not secret.
    secret = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    rows = [(i, f'text token = "{secret}" text') for i in range(40)]
    rows += [(100 + i, f"see /docs/page-number-{i}-of-the-guide here") for i in range(40)] + [(999, None), (999, "")]
    found = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in found}
    assert all(kinds[i] == ["secret"] for i in range(40))
    assert all(kinds[100 + i] == [] for i in range(40)) and kinds[999] == []


def test_long_tokens_are_found_and_hidden(spark):
    # Made-up access tokens of 400 characters.
    secret = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" * 10
    rows = [(i, f'text token = "{secret}" text') for i in range(40)]
    rows += [(100 + i, f"see /docs/page-number-{i}-of-the-guide here") for i in range(40)]
    rows += [(200, None), (201, "")]
    given = dict(rows)
    hidden = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in hidden.collect():
        assert row.text == ('text token = "[secret]" text' if row.doc_id < 100 else given[row.doc_id])


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fits(kind, match):
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


@settings(max_examples=3000, deadline=None)
@given(st.text(st.sampled_from("00125@@..--++ ()a_%é"), max_size=60))
def test_fixed_patterns_match_plain_expressions(text):
    found = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits(k, m[0])]
    assert personal_data.base_spans(text) == found


def test_long_numbers_and_many_addresses():
    # Made-up addresses and tokens.
    assert personal_data.base_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert personal_data.base_spans("9" * 5000 + ".1.1.1") == []
    text = "a@b.example 555 123 4567 " * 100_000
    base = personal_data.base_spans(text)
    assert len(base) == 100_000 and sum(1 for _ in personal_data.other_candidates(text, base)) == 100_000


def test_binomial_test_is_exact():
    assert quality_rules.binomial_at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.binomial_at_most(0, 100, 0.03) == pytest.approx(0.97**100)
    assert quality_rules.binomial_at_most(5, 5, 0.1) == 1


def test_cutoffs_need_enough_good_documents(spark):
    good, junk = "plain words make up this harmless line of text here", "bad*** words### make$$$ up&&& this*** line%%% of### text&&& right*** here$$$"
    rows = [(i, "en", good, 1) for i in range(1500)] + [(i, "de", good, 1) for i in range(30)] + [(0, None, junk, 0)]
    measured = with_statistics(spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int"))
    cutoffs = quality_rules.choose_cutoffs(measured, F.col("quality") == 1, F.col("lang"))
    assert cutoffs.by_rule["symbols_per_word"] == {"en": 0.1}
    asked = with_statistics(spark.createDataFrame([("en", good), ("en", junk), ("de", junk), (None, junk)], "lang string, text string"))
    assert [r[0] for r in asked.select(cutoffs.passes(F.col("lang"))).collect()] == [True, False, True, True]


def test_rule_ensemble_tells_held_out_documents_apart(spark):
    rng = np.random.default_rng(5)
    text = lambda bad: " ".join(f"w{i}" + "***" * bad for i in rng.integers(0, 10**4, rng.integers(20, 200)))
    rows = [(i, text(i % 4 == 0), int(i % 4 > 0)) for i in range(800)]
    df = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    model = quality_classifier.fit_rules(df.where("doc_id < 600"), "quality", "doc_id")
    scores = df.where("doc_id >= 600").select("quality", model.score().alias("s")).collect()
    assert all((r.s > 0.5) == r.quality for r in scores)
    assert quality_classifier.fit_rules(df.limit(0), "quality", "doc_id").intercept == 0


def test_a_word_table_is_emptied_only_when_idle():
    table = tokens.WordIds(os.path.join(VOCABULARIES, "word_bpe_49k.json"))
    with table.in_use():
        table.learn({"tea", "kilowatt"})
    first = table.tasks
    with table.in_use():
        assert set(table.known) == {"tea", "kilowatt"}
    table.forget(first)
    assert table.known
    table.forget(table.tasks)
    assert not table.known
