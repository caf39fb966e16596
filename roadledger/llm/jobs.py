"""One function `(spark, data_dir) -> DataFrame` per job, over tables stored as `<name>.parquet`.

The vocabulary files of the tokenizing jobs come from the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    contamination, hard_negatives, lexical_search, mixing, near_duplicates, packing, personal_data,
    quality_classifier, quality_rules, tokens)
from .statistics import with_statistics, words
from .storage import saved

SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.cut_documents(
        documents(spark, data_dir).select("doc_id", "text"), "text",
        vocabulary("word_bpe_49k.json"), DOCUMENT_END, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = documents(spark, data_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        tokens.token_count(text, vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled four fifths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = saved(with_statistics(documents(spark, data_dir).select("doc_id", "text")).drop("text"))
    training = measured.join(labels(spark, data_dir), "doc_id").where(~held_out)
    score = quality_classifier.fit_rules(training, "quality", "doc_id").score()
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.with_spans(documents(spark, data_dir).select("doc_id", "text"))
    kinds = personal_data.BASE_KINDS
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(_count(spans, kind) for kind in kinds),
        F.sha2(_digest(base), 256).alias("base_sha256"), _digest(spans).alias("spans"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 3, 1, 2 takes."""
    sized = documents(spark, data_dir).select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mixing.mix(sized)[0].select("doc_id", "size", "source_size", "target", "taken", "source")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one is kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    measured = saved(with_statistics(documents(spark, data_dir).select("doc_id", "text", "lang")).drop("text"))
    cutoffs = quality_rules.choose_cutoffs(
        measured.join(labels(spark, data_dir), "doc_id"), F.col("quality") == 1, F.col("lang"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"),
        (~quality_rules.base_failed() & cutoffs.passes(F.col("lang"))).alias("kept"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.search(documents(spark, data_dir), benchmark(spark, data_dir))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten words in a row of a benchmark item, and of which items."""
    found = contamination.contaminated(documents(spark, data_dir), benchmark(spark, data_dir))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Components become integers of 1/256.  Every seventh row gets the next label, so that some
    near neighbours are of another label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whole).select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)
