"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  `run` writes the result of
every stage as Parquet to the session's checkpoint folder and reads it back for the next.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm import jobs, mixing, near_duplicates, packing, personal_data, quality_rules
from roadledger.llm.statistics import COUNTS, with_statistics, words
from roadledger.llm.storage import saved, shared_folder

#: Near copies share at least this percentage of their shingles of so many words.
COPY_PERCENT, SHINGLE_WORDS = 80, 5


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def own_columns(stage: Stage) -> Stage:
    """`stage`, with columns that begin with an underscore, as its helper columns do, renamed while it runs."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"own{c}" for c in docs.columns if c.startswith("_")}
        kept = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return kept.withColumnsRenamed({other: c for c, other in names.items()})

    return apart


@own_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    document = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document")
    measured = saved(with_statistics(docs.select("doc_id", "text", "lang", document)).drop("text"))
    cutoffs = quality_rules.choose_cutoffs(
        measured.join(jobs.labels(spark, sf_dir), "doc_id"), F.col("quality") == 1, F.col("lang"))
    good = measured.where(~quality_rules.base_failed() & cutoffs.passes(F.col("lang"))).select("_document")
    return docs.select("*", document).join(good, "_document", "left_semi").select(docs.columns)


@own_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; different texts of one doc_id count apart."""
    known = docs.where("doc_id is not null").withColumn("_number", F.col("doc_id"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest")
    texts = known.select("doc_id", digest).distinct()
    if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Numbers rise with doc_id, so that the smallest one of a group is still kept.
        numbers = saved(texts.orderBy("doc_id", "_digest").withColumn("_number", F.monotonically_increasing_id()))
        known = known.drop("_number").select("*", digest).join(numbers, ["doc_id", "_digest"])
    marked = near_duplicates.near_duplicates(
        known.select(F.col("_number").alias("doc_id"), "text"), COPY_PERCENT, SHINGLE_WORDS)
    kept = marked.where("kept").select(F.col("doc_id").alias("_number")).distinct()
    known = known.join(kept, "_number", "left_semi").dropDuplicates(["_number"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))


@own_columns
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


@own_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights."""
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    copies = F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(1))
    taken = mixing.mix(sized)[0].groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).alias("_copies"))
    return (docs.join(taken.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place in a training sequence of each piece of each document, and its token ids."""
    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    docs = docs.select("doc_id", "text", F.sha2(F.concat_ws(":", "doc_id", "text"), 256).alias("document"))
    pieces = packing.cut_documents(docs, "text", vocabulary, jobs.DOCUMENT_END, jobs.SEQUENCE_TOKENS).drop("ids")
    return packing.with_ids(packing.pack(pieces, jobs.SEQUENCE_TOKENS), docs, "text", vocabulary, jobs.DOCUMENT_END)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`."""
    docs = jobs.documents(spark, sf_dir)
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
