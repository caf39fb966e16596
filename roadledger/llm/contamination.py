"""Passages of test items inside training documents, found with a positional inverted index.

A passage is a run of consecutive words of an item.  For each passage its rarest words are looked
up.  The index stores where the documents have those words.  The list of the rarest word gives the
places where the passage may begin, and the lists of the other words, shifted by their place in
the passage, thin them out.  What is left is compared with the text word by word.

Words are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
lower-cased.  A null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Tables of at most so many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The words of a text, in order."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def _tokens(docs: DataFrame) -> DataFrame:
    """Every word of every document with its position, from 1."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("document"), F.posexplode(words(F.col("text"))).alias("position", "word")
    ).withColumn("position", F.col("position") + 1)


def item_passages(items: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """The different passages of the items (`passage`, `words`), and which items have them (`passage`, `item_id`).

    A passage is any run of `length` consecutive words.  An item with fewer words is one passage.
    """
    item = items.select("item_id", words(F.col("text")).alias("all")).where("size(all) > 0")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1))))
    runs = saved(item.withColumn("first", first).select("item_id", F.slice("all", F.col("first"), length).alias("words")))
    passages = saved(runs.select("words").distinct().withColumn("passage", F.monotonically_increasing_id()))
    return passages, saved(runs.join(passages, "words").select("passage", "item_id").distinct())


def rarest_words(docs: DataFrame, passages: DataFrame, most: int = 2) -> DataFrame:
    """The `most` rarest words of each passage that the documents may hold.

    Returns `passage`, `word`, `shift` (its place in the passage, from 0) and `turn` (1 is the rarest).
    Passages with a word that no document has are left out.
    """
    placed = passages.select("passage", F.posexplode("words").alias("shift", "word")).groupBy("passage", "word").agg(
        F.min("shift").alias("shift"))
    vocabulary = placed.select("word").distinct()
    held = _tokens(docs).join(_small(vocabulary), "word", "left_semi").groupBy("word").count()
    of_passage = Window.partitionBy("passage")
    return (
        placed.join(held, "word", "left")
        .withColumn("known", F.count("count").over(of_passage) == F.count("word").over(of_passage))
        .withColumn("turn", F.row_number().over(of_passage.orderBy("count", "word")))
        .where(F.col("known") & (F.col("turn") <= most)).select("passage", "word", "shift", "turn"))


def index_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The stored index: `document`, `position` and `word`, for each place of a word of `vocabulary`."""
    return saved(_tokens(docs).join(_small(vocabulary.select("word").distinct()), "word"))


def look_up(index: DataFrame, rarest: DataFrame, slack: int = 0) -> DataFrame:
    """Where passages may begin: `document`, `passage`, `start`.

    All looked-up words of the passage lie at their place after `start`, or at most `slack` words
    away from it.  With a slack these are the proximity matches; without one, phrase candidates.
    """
    first = _small(rarest.where("turn = 1").select("word", "passage", "shift"))
    found = index.join(first, "word").select("document", "passage", (F.col("position") - F.col("shift")).alias("start"))
    most = rarest.agg(F.max("turn")).first()[0] or 0
    block = 2 * slack + 1
    for turn in range(2, most + 1):
        nth = rarest.where(F.col("turn") == turn).select("passage", "word", "shift")
        wanted = found.join(_small(nth), "passage", "left").withColumn("due", F.col("start") + F.col("shift"))
        near = F.sequence(F.floor((F.col("due") - slack) / block), F.floor((F.col("due") + slack) / block))
        wanted_in = wanted.where("word is not null").withColumn("block", F.explode(near))
        places = index.withColumn("block", F.floor(F.col("position") / block))
        met = wanted_in.join(places, ["document", "word", "block"]).where(F.abs(F.col("position") - F.col("due")) <= slack)
        found = met.select("document", "passage", "start").unionAll(
            wanted.where("word is null").select("document", "passage", "start"))
        found = found.distinct() if slack else found
    return found.where(F.col("start") > -slack)


def _covered(spans: Column) -> Column:
    """How many words lie in one of the sorted `spans` (start, stop) or more."""
    state = F.struct(F.lit(0).alias("n"), F.lit(1).alias("next"))
    return F.aggregate(spans, state, lambda at, s: F.struct(
        (at["n"] + F.greatest(s["stop"] - F.greatest(at["next"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(at["next"], s["stop"]).alias("next")), lambda at: at["n"])


def contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of every document (`doc_id`, `text`) repeats passages of test items (`item_id`, `text`).

    Returns one row per document, repeated ones included: `doc_id`, `n_words`, `n_hit` (words inside
    a passage) and `items`, the ids of the items with such a passage, as sorted texts.  Items with a
    null id can match words but can't be named.
    """
    docs = docs.select("doc_id", "text")
    passages, membership = item_passages(items, length)
    rarest = saved(rarest_words(docs, passages))
    index = index_words(docs, rarest)
    places = look_up(index, rarest).join(_small(passages), "passage").groupBy("document").agg(
        F.collect_list(F.struct("start", "passage", "words")).alias("places"))
    all_words, place = F.col("all"), F.col("places")
    true = F.filter(place, lambda p: F.slice(all_words, p["start"], F.size(p["words"])) == p["words"])
    spans = F.sort_array(F.transform("true", lambda p: F.struct(
        p["start"].alias("start"), (p["start"] + F.size(p["words"])).alias("stop"))))
    checked = saved(
        docs.withColumn("document", F.xxhash64("doc_id", "text")).join(places, "document", "left")
        .withColumn("all", words(F.col("text"))).withColumn("true", F.coalesce(true, F.array()))
        .select("doc_id", F.size("all").cast("long").alias("n_words"), _covered(spans).cast("long").alias("n_hit"),
                F.array_distinct(F.transform("true", lambda p: p["passage"])).alias("passages"))
        .withColumn("row", F.monotonically_increasing_id()))
    named = checked.select("row", F.explode("passages").alias("passage")).join(_small(membership), "passage").groupBy(
        "row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return checked.join(named, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
