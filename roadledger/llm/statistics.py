"""Statistics of a text, as built-in Spark functions.

Words are runs of characters other than space and the ASCII controls from tab to
carriage return.  A null text counts as an empty one, whose statistics are all 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words of a window that counts as repeated when the text holds it twice.
WINDOW = 5

COUNTS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
    "n_repeat_words", "n_upper",
)


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def with_windows(df: DataFrame, hashes: str, out: str) -> DataFrame:
    """`df` with column `out`: a hash of every five neighbours in the array `hashes`.

    Built from pairs, then pairs of pairs: three short steps per element instead
    of five look-ups.  Arrays of fewer than five elements give an empty array.
    """
    def joined(left: str, right: str, shift: int) -> Column:
        size = F.greatest(F.size(right) - shift, F.lit(0))
        return F.zip_with(F.slice(left, 1, size), F.slice(right, shift + 1, size),
                          lambda a, b: F.xxhash64(a, b))

    df = df.withColumn("_pairs", joined(hashes, hashes, 1))
    df = df.withColumn("_fours", joined("_pairs", "_pairs", 2))
    return df.withColumn(out, joined("_fours", hashes, 4)).drop("_pairs", "_fours")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the columns of COUNTS (long), replacing columns of those names.

    `n_repeat_words` counts the words inside windows of five words that the text
    holds twice or more, the first occurrence included.  `n_dup_lines` counts the
    lines with a word that equal an earlier line.
    """
    # Columns of the steps below begin with an underscore; the caller's wait under other names.
    own = {c: f"own{c}" if c.startswith("_") else c for c in docs.columns}
    columns, text = docs.columns, own.get(text, text)
    docs = docs.withColumnsRenamed(own)
    value = F.coalesce(F.col(text), F.lit(""))
    steps = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(value, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "_chars": F.length(value),
        "_symbols": F.regexp_count(value, F.lit(SYMBOLS)),
        "_upper": F.regexp_count(value, F.lit(r"\p{Lu}")),
    })
    steps = steps.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    steps = with_windows(steps, "_hashes", "_windows")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    steps = steps.withColumn("_placed", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    placed = F.col("_placed")
    steps = steps.withColumn("_starts", F.sort_array(F.transform(
        F.filter(placed, lambda p, j: (
            F.coalesce(F.get(placed, j - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(placed, j + 1)["h"] == p["h"], F.lit(False)))),
        lambda p: p["i"])))
    starts = F.col("_starts")
    covered = F.aggregate(
        F.transform(starts, lambda s, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    counts = {
        "n_chars": F.col("_chars"),
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_upper": F.col("_upper"),
    }
    kept = [F.col(f"`{own[c]}`").alias(c) for c in columns if c not in counts]
    return steps.select(*kept, *(c.cast("long").alias(name) for name, c in counts.items()))
