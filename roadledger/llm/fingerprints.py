"""Compact fingerprints of texts that tell how alike two texts are.

One-permutation MinHash: every shingle of five words is hashed once, the top seven
bits of the hash name one of 128 bins, and each bin keeps its smallest hash.  An
empty bin borrows from a filled one, found by a probe order of its own that is the
same for every text (optimal densification), so alike texts borrow alike.  Eight low
bits of each bin are stored, packed into sixteen 64-bit numbers; the likeness of two
fingerprints corrects for bins that agree by chance.

Everything is built-in Spark functions, and no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .statistics import with_windows, words

BINS = 128
BITS = 8
#: Bins tried in turn before the exhaustive choice among the filled ones.
PROBES = 8


def _bin(value: Column) -> Column:
    """Sorted hashes have ascending bins: the top seven bits, as a signed number, from 0."""
    return F.shiftright(value, 57) + BINS // 2


def with_fingerprint(docs: DataFrame, text: str, out: str) -> DataFrame:
    """`docs` with column `out`, an array of sixteen numbers (64 bits each).

    Equal texts have equal fingerprints.  A text of one to four words is one shingle.
    A null text, or one without words, has an empty array.
    """
    df = docs.withColumn("_hashes", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
    df = with_windows(df, "_hashes", "_windows")
    df = df.withColumn("_sorted", F.sort_array(
        F.when((F.size("_windows") == 0) & (F.size("_hashes") > 0), F.array(F.xxhash64("_hashes")))
        .otherwise(F.col("_windows"))))
    ordered = F.col("_sorted")
    df = df.withColumn("_filled", F.filter(ordered, lambda x, i: (
        (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1))))))
    filled = F.col("_filled")
    nothing = F.lit(None).cast("bigint")
    gap_before = lambda x, i: _bin(x) - F.when(i == 0, 0).otherwise(_bin(F.get(filled, i - 1)) + 1)
    df = df.withColumn("_bins", F.concat(
        F.flatten(F.transform(filled, lambda x, i: F.concat(
            F.array_repeat(nothing, gap_before(x, i).cast("int")), F.array(x)))),
        F.array_repeat(nothing, (BINS - 1 - _bin(F.get(filled, F.size(filled) - 1))).cast("int"))))
    bins = F.col("_bins")

    def borrowed(i: Column) -> Column:
        probes = (F.get(bins, (i * (74 * k + 41) + 11 * k * k + 7).bitwiseAND(BINS - 1)) for k in range(PROBES))
        last = F.array_min(F.transform(
            filled, lambda x: F.struct(F.hash(i, _bin(x)).alias("order"), x.alias("x"))))["x"]
        return F.coalesce(*probes, last)

    df = df.withColumn("_digits", F.transform(bins, lambda x, i: F.xxhash64(
        F.coalesce(x, borrowed(i)), i).bitwiseAND(2**BITS - 1)))
    per_number = 64 // BITS
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS // per_number - 1)), lambda k: F.aggregate(
        F.slice("_digits", k * per_number + 1, per_number), F.lit(0).cast("bigint"),
        lambda number, digit: F.shiftleft(number, BITS).bitwiseOR(digit)))
    # The test on _digits is a second use of the column, which keeps Spark from computing it anew for
    # each of the sixteen numbers.
    df = df.withColumn(out, F.when(F.size("_digits") > 0, packed).otherwise(F.array().cast("array<bigint>")))
    return df.drop("_hashes", "_windows", "_sorted", "_filled", "_bins", "_digits")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; 1 for two empty texts, 0 for one."""
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (1, 2, 4):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(0x0101010101010101))

    unequal = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, x: total + x)
    by_chance = 1 / 2**BITS
    estimate = (1 - unequal / BINS - by_chance) / (1 - by_chance)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(estimate, F.lit(0.0))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, two digits per bin; empty for an empty text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
