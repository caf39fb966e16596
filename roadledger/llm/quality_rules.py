"""Quality rules whose cutoffs are proven to spare good documents.

Each rule compares one statistic of a text with a cutoff.  The cutoff is chosen on
labelled documents, per stratum (language): from lenient to strict, a cutoff is
accepted while an exact binomial test shows that the rule rejects fewer than
`false_rejection / number of rules` of the good documents.  The tests of all rules
and strata share one error probability (Bonferroni), and a rule stops at its first
failed test, so trying many cutoffs costs nothing more.  A stratum with too few
labelled documents to prove anything keeps no cutoff, and only the fixed base rule
applies to it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rules() -> dict[str, tuple[Column, tuple[float, ...]]]:
    """The statistic of each rule (high is bad) and its cutoffs, from lenient to strict."""
    return {
        "symbols_per_word": (_share("n_symbols", "n_words"), (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
        "duplicate_lines": (_share("n_dup_lines", "n_lines"), (0.8, 0.6, 0.5, 0.4, 0.3)),
        "repeated_words": (_share("n_repeat_words", "n_words"), (0.18, 0.15, 0.12, 0.1)),
        "capital_letters": (_share("n_upper", "n_chars"), (0.6, 0.5, 0.4, 0.3, 0.2)),
        "word_length": (_share("word_chars", "n_words"), (40.0, 30.0, 20.0, 15.0)),
    }


def base_failed() -> Column:
    """Too short (under 10 words), or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most `k` successes in `n` trials of probability `p`."""
    if k >= n:
        return 1.0
    log_terms = (
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k, -1, -1)
    )
    total = 0.0
    for term in map(math.exp, log_terms):
        total += term
        if term < total * 1e-17 and k < n * p:
            break
    return min(1.0, total)


@dataclass(frozen=True)
class Cutoffs:
    """The accepted cutoff of each (rule, stratum); absent where none could be proven."""

    by_rule: dict[str, dict[str | None, float]]

    def passes(self, stratum: Column) -> Column:
        """True where no accepted cutoff is exceeded.  Needs the statistics' columns."""
        verdict = F.lit(True)
        for name, (statistic, _) in rules().items():
            for value, cutoff in self.by_rule.get(name, {}).items():
                verdict = verdict & ~(stratum.eqNullSafe(F.lit(value)) & (statistic > cutoff))
        return verdict


def choose_cutoffs(
    labelled: DataFrame, good: Column, stratum: Column,
    false_rejection: float = 0.03, error: float = 0.05,
) -> Cutoffs:
    """Cutoffs that reject at most `false_rejection` of the good documents per stratum.

    `labelled` has the statistics' columns.  Documents that the base rule fails anyway
    are left out, as are rows whose `good` is null.  The guarantee holds for all rules
    and strata together with probability 1 - `error`.  `stratum` needs few distinct
    values, such as languages: one row of counts for each comes to Spark's driver.
    """
    tried = rules()
    counts = (
        labelled.where(good & ~base_failed()).groupBy(stratum.alias("stratum")).agg(
            F.count(F.lit(1)).alias("n"),
            *(F.count_if(statistic > cutoff).alias(f"{name}_{i}")
              for name, (statistic, cutoffs) in tried.items()
              for i, cutoff in enumerate(cutoffs)))
        .collect())
    by_rule: dict[str, dict[str | None, float]] = {name: {} for name in tried}
    for row in counts:
        for name, (_, cutoffs) in tried.items():
            for i, cutoff in enumerate(cutoffs):
                rejected, allowed = row[f"{name}_{i}"], false_rejection / len(tried)
                if rejected >= row["n"] * allowed or (
                        binomial_at_most(rejected, row["n"], allowed) > error / (len(tried) * len(counts))):
                    break
                by_rule[name][row["stratum"]] = cutoff
    return Cutoffs(by_rule)
