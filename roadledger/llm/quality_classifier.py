"""A quality score made of few readable rules.

Small decision trees, grown on labelled documents, give candidate rules: each path
from a root to a node is a conjunction of comparisons of text statistics.  A
logistic regression with an L1 penalty weighs the candidates and drops most.  What
is left becomes one Spark expression over the statistics' columns, so scoring runs
without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One comparison: feature, whether it must be above, threshold.
Test = tuple[str, bool, float]


def features() -> dict[str, Column]:
    """What rules may compare: lengths and shares, all finite, 0 for an empty text."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_upper", "n_chars"),
        "line_length": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; their sum is the log-odds of good quality."""

    intercept: float
    rules: tuple[tuple[float, tuple[Test, ...]], ...]

    def score(self) -> Column:
        """Probability of good quality (0 to 1) from the statistics' columns."""
        columns = features()
        total = F.lit(self.intercept)
        for weight, tests in self.rules:
            holds = F.lit(True)
            for name, above, threshold in tests:
                holds = holds & (columns[name] > threshold if above else columns[name] <= threshold)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(
    labelled: DataFrame, label: str, key: str, sample_rows: int = 20_000,
    trees: int = 40, depth: int = 3, penalty: float = 1e-3, seed: int = 7,
) -> RuleEnsemble:
    """Learn from at most `sample_rows` labelled rows, those with the lowest hash of `key`.

    `labelled` has the statistics' columns and a 0/1 `label`; rows without a label are
    left out.  Without labels the score is 0.5; with labels of one kind only, it is
    their smoothed share.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    count = labelled.count()
    if count > 4 * sample_rows:
        # Only rows with a low hash are sorted, so that tasks send few more than the sample.  Twice
        # the share leaves room for repeated keys; if it was too little, all rows are sorted.
        low = labelled.where(F.xxhash64(key) < int(2**63 * (4 * sample_rows / count - 1)))
        labelled = low if low.count() >= sample_rows else labelled
    rows = (
        labelled
        .select(F.xxhash64(key).alias("_order"), F.col(label).cast("double").alias("_label"),
                *(c.alias(n) for n, c in features().items()))
        .orderBy("_order", "_label", *features()).limit(sample_rows).toPandas())
    y = rows["_label"].to_numpy(float)
    x = rows[list(features())].to_numpy(float)
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    rng = np.random.default_rng(seed)
    paths: dict[tuple, None] = {}
    for _ in range(trees):
        picked = rng.choice(len(y), min(len(y), max(200, len(y) // 4)))
        _grow(x[picked], y[picked], (), depth, rng, paths)
    candidates = list(paths)
    held = np.stack([_holds(x, p) for p in candidates], axis=1).astype(float)
    intercept, weights = _sparse_logistic(held, y, penalty)
    names = list(features())
    return RuleEnsemble(intercept, tuple(
        (float(w), tuple((names[f], above, float(t)) for f, above, t in path))
        for w, path in zip(weights, candidates, strict=True) if w))


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, above, threshold in path:
        out &= (x[:, feature] > threshold) == above
    return out


def _grow(x, y, path, depth, rng, paths) -> None:
    """Split where the squared error falls most, and note the path of every node."""
    if path:
        paths[path] = None
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = (1e-9, None, None)
    total = len(y) * y.var()
    for feature in rng.choice(x.shape[1], 4, replace=False):
        values = x[:, feature]
        for threshold in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 25))):
            above = values > threshold
            n = above.sum()
            if 5 <= n <= len(y) - 5:
                gain = total - n * y[above].var() - (len(y) - n) * y[~above].var()
                if gain > best[0]:
                    best = (gain, int(feature), float(threshold))
    _, feature, threshold = best
    if feature is None:
        return
    above = x[:, feature] > threshold
    _grow(x[above], y[above], (*path, (feature, True, threshold)), depth - 1, rng, paths)
    _grow(x[~above], y[~above], (*path, (feature, False, threshold)), depth - 1, rng, paths)


def _sparse_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400):
    """L1-penalised logistic regression by accelerated proximal gradient steps."""
    n, m = x.shape
    design = np.c_[np.ones(n), x]
    size = 4 * n / np.linalg.norm(design, 2) ** 2
    w = ahead = np.zeros(m + 1)
    momentum = 1.0
    for _ in range(steps):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / n
        new = ahead - size * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        w, momentum = new, faster
    return float(w[0]), w[1:]
