"""Circumstances that occur together: the exact one-percent line, unknown values and an empty table."""

from __future__ import annotations

import pytest

from roadledger.operators.patterns import accident_patterns
from tests.test_names import fact_rows


def test_patterns_at_the_line(spark):
    deaths = [{"sex": "M", "cause": "1=x"}] * 7 + [{"sex": "F", "cause": "1=x"}] * 6 + [{"sex": "M", "age": 130}] * 8
    found = accident_patterns(spark, fact_rows(spark, *deaths, *[{"sex": "M"}] * 679)).collect()
    assert {(r.sex, r.age_band, r.cause, r.dead_count) for r in found} == {("M", None, "1=x", 7), ("M", 130, None, 8)}
    ratios = {r.dead_count: r.ratio for r in found}
    assert ratios == {7: pytest.approx(7 * 700 / (694 * 13)), 8: pytest.approx(8 * 700 / (694 * 8))}


def test_no_patterns_without_deaths(spark):
    assert accident_patterns(spark, fact_rows(spark)).collect() == []
