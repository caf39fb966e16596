"""Each query with a DuckDB twin returns exactly the twin's rows and columns."""

from __future__ import annotations

from importlib.resources import files

import pytest

from roadledger.jobs import cleaning, loading, reports, streams
from tests.helpers import diff, duck_rows, spark_rows

TWINS = {
    f.name[:-4]: f for package in ("roadledger.operators", "roadledger.streaming")
    for f in files(package).iterdir() if f.name.endswith(".sql")}
JOBS = {}
for module in (reports, cleaning, loading, streams):
    for name in TWINS:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_twin_has_a_job():
    assert set(TWINS) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TWINS))
def test_query_matches_twin(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = TWINS[name].read_text(encoding="utf-8")
    cols, expected = duck_rows(data_dir, sql)
    df = JOBS[name](spark, data_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
