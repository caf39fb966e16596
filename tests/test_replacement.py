"""Delivery text with stray quotes and CRs, and loads that empty a year or a delivery."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadledger.plans.loads import Workspace, extract_deliveries, transform_to_curated
from roadledger.schema import RAW_COLUMNS, SOURCE_HEADERS
from roadledger.sources import deliveries


def body(*lines: str) -> bytearray:
    return bytearray("\r\n".join([",".join(SOURCE_HEADERS), *lines]).encode())


def files(spark, content: bytearray):
    return spark.createDataFrame([(7, 2555, content)], "file_id long, year_be int, body binary")


def test_quotes_and_carriage_returns_in_plain_fields(spark):
    rest = "," * (len(SOURCE_HEADERS) - 3)
    # Made-up fields with unusual quoting.
    parsed = deliveries.parse_bodies(files(spark, body(f'5" pipe,a\rb,"x ""y"", z"{rest}', f'"q"r,,{rest}')))
    found = {tuple(r)[:3] for r in deliveries.records(parsed).select(*RAW_COLUMNS).collect()}
    assert found == {('5" pipe', "a\rb", 'x "y", z'), ("qr", None, None)}
    assert deliveries.audit(parsed).first()["data_rows"] == 2


def test_a_delivery_without_records_replaces_its_earlier_copy(spark, tmp_path):
    ws = Workspace(str(tmp_path))
    line = "x" + "," * (len(SOURCE_HEADERS) - 1)
    assert extract_deliveries(spark, files(spark, body(line)), ws, 1).count() == 1
    assert extract_deliveries(spark, files(spark, body()), ws, 2).count() == 0


def test_a_year_whose_rows_are_all_rejected_ends_up_empty(spark, data_root, tmp_path):
    ws = Workspace(str(tmp_path))
    raw = spark.read.parquet(f"{data_root}/sf0.001/death_records.parquet").where("year_be = 2555")
    assert transform_to_curated(spark, raw, ws, 1).count() > 0
    rejected = raw.withColumns({c: F.lit("-5") for c in raw.columns if "age" in c.lower()})
    assert transform_to_curated(spark, rejected, ws, 2).count() == 0
