"""Delivered CSV files of any size, read as they stream from storage.

No file becomes one row.  A first pass over the lines, in parallel also within a file, finds each
file's charset and header.  The records then come from Spark's CSV reader, one scan for all files
that share a charset, however many orders of columns they have.

In files whose lines end in CRLF, a CRLF inside quotes is read as LF; everything else is as in
``deliveries``.  The path of a file below the folder says what it is:
``year_be=Y/file_id=F/NAME.csv``.  An empty file counts as not delivered yet.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.charset import decode_body, is_utf8, tis620_letters
from roadledger.functions.csvtext import split_fields, unquote
from roadledger.schema import RAW_COLUMNS
from roadledger.sources.deliveries import audit, with_positions
from roadledger.sources.workspace import ensure_checkpoints
from roadledger.sources.zones import RAW_ZONE_SCHEMA

CSV = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "unescapedQuoteHandling": "STOP_AT_DELIMITER"}


def _part(path: Column, name: str) -> Column:
    found = F.regexp_extract(path, f"/{name}=([0-9]+)/", 1)
    return F.when(found == "", F.raise_error(F.concat(F.lit(f"no {name} in "), path))).otherwise(found).cast("long")


def _names(path: Column) -> list[Column]:
    return [_part(path, "file_id").alias("file_id"), _part(path, "year_be").cast("int").alias("year_be")]


@dataclass(frozen=True)
class DeliveredFiles:
    """The deliveries of a folder: ``audited``, one row each as ``deliveries.audit`` gives it, and their records.

    ``positions`` says where each file has the source columns.  ``complete`` lists, by charset, the files that
    have them all, and the most columns that one has.
    """

    audited: DataFrame
    positions: DataFrame
    complete: dict[str, tuple[list[str], int]]

    def records(self, file_ids: list[int]) -> DataFrame:
        """The data records of the accepted deliveries among ``file_ids``: sixteen raw text columns, ``year_be``, ``file_id``."""
        spark, wanted = self.audited.sparkSession, set(file_ids)
        parts = [spark.createDataFrame([], RAW_ZONE_SCHEMA)]
        for charset, (paths, width) in self.complete.items():
            own = [p for p in paths if int(p.rsplit("/file_id=", 1)[1].split("/")[0]) in wanted]
            if own:
                rows = _scan(spark, own, charset, width).join(F.broadcast(self.positions), ["file_id", "year_be"])
                fields = F.array(*(f"c{i + 1}" for i in range(width)))
                letters = (lambda c: c) if charset == "UTF-8" else tis620_letters
                values = [
                    letters(F.nullif(F.get(fields, F.col("positions")[i] - 1), F.lit(""))).alias(name)
                    for i, name in enumerate(RAW_COLUMNS)]
                parts.append(rows.select(*values, "year_be", "file_id"))
        return reduce(DataFrame.unionByName, parts)


def _scan(spark: SparkSession, paths: list[str], charset: str, width: int) -> DataFrame:
    """Records after the header, by position (from 1); TIS-620 text as if it were ISO-8859-1."""
    schema = ", ".join(f"c{i + 1} string" for i in range(max(width, 1)))
    rows = spark.read.schema(schema).options(**CSV, encoding="UTF-8" if charset == "UTF-8" else "ISO-8859-1").csv(
        [re.sub(r"([][{}*?\\])", r"\\\1", path) for path in paths])
    return rows.select("*", *_names(F.col("_metadata.file_path")))


def read_delivered_files(spark: SparkSession, folder: str) -> DeliveredFiles:
    """Look at every CSV file below ``folder``.  Only paths, charsets and headers come to Spark's driver."""
    ensure_checkpoints(spark)
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    listed = spark.read.format("binaryFile").options(**options).load(folder).select(
        "path", "length", *_names(F.col("path")))
    path, line = F.col("_metadata.file_path"), F.col("value").cast("binary")
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.options(**options, lineSep="\n").text(folder)
    seen = lines.select(*_names(path), line.alias("line"), place.alias("place")).groupBy("file_id", "year_be").agg(
        F.bool_and(is_utf8(F.col("line"))).alias("utf8"), F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.min_by("line", F.when(~F.col("line").isin(b"", b"\r"), F.col("place"))).alias("first"))
    utf8, first = F.coalesce("utf8", F.lit(True)), F.coalesce("first", F.lit(b""))
    # The lines come without a byte-order mark, so its three bytes are missing from their total.
    has_bom = F.coalesce(F.col("length") - F.col("bytes") >= 2, F.lit(False))
    header = F.regexp_replace(decode_body(first, utf8), r"\r\z", "")
    described = listed.join(seen, ["file_id", "year_be"], "left").select(
        "path", "file_id", "year_be", F.when(utf8, "UTF-8").otherwise("TIS-620").alias("charset"), has_bom.alias("has_bom"),
        F.when(header == "", F.array().cast("array<string>")).otherwise(F.transform(split_fields(header), unquote)).alias("raw_header"))
    described = with_positions(described).checkpoint()
    whole = F.forall("positions", lambda p: p > 0)
    groups = described.groupBy("charset", whole.alias("whole")).agg(
        F.collect_list("path").alias("paths"), F.max(F.size("raw_header")).alias("width")).collect()
    counted = reduce(DataFrame.unionByName, (
        [_scan(spark, r["paths"], r["charset"], 1).groupBy("file_id", "year_be").count() for r in groups]
        or [spark.createDataFrame([], "file_id long, year_be int, count long")]))
    audited = audit(described.join(counted, ["file_id", "year_be"], "left"), F.coalesce("count", F.lit(0)))
    positions = described.select("file_id", "year_be", "positions").dropDuplicates(["file_id", "year_be"])
    complete = {r["charset"]: (r["paths"], r["width"]) for r in groups if r["whole"]}
    return DeliveredFiles(audited.checkpoint(), positions, complete)
