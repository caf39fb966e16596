"""Decoding delivered CSV bodies (the ``source_files`` table) into raw records.

Each delivery is one binary body.  Decoding, header mapping and record
splitting are native expressions on that row: the body becomes text (UTF-8
when valid, else TIS-620), the text becomes an array of records under
standard CSV quoting, and the header row is matched *by name* to the
sixteen source headers (``acc_district_name`` standing for ``Acc Dist``).
Records then explode into one row each and are dealt to all tasks, which
parse them in parallel.

A delivery lacking any source header is rejected and yields no rows;
columns beyond the sixteen are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.charset import charset_name, decode_body, has_bom
from roadledger.functions.csvtext import split_fields, split_records, unquote
from roadledger.schema import HEADER_ALIASES, RAW_COLUMNS, SOURCE_HEADERS

DISTRICT_HEADER = "Acc Dist"
DISTRICT_ALIASES = [alias for alias, canonical in HEADER_ALIASES.items() if canonical == DISTRICT_HEADER]


def _canonical(name: Column) -> Column:
    out = None
    for alias, canonical in HEADER_ALIASES.items():
        out = (F if out is None else out).when(name == alias, F.lit(canonical))
    return out.otherwise(name) if out is not None else name


def _headers_literal() -> Column:
    return F.array(*[F.lit(h) for h in SOURCE_HEADERS])


def parse_bodies(source_files: DataFrame) -> DataFrame:
    """One row per delivery with its decoded header and data records.

    Columns: ``file_id``, ``year_be``, ``charset``, ``has_bom``,
    ``raw_header`` (as written), ``header`` (aliases applied), ``lines``
    (data records, blank lines skipped), ``positions`` (1-based index of
    each source header in ``header``, 0 when absent).
    """
    records = split_records(decode_body(F.col("body")))
    decoded = source_files.select(
        "file_id",
        "year_be",
        charset_name(F.col("body")).alias("charset"),
        has_bom(F.col("body")).alias("has_bom"),
        records.alias("_records"),
    )
    with_header = decoded.select(
        "file_id",
        "year_be",
        "charset",
        "has_bom",
        F.transform(F.coalesce(split_fields(F.get(F.col("_records"), 0)), F.array()), unquote).alias("raw_header"),
        F.when(F.size("_records") > 1, F.slice("_records", 2, F.size("_records") - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("lines"),
    )
    return with_positions(with_header)


def with_positions(described: DataFrame) -> DataFrame:
    """Add ``header`` and ``positions`` (see ``parse_bodies``) to rows with a ``raw_header``."""
    header = F.transform("raw_header", _canonical)
    return described.select(
        "*",
        header.alias("header"),
        F.array(*[F.array_position(header, h).cast("int") for h in SOURCE_HEADERS]).alias("positions"),
    )


def audit(parsed: DataFrame, data_rows: Column | None = None) -> DataFrame:
    """Describe each delivery: charset, header variant, missing and extra columns, rows, acceptance.

    ``data_rows`` is the number of its records, by default that of ``lines``.
    """
    expected = _headers_literal()
    missing = F.array_sort(F.filter(expected, lambda h: ~F.array_contains(F.col("header"), h)))
    extra = F.array_sort(F.filter("header", lambda h: ~F.array_contains(expected, h)))
    district = F.when(F.array_contains("raw_header", DISTRICT_HEADER), F.lit(DISTRICT_HEADER))
    for alias in DISTRICT_ALIASES:
        district = district.when(F.array_contains("raw_header", alias), F.lit(alias))
    return parsed.select(
        F.col("file_id").cast("long"),
        F.col("year_be").cast("int"),
        "charset",
        "has_bom",
        district.alias("district_header"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size("lines") if data_rows is None else data_rows).cast("long").alias("data_rows"),
        (F.size(missing) == 0).alias("accepted"),
    )


def records(parsed: DataFrame) -> DataFrame:
    """One row per data record of each accepted delivery: sixteen raw text columns, ``year_be``, ``file_id``.

    Values are the text as written (quotes removed, spaces kept); an empty
    field is NULL.
    """
    accepted = parsed.where(F.forall("positions", lambda p: p > 0))
    # Each exploded line carries its delivery's sixteen header positions.
    pos = [F.col("positions")[i].alias(f"_p{i}") for i in range(len(RAW_COLUMNS))]
    lines = accepted.select("file_id", "year_be", *pos, F.posexplode("lines").alias("_number", "line"))
    lines = lines.repartition("file_id", "_number")
    fields = lines.select(
        "file_id", "year_be", *[f"_p{i}" for i in range(len(RAW_COLUMNS))],
        F.transform(split_fields(F.col("line")), unquote).alias("f"),
    )

    def value(i: int) -> Column:
        v = F.try_element_at(F.col("f"), F.col(f"_p{i}"))
        return F.when(v != "", v)

    return fields.select(
        *[value(i).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        F.col("year_be").cast("int"),
        F.col("file_id").cast("long"),
    )


def rejected(audited: DataFrame) -> DataFrame:
    """Deliveries that lack a source column, with the missing names."""
    return audited.where(~F.col("accepted")).select("file_id", "year_be", "missing_columns")
