"""Cleaning rules on hand-made edge rows, and the dimensions checked day by day and minute by minute."""

from __future__ import annotations

import datetime as _dt
import hashlib
import struct

from pyspark.sql import functions as F

from roadledger.operators.cleaning import clean_records
from roadledger.schema import RAW_COLUMNS

# Invented rows for batch year 2555 (CE 2012): id, year, age, helmet, death date, record date, record time.
EDGE_ROWS = [
    ("1", "2012", "25", "1", "5/1/2012", "1/5/2555", "1/5/2555 8:05"),
    ("2", "2012", "25.0", "2.0", "13/4/2012", "4/13/2555", "4/13/2555 14:30:00"),
    ("3", "2012", None, None, "29/2/2012", "2/29/2555", None),
    ("4", "2012", "0", "3", "31/2/2012", "2/29/2556", "14:30"),
    ("5", "2012", "120", "1", "31/12/2012", "12/31/2012", "12/31/2555 2:30 PM"),
    ("6", "2012", "121", "2", "1/1/2013", None, "1/1/2556 0:00"),
    ("7", "2012", "-1", "1", "5/1/2012", None, None),
    ("8", "2011", "30", "1", "5/1/2011", None, None),
    (None, "2012", "abc", "1", "5/1/2012", None, None),
]

EXPECTED = {
    "1": (25, True, 20120105, 20120105, "805"),
    "2": (25, False, 20120413, 20120413, "143000"),
    "3": (None, None, 20120229, 20120229, None),
    "4": (0, None, None, None, None),
    "5": (120, True, 20121231, 14691231, "230"),
    "6": (121, False, 20130101, None, "000"),
    None: (None, True, 20120105, None, None),
}


def _raw(spark, rows, year_be=2555):
    full = []
    for r in rows:
        values = dict.fromkeys(RAW_COLUMNS)
        (
            values["dead_conso_id"],
            values["dead_year"],
            values["age"],
            values["risk_helmet"],
            values["dead_date_final"],
            values["date_rec"],
            values["time_rec"],
        ) = r
        full.append(tuple(values[c] for c in RAW_COLUMNS) + (year_be,))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", year_be int"
    return spark.createDataFrame(full, schema)


def _key(person_id: int) -> str:
    return hashlib.md5(struct.pack(">i", person_id)).hexdigest()


def test_edge_rows(spark):
    out = clean_records(_raw(spark, EDGE_ROWS)).collect()
    by_id = {}
    for r in out:
        by_id[r["dead_id"]] = (r["age"], r["risk_helmet"], r["dead_date_final"], r["date_rec"], r["time_rec"])
    expected = {(None if k is None else _key(int(k))): v for k, v in EXPECTED.items()}
    assert by_id == expected


def test_person_key_matches_bytes_md5(spark):
    df = spark.createDataFrame([(i,) for i in (1, 2, -2, 0, 2147483647, -2147483648)], "i int")
    from roadledger.functions import person_key

    got = {r["i"]: r["k"] for r in df.select("i", person_key(F.col("i")).alias("k")).collect()}
    assert got[1] == "f1450306517624a57eafbbf8ed995985"
    assert got[2] == "f11177d2ec63d995fb4ac628e0d782df"
    assert got[-2] == "b45ac8b252e9f39582641979716656a4"
    assert all(got[i] == _key(i) for i in got)


def test_lenient_numbers(spark):
    from roadledger.functions import decimal_double, lenient_int

    values = [" 45 ", "25.9", "-0.5", "123.0", "1d", "0x10", "abc", "2147483648", "-2147483648", "", "Infinity", "7e1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["i"], r["d"]) for r in df.select("v", lenient_int(F.col("v")).alias("i"), decimal_double(F.col("v")).alias("d")).collect()}
    assert got[" 45 "] == (45, 45.0)
    assert got["25.9"][0] == 25 and got["-0.5"][0] == 0 and got["123.0"][0] == 123
    assert got["1d"] == (None, None) and got["0x10"] == (None, None) and got["abc"] == (None, None)
    assert got["2147483648"][0] is None and got["-2147483648"][0] == -2147483648
    assert got["Infinity"] == (None, None) and got["7e1"][0] == 70


def test_dimension_tables_replace(spark):
    from roadledger.plans.loads import Workspace, write_dimensions
    from roadledger.sources.workspace import new_run_dir

    ws = Workspace(new_run_dir(spark, "test_dimensions"))
    for _ in range(2):
        date_path, time_path = write_dimensions(spark, ws)
    dates = spark.read.parquet(date_path).collect()
    assert len(dates) == 8401 and [r["date_key"] for r in dates] == sorted(r["date_key"] for r in dates)
    assert spark.read.parquet(time_path).count() == 1440


def _py_key(text, day_i, month_i, offset):
    import re as _re

    if text is None or not _re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text):
        return None
    parts = [int(p) for p in text.split("/")]
    try:
        d = _dt.date(parts[2] - offset, parts[month_i], parts[day_i])
    except ValueError:
        return None
    return d.year * 10000 + d.month * 100 + d.day


def test_slash_date_keys_against_python(spark):
    from roadledger.functions import be_month_first_key, day_first_key

    years = ["0000", "0001", "0543", "0544", "1900", "2000", "2012", "2100", "2400", "2443", "2555", "2556", "2643", "9999"]
    texts = [f"{a}/{b}/{y}" for a in ("0", "1", "01", "28", "29", "30", "31", "32") for b in ("0", "2", "02", "4", "12", "13") for y in years]
    # Invented junk values, the kind a hand-typed column holds.
    texts += ["a/b/c", "1/2/99999999999", "5/1/12", " 5/1/2012", "5/1/2012 ", "5-1-2012", "", "1/1", "1/1/2012/3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", day_first_key(F.col("t")).alias("dmy"), be_month_first_key(F.col("t")).alias("mdy")).collect()
    for r in got:
        assert r["dmy"] == _py_key(r["t"], 0, 1, 0), r["t"]
        assert r["mdy"] == _py_key(r["t"], 1, 0, 543), r["t"]


def test_lenient_numbers_against_python_decimal(spark):
    import random
    import re as _re
    from decimal import Decimal, InvalidOperation

    from roadledger.functions import decimal_double, lenient_int
    from roadledger.functions.values import DECIMAL_PATTERN

    rng = random.Random(11)
    pieces = ["", "+", "-", " ", "  "]
    values = []
    for _ in range(3000):
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 4)))
        text = rng.choice(pieces) + rng.choice(pieces[:3]) + digits
        if rng.random() < 0.5:
            text += "." + frac
        if rng.random() < 0.15:
            text += rng.choice("eE") + rng.choice(["", "+", "-"]) + str(rng.randint(0, 12))
        if rng.random() < 0.1:
            text += rng.choice(["x", "1d", "..", ",5", "_"])
        values.append(text + rng.choice(pieces))
    values += ["2147483647", "2147483647.99", "2147483648", "-2147483648", "-2147483648.5", "-2147483649", "0.0", "-0", ".5", "5."]

    def py_int(text):
        if not _re.fullmatch(DECIMAL_PATTERN.strip("^$"), text):
            return None
        try:
            n = int(Decimal(text.strip()))
        except InvalidOperation:
            return None
        return n if -(2**31) <= n < 2**31 else None

    def py_double(text):
        if not _re.fullmatch(DECIMAL_PATTERN.strip("^$"), text):
            return None
        return float(text.strip())

    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", lenient_int(F.col("v")).alias("i"), decimal_double(F.col("v")).alias("d")).collect()
    for r in rows:
        assert r["i"] == py_int(r["v"]), repr(r["v"])
        assert r["d"] == py_double(r["v"]), repr(r["v"])


def test_be_dates_shift_before_or_after_validation(spark):
    from roadledger.functions import be_month_first_key

    # 2555 BE is 2012 CE (a leap year); 2556 BE is 2013 CE.
    df = spark.createDataFrame([("2/29/2555",), ("2/29/2556",), ("12/31/2012",)], "t string")
    rows = df.select(
        "t",
        be_month_first_key(F.col("t")).alias("first"),
        be_month_first_key(F.col("t"), shift_after_parse=True).alias("after"),
    ).collect()
    got = {r["t"]: (r["first"], r["after"]) for r in rows}
    assert got["2/29/2555"] == (20120229, None)
    assert got["2/29/2556"] == (None, 20130229)
    assert got["12/31/2012"] == (14691231, 14691231)
