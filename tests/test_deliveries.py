"""Delivery decoding against Python's csv module and codecs, on real and invented bodies."""

from __future__ import annotations

from collections import Counter

import pytest

from roadledger.jobs import loading
from roadledger.plans.loads import Workspace, extract_deliveries, load_announced_files, load_periods, open_store
from roadledger.sources import deliveries
from roadledger.sources.delivery_files import read_delivered_files
from roadledger.sources.tables import read_table
from roadledger.sources.workspace import new_run_dir, new_run_id
from tests import brute
from tests.helpers import diff, spark_rows

HEADER = ",".join(brute.SOURCE_HEADERS)


def _expected(spark, d):
    rows = Counter()
    for r in read_table(spark, d, "source_files").collect():
        recs = brute.delivery_records(r["file_id"], r["year_be"], bytes(r["body"]))
        rows.update(recs or [])
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_records_match_python_csv(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = spark_rows(deliveries.records(deliveries.parse_bodies(read_table(spark, d, "source_files"))))
    expected = _expected(spark, d)
    assert got == expected, diff(got, expected)


def test_raw_zone_round_trip(spark, data_root):
    d = f"{data_root}/sf0.01"
    ws = Workspace(new_run_dir(spark, "test_extract"))
    got = spark_rows(extract_deliveries(spark, read_table(spark, d, "source_files"), ws, new_run_id()))
    assert got == _expected(spark, d)


def test_invented_bodies(spark, tmp_path):
    # Made-up deliveries: TIS-620 with quoted commas, quotes and a newline; reordered UTF-8 with BOM
    # and an alias; an extra column; a header without rows; one lacking a column.
    line = '7,2012,30,ชาย,1,2,5/1/2012,1/5/2555,1/5/2555 8:05,ต,อ,ภูเก็ต,7.8,98.3,"a, ""b""\nc", car '
    tis = (HEADER + "\r\n" + line + "\r\n").encode("tis-620")
    reordered = list(reversed(brute.SOURCE_HEADERS))
    alias = ["acc_district_name" if h == "Acc Dist" else h for h in reordered]
    values = line.replace('"a, ""b""\nc"', "cause").split(",")
    row = ",".join(values[brute.SOURCE_HEADERS.index(h)] for h in reordered)
    utf = ("﻿" + ",".join(alias) + "\n" + row + "\n" + row + "\n").encode("utf-8")
    extra = (HEADER + ",Remark\n" + line.replace("\n", " ") + ",x\n").encode("utf-8")
    empty = (HEADER + "\n").encode("utf-8")
    lacking = (",".join(brute.SOURCE_HEADERS[:-1]) + "\n1,2\n").encode("utf-8")
    bodies = [(1, 2555, tis), (2, 2555, utf), (3, 2555, extra), (4, 2555, empty), (5, 2555, lacking)]
    df = spark.createDataFrame([(i, y, bytearray(b)) for i, y, b in bodies], "file_id long, year_be int, body binary")
    parsed = deliveries.parse_bodies(df)
    got = spark_rows(deliveries.records(parsed))
    expected = Counter()
    for i, y, b in bodies:
        expected.update(brute.delivery_records(i, y, b) or [])
    assert got == expected, diff(got, expected)
    check_files(spark, tmp_path, bodies, df, expected)
    audit = {r["file_id"]: r for r in deliveries.audit(parsed).collect()}
    assert audit[1]["charset"] == "TIS-620" and audit[2]["charset"] == "UTF-8" and audit[2]["has_bom"]
    assert audit[2]["district_header"] == "acc_district_name" and audit[1]["district_header"] == "Acc Dist"
    assert audit[3]["extra_columns"] == ["Remark"] and audit[3]["accepted"]
    assert audit[4]["data_rows"] == 0 and audit[4]["accepted"]
    assert audit[5]["missing_columns"] == ["Vehicle Merge Final"] and not audit[5]["accepted"]
    assert audit[2]["data_rows"] == 2


def check_files(spark, tmp_path, bodies, df, expected):
    """The bodies read as files, beside an empty file that does not count; a CRLF inside quotes may come back as LF."""
    write_files([{"file_id": i, "year_be": y, "file_name": f"[{i}] a.csv", "body": b} for i, y, b in bodies + [(99, 2555, b"")]], tmp_path)
    files = read_delivered_files(spark, str(tmp_path))
    plain = lambda rows: Counter(tuple(v.replace("\r\n", "\n") if isinstance(v, str) else v for v in row) for row in rows.elements())
    assert plain(spark_rows(files.records(list(range(100))))) == plain(expected)
    audited = spark_rows(deliveries.audit(deliveries.parse_bodies(df)))
    assert spark_rows(files.audited) == audited


def write_files(bodies, folder):
    for r in bodies:
        path = folder / f"year_be={r['year_be']}" / f"file_id={r['file_id']}" / r["file_name"]
        path.parent.mkdir(parents=True)
        path.write_bytes(bytes(r["body"]))


def test_delivery_files_read_like_bodies(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    bodies = read_table(spark, d, "source_files").collect()
    write_files(bodies, tmp_path)
    files = read_delivered_files(spark, str(tmp_path))
    assert spark_rows(files.records([r["file_id"] for r in bodies])) == _expected(spark, d)
    assert spark_rows(files.audited) == spark_rows(deliveries.audit(deliveries.parse_bodies(read_table(spark, d, "source_files"))))


def test_files_with_many_orders_of_columns_are_one_scan(spark, tmp_path):
    """Made-up deliveries, each with its columns in another order."""
    orders = [brute.SOURCE_HEADERS[i:] + brute.SOURCE_HEADERS[:i] for i in range(6)]
    write_files([
        {"file_id": i, "year_be": 2555, "file_name": "a.csv", "body": "\n".join([",".join(o), ",".join(f"{h}!" for h in o)]).encode()}
        for i, o in enumerate(orders)], tmp_path)
    files = read_delivered_files(spark, str(tmp_path))
    assert spark_rows(files.records(list(range(6)))) == Counter((*(f"{h}!" for h in brute.SOURCE_HEADERS), 2555, i) for i in range(6))
    assert files.records(list(range(6)))._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1


def test_a_load_from_files_equals_one_from_the_table(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    bodies = read_table(spark, d, "source_files").collect()
    write_files(bodies, tmp_path / "files")
    write_files([{"year_be": 2555, "file_id": 10**9 - 1, "file_name": "x.csv", "body": b"a\n"}], tmp_path / "files")
    ws = Workspace(str(tmp_path / "a"))
    report = {r.file_id: r for r in load_announced_files(spark, d, ws, str(tmp_path / "files")).collect()}
    expected = load_periods(spark, d, Workspace(str(tmp_path / "b")))
    assert spark_rows(open_store(spark, ws, d).read()) == spark_rows(expected)
    assert report[10**9 - 1].status == "unannounced"
    pending = {r.file_id for r in loading.pending_periods(spark, d).collect()}
    with_file = {r["file_id"] for r in bodies}
    assert {i for i, r in report.items() if r.status == "missing"} == pending - with_file
    assert {i for i, r in report.items() if r.status in {"loaded", "rejected", "failed"}} == pending & with_file
    again = load_announced_files(spark, d, ws, str(tmp_path / "files")).collect()
    loaded = {i for i, r in report.items() if r.status == "loaded"}
    assert loaded and {r.status for r in again if r.file_id in loaded} == {"done"}


def test_random_deliveries_round_trip(spark, tmp_path):
    """Invented deliveries written by Python's csv module decode to the same records, also from files."""
    import csv
    import io
    import random

    rng = random.Random(7)
    alphabet = ["a", "Z", "9", " ", ",", '"', "\n", "\r\n", "ก", "ภ", "ำ", ".", "-", "'"]

    def field():
        if rng.random() < 0.15:
            return ""
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))

    bodies = []
    for file_id in range(1, 41):
        header = list(brute.SOURCE_HEADERS)
        if rng.random() < 0.3:
            header[header.index("Acc Dist")] = "acc_district_name"
        if rng.random() < 0.3:
            header.append("Remark")
        rng.shuffle(header)
        out = io.StringIO(newline="")
        writer = csv.writer(
            out,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.randint(0, 6)):
            writer.writerow([field() for _ in header])
        text = out.getvalue()
        if rng.random() < 0.3:
            body = text.encode("tis-620")
        else:
            body = (("﻿" if rng.random() < 0.5 else "") + text).encode("utf-8")
        bodies.append((file_id, 2555, body))
    df = spark.createDataFrame([(i, y, bytearray(b)) for i, y, b in bodies], "file_id long, year_be int, body binary")
    got = spark_rows(deliveries.records(deliveries.parse_bodies(df)))
    expected = Counter()
    for i, y, b in bodies:
        expected.update(brute.delivery_records(i, y, b) or [])
    assert got == expected, diff(got, expected)
    check_files(spark, tmp_path, bodies, df, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_audit_matches_python(spark, data_root, folder):
    import csv
    import io

    d = f"{data_root}/{folder}"
    expected = {}
    for r in read_table(spark, d, "source_files").collect():
        body = bytes(r["body"])
        try:
            body.decode("utf-8")
            charset = "UTF-8"
        except UnicodeDecodeError:
            charset = "TIS-620"
        rows = [x for x in csv.reader(io.StringIO(brute.decode(body), newline="")) if x != []]
        raw_header = rows[0] if rows else []
        header = [brute.HEADER_ALIASES.get(h, h) for h in raw_header]
        missing = sorted(h for h in brute.SOURCE_HEADERS if h not in header)
        extra = sorted(h for h in header if h not in brute.SOURCE_HEADERS)
        district = "Acc Dist" if "Acc Dist" in raw_header else ("acc_district_name" if "acc_district_name" in raw_header else None)
        expected[r["file_id"]] = (
            r["year_be"], charset, body.startswith(b"\xef\xbb\xbf"), district, missing, extra, max(len(rows) - 1, 0), not missing
        )
    got = {r["file_id"]: tuple(r)[1:] for r in deliveries.audit(deliveries.parse_bodies(read_table(spark, d, "source_files"))).collect()}
    got = {k: (v[0], v[1], v[2], v[3], list(v[4]), list(v[5]), v[6], v[7]) for k, v in got.items()}
    assert got == expected


def test_landing_twice_replaces_each_delivery(spark, data_root):
    d = f"{data_root}/sf0.001"
    ws = Workspace(new_run_dir(spark, "test_land_twice"))
    source = read_table(spark, d, "source_files")
    first = spark_rows(extract_deliveries(spark, source, ws, new_run_id()))
    second = spark_rows(extract_deliveries(spark, source, ws, new_run_id()))
    assert first == second == _expected(spark, d)
