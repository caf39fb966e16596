"""Plain-Python versions of the merge and the delivery decoder, to check the Spark ones on small inputs."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

from roadledger.schema import HEADER_ALIASES, SOURCE_HEADERS

FACT_WIDTH = 12  # dead_id, dead_year, ten payload values (location flattened as a tuple)


def key(row):
    return (row[0], row[1])


def merge_year(target: list, source: list) -> tuple[list, str]:
    """SQL MERGE of one year's rows; returns (rows, status)."""
    if not source:
        return list(target), "untouched"
    by_key = defaultdict(list)
    for s in source:
        if s[0] is not None:
            by_key[key(s)].append(s)
    if any(t[0] is not None and len(by_key.get(key(t), [])) >= 2 for t in target):
        return list(target), "failed"
    out = [by_key[key(t)][0] if t[0] is not None and key(t) in by_key else t for t in target]
    target_keys = {key(t) for t in target if t[0] is not None}
    out += [s for s in source if s[0] is None or key(s) not in target_keys]
    return out, "merged"


def merge(target: list, source: list) -> Counter:
    years = {r[1] for r in target} | {r[1] for r in source}
    out = Counter()
    for y in years:
        rows, _ = merge_year([r for r in target if r[1] == y], [r for r in source if r[1] == y])
        out.update(rows)
    return out


def decode(body: bytes) -> str:
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return body.decode("tis-620")
    return text[1:] if text.startswith("﻿") else text


def delivery_records(file_id: int, year_be: int, body: bytes) -> list[tuple] | None:
    """Records of one delivery (sixteen values, year_be, file_id), or None when it lacks a column."""
    rows = [r for r in csv.reader(io.StringIO(decode(body), newline="")) if r != []]
    if not rows:
        return None
    header = [HEADER_ALIASES.get(h, h) for h in rows[0]]
    if any(h not in header for h in SOURCE_HEADERS):
        return None
    idx = [header.index(h) for h in SOURCE_HEADERS]
    out = []
    for r in rows[1:]:
        vals = [r[i] if i < len(r) else None for i in idx]
        out.append(tuple(v if v != "" else None for v in vals) + (year_be, file_id))
    return out
