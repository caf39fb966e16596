"""Surrogate person key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_key(person_id: Column) -> Column:
    """Lowercase MD5 hex of the id's four big-endian two's-complement bytes.

    ``person_id`` is a 32-bit integer (any integral type).  NULL stays NULL.
    The key is unsalted over a small range, so it is a join key, not an
    anonymisation.
    """
    low32 = person_id.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.md5(F.unhex(F.lpad(F.hex(low32), 8, "0")))
