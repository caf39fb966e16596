"""Clock rules: the recorded-time token and its match to the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_token(c: Column) -> Column:
    """Second single-space-separated token of the text, colons removed.

    ``1/5/2555 8:05`` gives ``805``; text with fewer than two tokens gives
    NULL.  An AM/PM marker is a third token and is lost.
    """
    return F.regexp_replace(F.get(F.split(c, " "), 1), ":", "")


def time_key_of_record(time_rec: Column) -> Column:
    """Stored ``time_rec`` digits to an ``HHMM`` time key.

    All-digit text is read as an integer; five or six digits (``HHMMSS``)
    are divided by 100 dropping the remainder.  Other text gives NULL.
    """
    digits = time_rec.rlike(r"^[0-9]+$")
    value = time_rec.try_cast("long")
    n = F.length(time_rec)
    return F.when(digits, F.when((n == 5) | (n == 6), F.floor(value / 100)).otherwise(value)).cast(
        "long"
    )
