"""Charset detection and decoding of delivered CSV bodies.

A delivery is UTF-8 when its bytes are valid UTF-8 (a leading byte-order
mark is dropped); any other body is TIS-620, the Thai national 8-bit
charset.  TIS-620 is decoded without a session-wide legacy charset switch:
the bytes are read as ISO-8859-1 and the Thai block is moved into place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# TIS-620 puts Thai letters at bytes 0xA1-0xDA and 0xDF-0xFB; Unicode puts
# the same letters at U+0E01-U+0E3A and U+0E3F-U+0E5B, i.e. 0x0D60 higher.
TIS620_RANGES = [(0xA1, 0xDA), (0xDF, 0xFB)]
TIS620_SHIFT = 0x0D60


def _tis620_tables() -> tuple[str, str]:
    src = "".join(chr(b) for lo, hi in TIS620_RANGES for b in range(lo, hi + 1))
    dst = "".join(chr(ord(ch) + TIS620_SHIFT) for ch in src)
    return src, dst


def is_utf8(body: Column) -> Column:
    """True when the binary body is valid UTF-8."""
    return F.is_valid_utf8(body)


def has_bom(body: Column) -> Column:
    """True when the body starts with the UTF-8 byte-order mark."""
    return F.hex(F.substring(body, 1, 3)) == "EFBBBF"


def tis620_letters(text: Column) -> Column:
    """TIS-620 text that was read as ISO-8859-1, with its Thai letters."""
    return F.translate(text, *_tis620_tables())


def decode_tis620(body: Column) -> Column:
    """TIS-620 bytes to text."""
    return tis620_letters(F.decode(body, "ISO-8859-1"))


def decode_body(body: Column, utf8: Column | None = None) -> Column:
    """Body bytes to text: UTF-8 (without a leading BOM) if valid, else TIS-620.

    ``utf8`` decides instead where the bytes are only part of a body.
    """
    text = F.regexp_replace(F.decode(body, "UTF-8"), "^" + BOM, "")
    return F.when(is_utf8(body) if utf8 is None else utf8, text).otherwise(decode_tis620(body))


def charset_name(body: Column) -> Column:
    """``UTF-8`` or ``TIS-620``, by the rule above."""
    return F.when(is_utf8(body), F.lit("UTF-8")).otherwise(F.lit("TIS-620"))
