"""Missing-value tokens and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.schema import MISSING_TOKENS

# A plain decimal number, optionally signed, with an optional exponent and
# surrounding white space.  Anything else (``abc``, ``1d``, ``0x1F``,
# ``Infinity``) is not a number.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def null_if_missing(c: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole text equals a missing-value token; else unchanged."""
    return F.when(~c.isin(tokens), c)


def decimal_double(c: Column) -> Column:
    """Decimal text as a double; NULL when the text is not a decimal number."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def lenient_int(c: Column) -> Column:
    """Decimal text truncated toward zero to a 32-bit integer, as a long.

    ``123``, ``123.0``, `` 123 `` and ``123.9`` all give 123.  Text that is
    not a decimal number, or whose integer part does not fit 32 bits, gives
    NULL.  Parsing goes through a wide decimal, and decimals beyond its
    eighteen places are cut off first, so no rounding happens before the
    truncation.
    """
    trimmed = F.trim(c)
    # Shorter texts cannot have so many places.
    cut = F.when(F.length(trimmed) < 20, trimmed).otherwise(
        F.regexp_replace(trimmed, r"^([+-]?\d*\.\d{18})\d+\z", "$1"))
    as_decimal = F.when(c.rlike(DECIMAL_PATTERN), cut.try_cast("decimal(38,18)"))
    return as_decimal.try_cast("int").cast("long")


def tristate(code: Column, true_code: int = 1, false_code: int = 2) -> Column:
    """Three-valued flag: ``true_code`` is true, ``false_code`` false, else NULL."""
    return F.when(code == true_code, F.lit(True)).when(code == false_code, F.lit(False))
