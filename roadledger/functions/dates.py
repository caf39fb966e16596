"""Calendar rules: day-first and Buddhist-Era month-first dates, date keys.

Slash dates are validated and turned into ``yyyyMMdd`` keys with integer
arithmetic only (split once, check the day against the month's length in
the proleptic Gregorian calendar).  No formatter runs per row and no
exception is raised and caught for impossible dates.  Every step uses
``get`` and ``try_cast``, so no input can make the expression fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.schema import BE_OFFSET

# Whole text d/M/yyyy or M/d/yyyy: one or two digits, one or two, four.
SLASH_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"

# Months with thirty days; February is handled by the leap rule; others have 31.
THIRTY_DAY_MONTHS = (4, 6, 9, 11)


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(*THIRTY_DAY_MONTHS), F.lit(30))
        .otherwise(F.lit(31))
    )


def slash_parts(c: Column, day_part: int, month_part: int, year_offset: int = 0) -> tuple[Column, Column, Column]:
    """Day, month and (offset-shifted) year of whole-text slash dates; all NULL unless the text matches."""
    parts = F.split(c, "/")
    matches = c.rlike(SLASH_DATE_PATTERN)
    day = F.when(matches, F.get(parts, day_part).try_cast("int"))
    month = F.when(matches, F.get(parts, month_part).try_cast("int"))
    year = F.when(matches, F.get(parts, 2).try_cast("int") - year_offset)
    return day, month, year


def key_of_parts(day: Column, month: Column, year: Column) -> Column:
    """yyyyMMdd key of a day, month and year; NULL unless they name a real date (year 1 or later)."""
    valid = (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(valid, (year * 10000 + month * 100 + day).cast("long"))


def day_first_key(c: Column) -> Column:
    """``d/M/yyyy`` text (Common Era) to its yyyyMMdd key; NULL unless a real date."""
    return key_of_parts(*slash_parts(c, day_part=0, month_part=1))


def be_month_first_key(c: Column, offset: int = BE_OFFSET, shift_after_parse: bool = False) -> Column:
    """``M/d/yyyy`` text with a Buddhist-Era year to the Common-Era yyyyMMdd key.

    By default the offset is subtracted from the year *before* the date is
    validated, so 29 February of a Buddhist-Era leap year maps to the real
    leap day.  ``shift_after_parse=True`` instead validates the text as a
    Gregorian date with the Buddhist-Era year and then subtracts the offset
    from the key, for compatibility with loads that were cleaned that way
    (it rejects some real leap days and yields some impossible keys).
    """
    if shift_after_parse:
        key = key_of_parts(*slash_parts(c, day_part=1, month_part=0))
        return key - offset * 10000
    return key_of_parts(*slash_parts(c, day_part=1, month_part=0, year_offset=offset))


def date_key(d: Column) -> Column:
    """Date to the number yyyyMMdd, as a long."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def key_to_date(key: Column) -> Column:
    """A yyyyMMdd number back to a date; NULL unless it names a real date."""
    year = F.floor(key / 10000).cast("int")
    month = (F.floor(key / 100) % 100).cast("int")
    day = (key % 100).cast("int")
    valid = key.between(10000101, 99991231) & month.between(1, 12) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(valid, F.make_date(year, month, day))


def day_first_date(c: Column) -> Column:
    """``d/M/yyyy`` text (Common Era) to a date; NULL unless a real date."""
    return key_to_date(day_first_key(c))


def be_month_first_date(c: Column, offset: int = BE_OFFSET) -> Column:
    """``M/d/yyyy`` Buddhist-Era text to a Common-Era date; NULL unless a real date."""
    return key_to_date(be_month_first_key(c, offset))
