"""Standard CSV text (RFC 4180 quoting) split with native regular expressions.

Records end in LF or CRLF outside quotes; a quoted field may hold
commas, doubled quotes and line breaks.  Only a field that starts with a
quote is quoted: elsewhere a quote, like a lone CR, is ordinary text, and so
is what follows a closing quote.  Possessive quantifiers keep the
regex engine from backtracking or recursing per character, so long quoted
fields are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_PLAIN}"

# One record (group 1) and its line terminator.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# One field (group 1), starting at the start of the record or right after a
# comma.  The comma is looked behind, not consumed, so an empty field (a
# zero-length match) never swallows the delimiter of the next one.
FIELD_PATTERN = rf"(?:^|(?<=,))((?:{_QUOTED})?+[^,]*+)"


def split_records(text: Column) -> Column:
    """CSV text to the array of its non-blank records, in order."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: r != "")


def split_fields(record: Column) -> Column:
    """One CSV record to the array of its raw (still quoted) fields."""
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble its quotes."""
    quoted = F.regexp_extract(field, f"^{_QUOTED}", 0)
    inner = F.regexp_replace(quoted.substr(F.lit(2), F.length(quoted) - 2), '""', '"')
    rest = field.substr(F.length(quoted) + 1, F.length(field))
    return F.when(quoted != "", F.concat(inner, rest)).otherwise(field)
