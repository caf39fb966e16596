"""Column -> Column rules used by the cleaning step and the reports.

Every function here builds a native Spark expression, so it runs inside
whole-stage code generation and works with ANSI mode on.
"""

from roadledger.functions.values import (
    decimal_double,
    lenient_int,
    null_if_missing,
    tristate,
)
from roadledger.functions.dates import (
    be_month_first_date,
    be_month_first_key,
    date_key,
    day_first_date,
    day_first_key,
    key_to_date,
)
from roadledger.functions.keys import person_key
from roadledger.functions.clock import time_key_of_record, time_token

__all__ = [
    "be_month_first_date",
    "be_month_first_key",
    "date_key",
    "day_first_date",
    "day_first_key",
    "decimal_double",
    "key_to_date",
    "lenient_int",
    "null_if_missing",
    "person_key",
    "time_key_of_record",
    "time_token",
    "tristate",
]
