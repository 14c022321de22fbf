"""Column functions: typed readings of text, exact rounding, dates."""

from tablewright.functions.dates import text_to_timestamp, year_to_date
from tablewright.functions.numbers import (
    exact_round,
    is_decimal_numeral,
    text_to_double,
    text_to_int,
    to_exact_decimal,
)

__all__ = [
    "exact_round",
    "is_decimal_numeral",
    "text_to_double",
    "text_to_int",
    "text_to_timestamp",
    "to_exact_decimal",
    "year_to_date",
]
