"""Numbers held as text, and exact decimal rounding.

Source systems often store numbers as text (``'.00'``, ``'-19'``, ``' 1.20'``,
and junk such as ``'N/A'`` or ``'1,5'``). Spark's plain cast raises on junk
under ANSI mode, so every reading here validates the text with a pattern
first and yields NULL for anything that is not a plain numeral.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional point, at least one digit.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# An integer numeral: optional sign and digits only ('1.0' is not one).
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_numeral(c: Column | str) -> Column:
    """True when the text, trimmed of surrounding spaces, is a decimal numeral."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_NUMERAL), F.lit(False))


def text_to_double(c: Column | str) -> Column:
    """Text to double when it is a trimmed decimal numeral, else NULL; never raises."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("double"))


def text_to_int(c: Column | str) -> Column:
    """Text to int when it is a trimmed integer numeral that fits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_NUMERAL), t.try_cast("int"))


def to_exact_decimal(c: Column | str, scale: int = 8, precision: int = 28) -> Column:
    """A double taken to ``scale`` decimals as an exact decimal; NULL for NaN/inf/overflow."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def exact_round(c: Column | str, places: int, offset: float | int = 0, scale: int = 8) -> Column:
    """Round ``c + offset`` to ``places`` decimals, halves away from zero, as a double.

    The value is first taken to ``scale`` decimals as an exact decimal, so the
    result does not depend on binary floating point ties (1.005 rounds to 1.01).
    A value too large for such a decimal has no digits left to round and stays
    a double; only NULL and NaN give NULL.
    """
    value = _col(c).cast("double")
    d = to_exact_decimal(c, scale)
    if offset:
        d = d + F.lit(Decimal(str(offset)))
    large = F.when(~F.isnan(value), value + F.lit(float(offset)))
    return F.coalesce(F.round(d, places).cast("double"), large)
