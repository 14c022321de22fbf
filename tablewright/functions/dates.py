"""Dates and timestamps read from text or integers, without failing on junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text without zone, as trip records store it: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to a zone-less timestamp; NULL for anything else."""
    t = _col(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def year_to_date(c: Column | str) -> Column:
    """An integer year to 1 January of that year; NULL when outside 1000-9999."""
    y = _col(c).try_cast("int")
    return F.when(y.between(1000, 9999), F.make_date(y, F.lit(1), F.lit(1)))
