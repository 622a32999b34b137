"""Month keys as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key_of(day: Column | str) -> Column:
    """``yyyyMM`` integer of a date or timestamp column."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_key_from_parts(year: Column | str, month: Column | str) -> Column:
    """``yyyyMM`` integer from separate year and month columns."""
    return (_col(year) * 100 + _col(month)).cast("int")
