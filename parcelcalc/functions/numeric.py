"""Rounding and division with the semantics of the monthly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even.

    The value is scaled and rounded with ``rint``, which rounds the binary
    double (1.015 becomes 1.01), unlike ``round``/``bround`` which round its
    decimal text.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_significant(c: Column | str, digits: int = 2) -> Column:
    """Round an integer to ``digits`` significant digits, halves to even.

    The number of digits counts the characters of the plain decimal text, so a
    minus sign counts as a digit: -1250 becomes -1000.
    """
    value = _col(c).cast("long")
    width = F.length(value.cast("string"))
    step = F.pow(F.lit(10.0), (width - F.lit(digits)).cast("double"))
    rounded = (F.rint(value.cast("double") / step) * step).cast("long")
    return F.when(width <= digits, value).otherwise(rounded)
