"""Customer numbers and billing-account keys.

A billing account (``abrnr``) is the 10-character customer number followed by
the 2-character procedure code and the participation code.  Keys are text:
leading zeros and surrounding spaces are significant unless a rule says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcalc.params import CUSTOMER_MAX, CUSTOMER_MIN

# The Unicode white-space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space at both ends; inner white space and NULL stay.

    A character-set trim, not a regular expression, so it costs about as
    much as a plain ``trim``.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def account_key(customer: Column | str, procedure: Column | str, participation: Column | str) -> Column:
    """Concatenate the three account parts; NULL when any part is NULL."""
    return F.concat(_col(customer), _col(procedure), _col(participation))


def customer_of(account: Column | str) -> Column:
    """The customer number: the first 10 characters of an account."""
    return F.substring(_col(account), 1, 10)


def procedure_of(account: Column | str) -> Column:
    """Characters 11 and 12 of an account; NULL when the account is shorter."""
    c = _col(account)
    return F.when(F.length(c) >= 12, F.substring(c, 11, 2))


def _significant_digits(text: Column) -> Column:
    """The digits of an all-digit text without leading zeros ('' for zero)."""
    return F.ltrim(text, F.lit("0"))


def _in_customer_range(digits: Column) -> Column:
    """Whether significant digits lie in the customer range, compared as text.

    Without leading zeros, a number has 10 digits exactly when it lies in
    1,000,000,000..9,999,999,999, and equal-length digit strings compare like
    their numbers, so no cast (and no overflow) is needed.
    """
    lo, hi = str(CUSTOMER_MIN), str(CUSTOMER_MAX)
    return (F.length(digits) == len(lo)) & (digits >= F.lit(lo)) & (digits <= F.lit(hi))


def _all_digits(text: Column) -> Column:
    return text.rlike(r"^[0-9]+$")


def customer_number(c: Column | str) -> Column:
    """The numeric value of a customer-number text, or NULL.

    White space at both ends is ignored; anything but ASCII digits gives NULL.
    Values with more than 18 significant digits are returned as a number
    above the valid range instead of overflowing.
    """
    text = strip_text(c)
    digits = _significant_digits(text)
    return (
        F.when(~_all_digits(text), F.lit(None).cast("long"))
        .when(digits == "", F.lit(0).cast("long"))
        .when(F.length(digits) > 18, F.lit(CUSTOMER_MAX + 1).cast("long"))
        .otherwise(digits.cast("long"))
    )


def is_valid_customer(c: Column | str) -> Column:
    """True when the text, trimmed, is a whole number in the customer range."""
    text = strip_text(c)
    return F.coalesce(_all_digits(text) & _in_customer_range(_significant_digits(text)), F.lit(False))


def customer_problem(c: Column | str) -> Column:
    """Why a customer-number text is unusable, or NULL when it is valid.

    ``null`` for NULL, ``leer`` for empty or all white space,
    ``nicht_numerisch`` when the trimmed text is not all ASCII digits and
    ``ausserhalb`` when the number lies outside the customer range.
    """
    c = _col(c)
    text = strip_text(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(text == "", F.lit("leer"))
        .when(~_all_digits(text), F.lit("nicht_numerisch"))
        .when(~_in_customer_range(_significant_digits(text)), F.lit("ausserhalb"))
    )


def normalize_code(c: Column | str, width: int = 10) -> Column:
    """Left-pad a code with zeros to ``width``, after any leading sign.

    NULL stays NULL, a value of only white space becomes one space, longer
    values are never truncated, white space is never removed, and a result of
    only zeros becomes one space.
    """
    c = _col(c)
    signed = c.startswith("+") | c.startswith("-")
    padded = (
        F.when(F.length(c) >= width, c)
        .when(signed, F.concat(c.substr(F.lit(1), F.lit(1)), F.lpad(c.substr(F.lit(2), F.length(c)), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((c != "") & (strip_text(c) == ""), F.lit(" "))
        .when(padded == "0" * width, F.lit(" "))
        .otherwise(padded)
    )


def identifier(*cols: Column | str, sep: str = "-") -> Column:
    """Join columns as text with ``sep``; a NULL part leaves an empty slot."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
