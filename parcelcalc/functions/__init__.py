"""Column expressions: key handling, month keys and rounding.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of them is a UDF.
"""

from parcelcalc.functions.keys import (
    account_key,
    customer_number,
    customer_of,
    customer_problem,
    identifier,
    is_valid_customer,
    normalize_code,
    procedure_of,
    strip_text,
)
from parcelcalc.functions.numeric import round_half_even, round_significant, safe_ratio
from parcelcalc.functions.periods import month_key_of, month_key_from_parts

__all__ = [
    "account_key",
    "customer_number",
    "customer_of",
    "customer_problem",
    "identifier",
    "is_valid_customer",
    "month_key_from_parts",
    "month_key_of",
    "normalize_code",
    "procedure_of",
    "round_half_even",
    "round_significant",
    "safe_ratio",
    "strip_text",
]
