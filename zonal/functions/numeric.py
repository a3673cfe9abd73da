"""Numeric parsing and rounding as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same, also accepting infinity spelled 'inf' or 'infinity' in any case.
DECIMAL_OR_INF_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$"
# An integer literal.
INTEGER_PATTERN = r"^[+-]?\d+$"


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing whitespace (not only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def coerce_number(col: Column, allow_inf: bool = False) -> Column:
    """Parse text as a double when, trimmed, it is a decimal number; otherwise NULL.

    The pattern test comes first because a plain cast also accepts forms such
    as ``1d`` or ``NaN`` that are not numbers in the exported files.
    """
    text = strip_ws(col.cast("string"))
    pattern = DECIMAL_OR_INF_PATTERN if allow_inf else DECIMAL_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("double"))


def round_half_even(col: Column, digits: int) -> Column:
    """Round the double value half to even at ``digits`` decimals (0.125 -> 0.12)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
