"""Rounding rules.

Two rules occur.  Double results round half to even on the scaled value,
``rint(x * 10^n) / 10^n``, which is what NumPy-style rounding gives.  Decimal
results from the live view round half away from zero on the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals; clears negative zero."""
    x = col.cast("double")
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_decimal_even(col: Column, digits: int) -> Column:
    """Round an exact decimal half to even, then return it as a double."""
    return F.bround(col, digits).cast("double") + F.lit(0.0)


def round_half_up(col: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero, then return it as a double."""
    return F.round(col, digits).cast("double") + F.lit(0.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when the denominator is null or zero."""
    return F.when(den != 0, num / den)
