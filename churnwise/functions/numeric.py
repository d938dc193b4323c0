"""Rounding and exact sums.

Scores and money are rounded half to even on the scaled value, ``rint(x * 10^d) / 10^d``.
This is neither ``F.round`` (half up on the decimal text) nor ``F.bround`` (half even on
the decimal text); for scores such as 70.18 x 25 it is the only one of the three that
gives 17.55.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r(x: Column | str, d: int) -> Column:
    """Round half to even on ``x * 10^d``, then scale back."""
    scale = float(10**d)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def exact_sum(x: Column | str, scale: int = 2) -> Column:
    """Sum of values that carry at most ``scale`` decimals, exact and order independent.

    Summing doubles depends on partitioning in the last bits; summing the values as
    decimals does not.  The result is cast back to double.
    """
    return F.sum(col_(x).cast(DecimalType(20, scale))).cast("double")


def exact_mean(x: Column | str, scale: int = 2) -> Column:
    """Mean of values with at most ``scale`` decimals, from an exact decimal sum."""
    c = col_(x)
    return F.try_divide(F.sum(c.cast(DecimalType(20, scale))).cast("double"), F.count(c).cast("double"))


def is_bad_number(x: Column | str) -> Column:
    """True for null or NaN."""
    c = col_(x)
    return c.isNull() | F.isnan(c)
