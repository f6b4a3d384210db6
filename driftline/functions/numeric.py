"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A decimal number, or one of the names of values that are not finite.
_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def as_double(text: Column) -> Column:
    """Text (or a number) to double; text that is not a number gives null.
    Spark's cast alone would also take ``5d`` and ``0x1p3``.  White space
    around the number is ignored and ``NaN`` stays NaN."""
    return F.when(text.cast("string").rlike(_NUMBER), text.try_cast("double"))


def finite_or_null(x: Column) -> Column:
    """Null for NaN and the infinities."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(x)


def as_long(text: Column) -> Column:
    """Text or number to a 64-bit integer, dropping decimals (``37.0`` is 37,
    ``-2.7`` is -2); anything else gives null."""
    direct = text.try_cast("long")
    via_double = finite_or_null(as_double(text)).try_cast("long")
    return F.coalesce(direct, via_double)


def as_int(text: Column) -> Column:
    """As :func:`as_long`, for 32-bit integers."""
    return as_long(text).try_cast("int")


def round_ratio_half_even(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, ties to even, decided on
    the exact integer ratio rather than on a binary double.

    Both inputs are integers and ``den`` is positive.  The result is a double.
    """
    scale = 10 ** places
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    a = F.abs(n)
    r = a % d
    q = ((a - r) / d).cast("long")
    bump = F.when((r * 2 > d) | ((r * 2 == d) & (q % 2 == 1)), 1).otherwise(0)
    signed = F.when(n < 0, -(q + bump)).otherwise(q + bump)
    return signed / F.lit(float(scale))
