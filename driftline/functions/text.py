"""Tokenising and text-shape helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A clock time as top and ifstat print it.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def tokens(line: Column, separators: str = r"\s") -> Column:
    """Runs of characters that are not white space, in order.  Unlike
    ``split`` this never yields an empty first token for an indented line."""
    return F.regexp_extract_all(line, F.lit(f"[^{separators}]+"), 0)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def strip_white(text: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def preview(text: Column, width: int, default: str = "") -> Column:
    """The first ``width`` characters, followed by ``...`` only when the text
    is longer; characters are Unicode code points."""
    t = F.coalesce(text, F.lit(default))
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
