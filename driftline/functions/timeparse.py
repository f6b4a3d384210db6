"""Strict ISO-8601 parsing.

Spark's cast accepts far more than ISO date-times (a bare ``2024`` becomes a
timestamp), so every parse is guarded by a pattern first.  Text without a zone
is read as UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' (or one space where allowed), hh:mm:ss, optional fraction, optional zone.
_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})?"


def iso_pattern(allow_space: bool, allow_offset: bool) -> str:
    sep = "[T ]" if allow_space else "T"
    zone = _ZONE if allow_offset else "Z?"
    return rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?{zone}$"


def iso_timestamp(text: Column, allow_space: bool = False, allow_offset: bool = True) -> Column:
    """Parse ISO-8601 text to a timestamp, or null when it is not one."""
    t = F.regexp_replace(text, " ", "T")
    zoned = F.when(t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    colon = F.regexp_replace(zoned, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.when(text.rlike(iso_pattern(allow_space, allow_offset)), colon.try_cast("timestamp"))
