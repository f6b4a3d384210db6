"""The open-data export of sensor readings, where every cell is text.

Cleaning keeps rows that have their ids, types the twelve numeric columns
(bad text becomes null, integers drop decimals and default to 0, the bin
length to 900 seconds), and shapes each row into the reading record that
is published downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numeric import as_double, as_int, as_long, finite_or_null
from driftline.functions.scan import Run, running

REQUIRED = ["record_id", "atd_device_id", "intersection_name"]
LONG_COLUMNS = ["volume"]
INT_COLUMNS = ["month", "day", "year", "hour", "minute", "day_of_week", "bin_duration"]
DOUBLE_COLUMNS = ["speed_average", "speed_stddev", "seconds_in_zone_average", "seconds_in_zone_stddev"]
RECORD_COLUMNS = ["record_id", "atd_device_id", "read_date", "intersection_name", "direction", "movement",
                  "heavy_vehicle", "volume", "speed_average", "speed_stddev", "seconds_in_zone_average",
                  "seconds_in_zone_stddev", "month", "day", "year", "hour", "minute", "day_of_week", "bin_duration"]
DEFAULT_BIN_SECONDS = 900
UNKNOWN = "unknown"

# POINT (lon lat): two decimal numbers inside the parentheses.
_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
POINT_PATTERN = rf"^POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)$"


def null_profile(raw: DataFrame) -> DataFrame:
    """Null cells per column in one pass; ``''`` and ``NaN`` text are not null."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in raw.columns)
    return counts.selectExpr(f"stack({len(raw.columns)}, {stacked}) as (column_name, missing_count)")


def _number(c: str) -> F.Column:
    return finite_or_null(as_double(F.trim(F.col(c))))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed reading records from the text export (repeated rows stay)."""
    present = [c for c in REQUIRED if c in raw.columns]
    keep = raw
    for c in present:
        keep = keep.filter(F.col(c).isNotNull() & (F.col(c) != ""))
    typed = {}
    for c in LONG_COLUMNS:
        typed[c] = F.coalesce(as_long(_number(c)), F.lit(0)).cast("long")
    for c in INT_COLUMNS:
        default = DEFAULT_BIN_SECONDS if c == "bin_duration" else 0
        typed[c] = F.coalesce(as_int(_number(c)), F.lit(default)).cast("int")
    for c in DOUBLE_COLUMNS:
        typed[c] = _number(c)
    typed["heavy_vehicle"] = F.coalesce(F.lower(F.col("heavy_vehicle")) == "true", F.lit(False))
    return keep.withColumns(typed)


def reading_records(clean: DataFrame) -> DataFrame:
    """The published reading record, in field order."""
    return clean.select(*RECORD_COLUMNS)


def ingest_summary(records: DataFrame) -> DataFrame:
    return records.agg(
        F.count(F.lit(1)).alias("records"), F.sum("volume").alias("total_volume"),
        F.avg(F.coalesce(F.col("speed_average"), F.lit(0.0))).alias("avg_speed"),
        F.count_distinct("intersection_name").alias("intersections"))


def with_coordinates(df: DataFrame, col: str = "location") -> DataFrame:
    """``POINT (lon lat)`` text to ``longitude`` and ``latitude``; anything
    else leaves both null."""
    ok = F.coalesce(F.col(col).rlike(POINT_PATTERN), F.lit(False))
    lon = F.regexp_extract(F.col(col), POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(F.col(col), POINT_PATTERN, 2).try_cast("double")
    return df.withColumns({"longitude": F.when(ok, lon), "latitude": F.when(ok, lat)})


def sequence_readings(records: DataFrame) -> DataFrame:
    """Replay order: by ``read_date`` text (missing first), then
    ``record_id``; ``sequence_id`` numbers rows from 1 with a global running
    count, and the message key is ``<intersection>_<direction>``."""
    numbered = running(records, ["read_date", "record_id"], [Run("sequence_id", "count")])
    key = F.concat_ws("_", F.coalesce(F.col("intersection_name"), F.lit(UNKNOWN)),
                      F.coalesce(F.col("direction"), F.lit(UNKNOWN)))
    return numbered.select("sequence_id", "record_id", "read_date", key.alias("message_key"), "volume")
