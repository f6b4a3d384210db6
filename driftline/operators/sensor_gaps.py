"""When traffic sensors were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.scan import Run, running


def sensor_outages(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """``sensor_id, outage_start, outage_end, missing_windows`` for every
    unbroken run of windows of ``minutes`` without a reading between two with
    one.

    Each window that has a reading looks back at the sensor's one before.  The
    look back is a running maximum, so a busy sensor is spread over many tasks.
    Time before a sensor's first and after its last reading is no outage.
    """
    size = minutes * 60
    number = F.floor(F.unix_micros("read_time") / (size * 1_000_000))
    reported = readings.select("sensor_id", number.alias("slot")).distinct()
    known = running(reported, ["slot"], [Run("before", "max", "slot", exclusive=True)], keys=["sensor_id"])
    return known.where(F.col("slot") > F.col("before") + 1).select(
        "sensor_id", F.timestamp_seconds((F.col("before") + 1) * size).alias("outage_start"),
        F.timestamp_seconds(F.col("slot") * size).alias("outage_end"), (F.col("slot") - F.col("before") - 1).alias("missing_windows"))
