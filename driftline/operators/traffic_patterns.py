"""What stands out in the traffic: incidents, unusual hours and peak hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.scan import Run, running

QUARTER_SECONDS = 900
QUARTERS_A_DAY = 96


def with_incidents(alerts: DataFrame, quiet_seconds: int = 3600) -> DataFrame:
    """Add ``incident_start`` to alerts: those of a sensor that follow each
    other by ``quiet_seconds`` or less share one incident.

    Only the different times of a sensor's alerts are put in order, by running
    maxima, so a sensor with very many alerts is spread over many tasks."""
    times = alerts.select("sensor_id", "alert_time").distinct()
    known = running(times, ["alert_time"], [Run("before", "max", "alert_time", exclusive=True)], keys=["sensor_id"])
    gap = F.unix_micros("alert_time") - F.unix_micros("before")
    opens = F.when(F.col("before").isNull() | (gap > quiet_seconds * 1_000_000), F.col("alert_time"))
    starts = running(known.select("sensor_id", "alert_time", opens.alias("opens")), ["alert_time"],
                     [Run("incident_start", "max", "opens")], keys=["sensor_id"])
    return alerts.join(starts.drop("opens"), ["sensor_id", "alert_time"])


def incidents(marked: DataFrame) -> DataFrame:
    """One row per incident of :func:`with_incidents`."""
    return marked.groupBy("sensor_id", "incident_start").agg(
        F.max("alert_time").alias("incident_end"),
        F.count_if(F.col("alert_type") == "HIGH_VOLUME").alias("high_volume_alerts"),
        F.count_if(F.col("alert_type") == "VOLUME_DROP").alias("volume_drop_alerts"), F.max("volume").alias("max_volume"))


def with_usual_volume(hourly: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``usual_volume`` (the sensor's median at that hour
    of the day) and ``spread`` (the median distance from it).

    A sensor has one row a day for each hour of the day, so a window over them
    stays small.  Medians are taken in hundredths, which doubles hold exactly."""
    own = Window.partitionBy("sensor_id", "hour_of_day")
    rows = hourly.select("sensor_id", "hour_key", "hourly_avg_volume", F.right("hour_key", F.lit(2)).alias("hour_of_day"),
                         F.round(F.col("hourly_avg_volume") * 100).alias("cents"))
    rows = rows.withColumn("usual", F.median("cents").over(own)).withColumn("distance", F.abs(F.col("cents") - F.col("usual")))
    return rows.withColumn("middle", F.median("distance").over(own)).withColumns(
        {"usual_volume": F.col("usual") / 100, "spread": F.col("middle") / 100})


def unusual_hours(known: DataFrame, times: int = 5) -> DataFrame:
    """Rows of :func:`with_usual_volume` that lie more than ``times`` the spread
    from the usual volume; sensors that never vary at that hour have none."""
    return known.where((F.col("middle") > 0) & (F.col("distance") > times * F.col("middle"))).select(
        "sensor_id", "hour_key", "hourly_avg_volume", "usual_volume", "spread")


def peak_hours(readings: DataFrame) -> DataFrame:
    """Each intersection's busiest hour per date, in steps of a quarter-hour.

    ``peak_hour_factor`` is 1 where traffic was even over the hour and 0.25
    where it all came in one quarter.  Names count without surrounding spaces
    and in any case.  Readings are summed up per quarter-hour first; each sum
    then takes part in the four hours that can hold it."""
    slot = F.floor(F.unix_seconds("read_time") / QUARTER_SECONDS)
    quarters = (readings.select(F.upper(F.trim("intersection_name")).alias("intersection"), slot.alias("slot"), "volume")
                .where("intersection <> ''").groupBy("intersection", "slot").agg(F.sum("volume").alias("volume")))
    day, quarter = F.floor(F.col("slot") / QUARTERS_A_DAY), F.pmod("slot", F.lit(QUARTERS_A_DAY))
    starts = F.sequence(F.greatest(quarter - 3, F.lit(0)), F.least(quarter, F.lit(QUARTERS_A_DAY - 4)))
    hours = (quarters.select("intersection", day.alias("day"), F.explode(starts).alias("start"), "volume")
             .groupBy("intersection", "day", "start").agg(F.sum("volume").alias("total"), F.max("volume").alias("top")))
    best = hours.where("total > 0").groupBy("intersection", "day").agg(
        F.max(F.struct("total", (-F.col("start")).alias("earliest"), "top")).alias("b"))
    start = F.timestamp_seconds((F.col("day") * QUARTERS_A_DAY - F.col("b.earliest")) * QUARTER_SECONDS)
    return best.select("intersection", F.to_date(start).alias("date"), start.alias("peak_start"), F.col("b.total").alias("peak_volume"),
                       (F.col("b.total") / (4 * F.col("b.top"))).alias("peak_hour_factor"))
