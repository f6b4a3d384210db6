"""The daily traffic report over the stored metric tables.

Every operator reports all dates at once; ``date`` narrows it to one.  Top-k
lists are ``row_number`` per date, which Spark plans as a group limit.  The
inputs are final rows (one per sensor-hour, sensor-day, date); passing
changelog rows instead weights each key by its number of updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bands of hourly mean volume: upper bounds (inclusive) and their labels.
VOLUME_BANDS = [(10, "0-10"), (25, "11-25"), (50, "26-50"), (100, "51-100"), (None, "100+")]


def _hour_date(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("date", F.regexp_replace("hour_key", "-[0-9]{2}$", ""))


def _only(df: DataFrame, date: str | None) -> DataFrame:
    return df if date is None else df.filter(F.col("date") == date)


def _top(df: DataFrame, order, k: int | None) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)).cast("int"))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def report_peak(peaks: DataFrame, date: str | None = None) -> DataFrame:
    """The date's peak reading and its intersection."""
    return _only(peaks, date).select("date", "peak_volume", "peak_intersection")


def busiest_hours(hourly: DataFrame, date: str | None = None, k: int = 5) -> DataFrame:
    h = _only(_hour_date(hourly), date)
    top = _top(h, [F.desc("hourly_avg_volume"), "sensor_id", "hour_key"], k)
    return top.select("date", "rank", "sensor_id", "hour_key", "intersection_name", "hourly_avg_volume")


def availability_ranking(avail: DataFrame, date: str | None = None) -> DataFrame:
    top = _top(_only(avail, date), [F.desc("availability_percentage"), "sensor_id"], None)
    return top.select("date", "rank", "sensor_id", "availability_percentage", "received_windows")


def availability_summary(avail: DataFrame, date: str | None = None) -> DataFrame:
    return _only(avail, date).groupBy("date").agg(
        F.avg("availability_percentage").alias("avg_availability"),
        F.max("availability_percentage").alias("max_availability"),
        F.min("availability_percentage").alias("min_availability"),
        F.count(F.lit(1)).alias("sensors"))


def recent_alerts(alerts: DataFrame, date: str | None = None, k: int = 5) -> DataFrame:
    """Alerts per UTC date of ``alert_time``, and the ``k`` stored last
    (largest ``seq``; a volume-drop alert is stored after the high-volume
    alert of the same reading)."""
    a = alerts.withColumn("date", F.to_date("alert_time"))
    if date is not None:
        a = a.filter(F.col("date") == F.lit(date).cast("date"))
    counts = a.groupBy("date").agg(F.count(F.lit(1)).alias("alert_count"))
    top = _top(a, [F.desc("seq"), F.desc("alert_type")], k).join(counts, "date")
    return top.select("date", "rank", "alert_count", "seq", "alert_type", "sensor_id", "volume")


def hour_of_day_profile(hourly: DataFrame, date: str | None = None) -> DataFrame:
    h = _only(_hour_date(hourly), date).withColumn(
        "hour_of_day", F.substring("hour_key", -2, 2).try_cast("int"))
    return h.groupBy("date", "hour_of_day").agg(
        F.avg("hourly_avg_volume").alias("avg_volume"), F.count(F.lit(1)).alias("sensors"))


def top_intersections_by_volume(hourly: DataFrame, date: str | None = None, k: int = 5) -> DataFrame:
    h = _only(_hour_date(hourly), date).filter(F.col("intersection_name").isNotNull())
    g = h.groupBy("date", "intersection_name").agg(F.max("hourly_avg_volume").alias("max_hourly_avg"))
    top = _top(g, [F.desc("max_hourly_avg"), "intersection_name"], k)
    return top.select("date", "rank", "intersection_name", "max_hourly_avg")


def volume_histogram(hourly: DataFrame, date: str | None = None) -> DataFrame:
    """Sensor-hours per band of hourly mean volume; all five bands appear
    for every date, empty ones with 0, and a mean of 0 is in no band.  The
    bands are counted as columns and unpivoted, so no join is needed."""
    h = _only(_hour_date(hourly), date)
    v = F.col("hourly_avg_volume")
    conds, lower = [], 0
    for upper, label in VOLUME_BANDS:
        cond = (v > lower) if upper is None else ((v > lower) & (v <= upper))
        conds.append((label, cond))
        lower = upper
    counts = h.groupBy("date").agg(*[F.count_if(c).alias(f"b{i}") for i, (_, c) in enumerate(conds)])
    stacked = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(conds))
    return counts.selectExpr("date", f"stack({len(conds)}, {stacked}) as (volume_range, sensor_hours)")


def daily_report(peaks: DataFrame, avail: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per date with availability rows: peak, availability summary and the
    number of alerts whose UTC date is that date."""
    summ = availability_summary(avail)
    counts = alerts.groupBy(F.date_format("alert_time", "yyyy-MM-dd").alias("date")) \
        .agg(F.count(F.lit(1)).alias("alert_count"))
    out = summ.join(peaks.select("date", "peak_volume", "peak_intersection"), "date", "left") \
        .join(counts, "date", "left")
    return out.select("date", "peak_volume", "peak_intersection", "avg_availability", "max_availability",
                      "min_availability", F.coalesce(F.col("alert_count"), F.lit(0)).alias("alert_count"))
