"""Metric and alert updates on the wire, and their routing into tables.

The processor publishes three kinds of metric updates on one topic, told
apart by ``metric_type`` and keyed by sensor (peaks by date), and alerts on a
second topic keyed by sensor.  Routing splits them back into four tables;
updates of an unknown kind or without their key are dropped.  Tables are
partitioned by date, and each write goes to its own ``batch=<id>`` folder in
overwrite mode, so replaying a batch after a restart replaces it instead of
adding it twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_TOPIC = "traffic-metrics"
ALERTS_TOPIC = "traffic-alerts"

_SCHEMAS = {
    "hourly_averages": T.StructType([
        T.StructField("sensor_id", T.StringType()), T.StructField("intersection_name", T.StringType()),
        T.StructField("hour_key", T.StringType()), T.StructField("hourly_avg_volume", T.DoubleType()),
        T.StructField("total_volume", T.LongType()), T.StructField("record_count", T.LongType()),
        T.StructField("seq", T.LongType()), T.StructField("date", T.StringType())]),
    "daily_peaks": T.StructType([
        T.StructField("date", T.StringType()), T.StructField("peak_volume", T.LongType()),
        T.StructField("peak_intersection", T.StringType()), T.StructField("seq", T.LongType())]),
    "sensor_availability": T.StructType([
        T.StructField("sensor_id", T.StringType()), T.StructField("date", T.StringType()),
        T.StructField("availability_percentage", T.DoubleType()), T.StructField("received_windows", T.LongType()),
        T.StructField("total_windows", T.LongType()), T.StructField("seq", T.LongType())]),
    "traffic_alerts": T.StructType([
        T.StructField("alert_type", T.StringType()), T.StructField("sensor_id", T.StringType()),
        T.StructField("intersection", T.StringType()), T.StructField("volume", T.LongType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("recent_average", T.DoubleType()),
        T.StructField("alert_time", T.TimestampType()), T.StructField("seq", T.LongType()),
        T.StructField("date", T.StringType())]),
}
_KIND = {"hourly_averages": "hourly_average", "daily_peaks": "daily_peak",
         "sensor_availability": "sensor_availability"}
_REQUIRED = {"hourly_averages": ["sensor_id", "hour_key"], "daily_peaks": ["date"],
             "sensor_availability": ["sensor_id", "date"], "traffic_alerts": ["sensor_id"]}


def _json(df: DataFrame, kind: str | None, fields: list) -> F.Column:
    tag = [F.lit(kind).alias("metric_type")] if kind else []
    return F.to_json(F.struct(*tag, *fields))


def metric_messages(hourly_cl: DataFrame, peak_cl: DataFrame, avail_cl: DataFrame, alerts: DataFrame) -> DataFrame:
    """All updates as ``(topic, key, value, seq)`` messages."""
    hourly = hourly_cl.select(
        F.lit(METRICS_TOPIC).alias("topic"), F.col("sensor_id").alias("key"),
        _json(hourly_cl, "hourly_average", ["sensor_id", "intersection_name", "hour_key", "hourly_avg_volume",
                                            "total_volume", "record_count"]).alias("value"), "seq")
    peak = peak_cl.select(
        F.lit(METRICS_TOPIC).alias("topic"), F.col("date").alias("key"),
        _json(peak_cl, "daily_peak", ["date", "peak_volume", "peak_intersection"]).alias("value"), "seq")
    avail = avail_cl.select(
        F.lit(METRICS_TOPIC).alias("topic"), F.col("sensor_id").alias("key"),
        _json(avail_cl, "sensor_availability", ["sensor_id", "date", "availability_percentage", "received_windows",
                                                "total_windows"]).alias("value"), "seq")
    return hourly.unionByName(peak).unionByName(avail).unionByName(alert_messages(alerts))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as messages keyed by sensor."""
    return alerts.select(
        F.lit(ALERTS_TOPIC).alias("topic"), F.col("sensor_id").alias("key"),
        _json(alerts, None, [F.col("alert_type").alias("type"), "sensor_id", "intersection", "volume", "threshold",
                             "recent_average", F.date_format("alert_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
                             .alias("timestamp")]).alias("value"), "seq")


def read_alerts(msgs: DataFrame) -> DataFrame:
    """The alerts on the alert topic, each with the key of its message."""
    schema = "type string, sensor_id string, intersection string, volume long, threshold double, recent_average double, timestamp timestamp"
    return msgs.where(F.col("topic") == ALERTS_TOPIC).withColumn("v", F.from_json("value", schema)).select(
        F.col("key").alias("message_key"), "seq", F.col("v.type").alias("alert_type"), "v.sensor_id", "v.intersection", "v.volume",
        "v.threshold", "v.recent_average", F.col("v.timestamp").alias("alert_time"))


def route_metrics(msgs: DataFrame) -> dict[str, DataFrame]:
    """Split update messages into the four result tables."""
    fields = ["metric_type", "sensor_id", "intersection_name", "hour_key", "hourly_avg_volume", "total_volume",
              "record_count", "date", "peak_volume", "peak_intersection", "availability_percentage",
              "received_windows", "total_windows", "type", "intersection", "volume", "threshold",
              "recent_average", "timestamp"]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    m = msgs.withColumn("_v", F.from_json("value", schema)).select("topic", "seq", "_v.*")
    out = {}
    for name, kind in _KIND.items():
        sel = m.filter((F.col("topic") == METRICS_TOPIC) & (F.col("metric_type") == kind))
        if name == "hourly_averages":
            sel = sel.withColumn("date", F.regexp_replace("hour_key", "-[0-9]{2}$", ""))
        out[name] = sel
    out["traffic_alerts"] = m.filter(F.col("topic") == ALERTS_TOPIC).withColumns({
        "alert_type": F.col("type"), "intersection": F.coalesce(F.col("intersection"), F.lit("")),
        "alert_time": F.col("timestamp").try_cast("timestamp")}) \
        .withColumn("date", F.date_format("alert_time", "yyyy-MM-dd"))
    typed = {}
    for name, df in out.items():
        cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in _SCHEMAS[name].fields]
        sel = df.select(*cols)
        for k in _REQUIRED[name]:
            sel = sel.filter(F.col(k).isNotNull())
        typed[name] = sel
    return typed


def store_metric_tables(tables: dict[str, DataFrame], path: str, batch_id: int) -> dict[str, DataFrame]:
    """Write each table for one batch (idempotent per ``batch_id``) and
    return every stored batch of each table."""
    for name, df in tables.items():
        df.write.mode("overwrite").partitionBy("date").parquet(f"{path}/{name}/batch={int(batch_id)}")
    return read_metric_tables(next(iter(tables.values())).sparkSession, path)


def read_metric_tables(spark, path: str) -> dict[str, DataFrame]:
    """Every stored batch of the four tables under ``path`` (a table with
    no batch yet is empty)."""
    stored = {}
    for name, schema in _SCHEMAS.items():
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.IntegerType())])
        target = f"{path}/{name}"
        try:
            stored[name] = spark.read.schema(full).option("basePath", target).parquet(target)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored[name] = spark.createDataFrame([], full)
    return stored
