"""The traffic metrics processor as a restartable Structured Streaming query.

The raw topic (a Kafka topic, or a folder of message files with the same
columns) is decoded once per micro-batch.  Changelogs and alerts come from the
operators of :mod:`driftline.operators.traffic`, whose scans spread a busy
sensor or date over many tasks.  What came before enters as one row per sensor
and hour: the ``hours`` table, which each micro-batch takes from the one before
and writes anew.  Every update is also published as a keyed message by the
micro-batch that made it, so a restart without new input writes nothing.

Redelivered messages are recognised by their identity, however late they come;
the state for this holds every identity seen.  Per-record outputs follow
arrival order, which must agree with ``seq`` across micro-batches (rows inside
one micro-batch are sorted by ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions import scan
from driftline.operators import traffic as T
from driftline.sources.messages import MESSAGE_ID
from driftline.sources.metrics import alert_messages, metric_messages
from driftline.streaming.batches import BatchTables, stream_source, table_glob

_HOURS = ("sensor_id string, date_key string, hour int, hour_key string, volume long, records long, "
          "opened struct<batch: int, seq: long>, "
          "last struct<batch: int, seq: long, intersection_name: string, read_time: timestamp>, "
          "peak struct<volume: long, batch: int, seq: long, intersection_name: string>")
_HOUR_KEYS = ["sensor_id", "date_key", "hour", "hour_key"]
_CHANGELOGS = {
    "hourly_changelog": "seq long, sensor_id string, hour_key string, intersection_name string, "
                        "hourly_avg_volume double, total_volume long, record_count long",
    "availability": "seq long, sensor_id string, date string, availability_percentage double, "
                    "received_windows long, total_windows long",
    "alerts": "seq long, alert_type string, sensor_id string, intersection string, volume long, threshold double, "
              "recent_average double, alert_time timestamp",
    "peaks": "seq long, date string, peak_volume long, peak_intersection string",
}
_MESSAGES = "topic string, key string, value string, seq long"
_QUARANTINE = ("kafka_topic string, kafka_partition int, kafka_offset long, key string, msg_time timestamp, "
               "raw_value string")


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Decoded messages without redelivered copies.  There is no watermark,
    since it would also drop messages that arrive out of order."""
    return T.decode_sensor_messages(messages.dropDuplicates(MESSAGE_ID), dedupe=False)


def _order(new: bool, *columns: str):
    """Arrival order: earlier micro-batches first, and no ties where ``seq`` repeats or is null."""
    return F.struct(F.lit(new).alias("new"), *(F.col(c).cast("long").alias(n) for c, n in zip(columns, ("seq", "partition", "offset"))))


def _hours_after(before: DataFrame, own: DataFrame, batch: int) -> DataFrame:
    """The hours known so far with a micro-batch's readings added."""
    number = F.lit(batch)
    new = own.select(*_HOUR_KEYS, "volume", F.lit(1).cast("long").alias("records"), F.struct(number.alias("batch"), "seq").alias("opened"),
                     F.struct(number.alias("batch"), "seq", "intersection_name", "read_time").alias("last"),
                     F.struct("volume", (-number).alias("batch"), (-F.col("seq")).alias("seq"), "intersection_name").alias("peak"))
    return before.union(new).groupBy(*_HOUR_KEYS).agg(
        F.sum("volume").alias("volume"), F.sum("records").alias("records"), F.min("opened").alias("opened"),
        F.max("last").alias("last"), F.max("peak").alias("peak"))


def _earlier_rows(hours: DataFrame) -> DataFrame:
    """One row per known hour, numbered in the order in which the sensor's hours were opened."""
    place = F.row_number().over(Window.partitionBy("sensor_id").orderBy("opened"))
    return (hours.select(*_HOUR_KEYS, "volume", "records", F.col("peak.volume").alias("peak_volume"), place.alias("place"))
            .withColumn("seq", _order(False, "place", "place", "place")).drop("place"))


def final_rows(hours: DataFrame) -> dict[str, DataFrame]:
    """Hourly, peak and availability rows as they stand, each keyed by its
    sensor, hour or date."""
    hourly = hours.select(
        "sensor_id", "hour_key", F.col("last.intersection_name").alias("intersection_name"),
        T.round_ratio_half_even(F.col("volume"), F.col("records"), 2).alias("hourly_avg_volume"),
        F.col("volume").alias("total_volume"), F.col("records").alias("record_count"), F.col("last.read_time").alias("last_read_time"))
    best = hours.groupBy(F.col("date_key").alias("date")).agg(F.max("peak").alias("p")).where("p.volume > 0")
    peaks = best.select("date", F.col("p.volume").alias("peak_volume"), F.col("p.intersection_name").alias("peak_intersection"))
    return {"hourly_averages": hourly, "daily_peaks": peaks, "sensor_availability": T.sensor_availability(hours)}


def _writer(tables: BatchTables, alerts_only: bool):
    def write(decoded: DataFrame, batch: int) -> None:
        held = scan.held()
        decoded = tables.write("decoded", decoded, batch)
        own = T.traffic_readings(decoded, keep=("kafka_partition", "kafka_offset"))
        before = tables.before("hours", _HOURS, batch)
        hours = tables.write("hours", _hours_after(before, own, batch), batch)
        tables.write("quarantine", T.quarantined(decoded), batch)
        own = own.withColumn("seq", _order(True, "seq", "kafka_partition", "kafka_offset")).drop("kafka_partition", "kafka_offset")
        rows = own.withColumns({"records": F.lit(1).cast("long"), "peak_volume": F.col("volume")}) \
            .unionByName(_earlier_rows(before), allowMissingColumns=True)
        changes = {"alerts": T.traffic_alerts(own, T.recent_average(rows))}
        if not alerts_only:
            changes |= {
                "hourly_changelog": T.hourly_average_changelog(rows).drop("date_key"),
                "availability": T.availability_changelog(rows),
                "peaks": T.daily_peak_changelog(rows.withColumn("volume", F.col("peak_volume"))),
            }
        made = {name: tables.write(name, changed.where("seq.new").withColumn("seq", F.col("seq.seq")), batch)
                for name, changed in changes.items()}
        if alerts_only:
            tables.write("topics", alert_messages(made["alerts"]), batch)
        else:
            tables.write("topics", metric_messages(made["hourly_changelog"], made["peaks"], made["availability"], made["alerts"]), batch)
            for name, final in final_rows(hours).items():
                tables.write(f"tables/{name}", final, batch)
        scan.release(held)
    return write


def run_traffic_metrics_stream(spark: SparkSession, messages_path: str, out: str, source_is_table_file: bool = True,
                               max_files: int | None = None, alerts_only: bool = False) -> dict[str, DataFrame]:
    """Consume the available input (a restart goes on from the checkpoint) and
    return what is stored: final ``hourly`` rows, the changelogs, the published
    ``topics`` and the ``quarantine`` of undecodable messages.  With
    ``alerts_only`` only alerts are worked out and published.  ``max_files``
    bounds the files per micro-batch.

    Beside these, ``tables/`` holds the final hourly, peak and availability
    rows; the part of the last micro-batch is the current table."""
    path = table_glob(messages_path) if source_is_table_file else messages_path
    tables = BatchTables(spark, out)
    tables.consume(decoded_stream(stream_source(spark, path, max_files=max_files)), "metrics", _writer(tables, alerts_only))
    stored = {name: tables.all(name, schema).drop("batch") for name, schema in _CHANGELOGS.items() if not alerts_only or name == "alerts"}
    return {"hourly": final_rows(tables.latest("hours", _HOURS))["hourly_averages"], "topics": tables.all("topics", _MESSAGES).drop("batch"),
            "quarantine": tables.all("quarantine", _QUARANTINE).drop("batch")} | stored
