"""Hourly traffic totals that are published once, when they can no longer change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions import scan
from driftline.functions.scan import Run, running
from driftline.operators import traffic as T
from driftline.streaming.batches import BatchTables, stream_source
from driftline.streaming.traffic_stream import decoded_stream

_HOUR = "sensor_id string, hour_start timestamp, total_volume long, record_count long"
ARRIVAL = ("msg_time", "kafka_topic", "kafka_partition", "kafka_offset")


def run_hour_close_stream(spark: SparkSession, messages_path: str, out: str, wait_hours: int = 48) -> DataFrame:
    """Total the readings of every sensor and hour; an hour closes ``wait_hours``
    after its end, by the latest reading time seen from any sensor.

    Closed hours are published to ``closed`` and forgotten; ``open`` carries the
    others on.  Readings whose hour was closed when they arrived go to ``late``
    and change nothing.  Returns closed and open hours.
    """
    tables = BatchTables(spark, out)

    def ended(hour_start: Column, latest: Column) -> Column:
        return F.coalesce(hour_start + F.expr(f"INTERVAL {wait_hours + 1} HOURS") <= latest, F.lit(False))

    def write(decoded: DataFrame, batch: int) -> None:
        held = scan.held()
        own = tables.write("readings", T.traffic_readings(decoded, keep=ARRIVAL), batch)
        clock = tables.before("clock", "latest timestamp", batch).first()
        latest = F.lit(clock and clock["latest"]).cast("timestamp")
        placed = running(own.withColumn("hour_start", F.date_trunc("hour", "read_time")), list(ARRIVAL),
                         [Run("seen", "max", "read_time", exclusive=True)])
        late = ended(F.col("hour_start"), F.greatest("seen", latest))
        tables.write("late", placed.where(late).select(*own.columns), batch)
        clock = tables.write("clock", own.agg(F.greatest(F.max("read_time"), latest).alias("latest")), batch)
        new = placed.where(~late).select("sensor_id", "hour_start", F.col("volume").alias("total_volume"), F.lit(1).cast("long").alias("record_count"))
        hours = tables.before("open", _HOUR, batch).union(new).groupBy("sensor_id", "hour_start").agg(
            F.sum("total_volume").alias("total_volume"), F.sum("record_count").alias("record_count"))
        closes = ended(F.col("hour_start"), F.lit(clock.first()[0]).cast("timestamp"))
        tables.write("closed", hours.where(closes), batch)
        tables.write("open", hours.where(~closes), batch)
        scan.release(held)

    tables.consume(decoded_stream(stream_source(spark, messages_path)), "hours", write)
    closed = tables.all("closed", _HOUR).drop("batch").withColumn("closed", F.lit(True))
    rows = closed.union(tables.latest("open", _HOUR).withColumn("closed", F.lit(False)))
    return rows.withColumn("average_volume", F.col("total_volume") / F.col("record_count")).select(
        "sensor_id", "hour_start", "total_volume", "record_count", "average_volume", "closed")
