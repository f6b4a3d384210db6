"""Traffic jobs over ``sensor_messages`` (the raw topic) and
``sensor_downloads`` (the open-data export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.scan import keep
from driftline.operators import report as R
from driftline.operators import sensor_export as X
from driftline.operators import traffic as T
from driftline.operators import traffic_patterns as P
from driftline.operators.delivery import delivery_audit, missing_ranges, undecodable_messages
from driftline.operators.forecast import VolumeModel
from driftline.operators.sensor_gaps import sensor_outages as silent_windows
from driftline.session import new_output_dir, table
from driftline.sources.metrics import metric_messages, read_alerts
from driftline.sources.sinks import write_csv, write_json_lines, write_parquet
from driftline.streaming.batches import deliver
from driftline.streaming.traffic_archive import run_traffic_archive_stream
from driftline.streaming.traffic_hours import run_hour_close_stream
from driftline.streaming.traffic_stream import run_traffic_metrics_stream

RETAIN_AS_OF = "2025-03-31T00:00:00Z"


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.decode_sensor_messages(table(spark, data_dir, "sensor_messages"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.traffic_readings(_decoded(spark, data_dir))


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_average(_readings(spark, data_dir))


def decode_sensor_messages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed readings with source metadata; messages that are not JSON
    objects are written, raw, to a quarantine folder."""
    out = output_dir or new_output_dir(spark, "decode_sensor_messages")
    decoded = write_parquet(_decoded(spark, data_dir), f"{out}/decoded")
    write_parquet(T.quarantined(decoded), f"{out}/quarantine")
    return decoded.select(*T.DECODED_COLUMNS)


def traffic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with sensor, date and hour keys: the input of every sensor metric."""
    return _readings(spark, data_dir).select(*T.READING_COLUMNS)


def hourly_average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running hourly row of a reading's sensor and hour after every reading."""
    return T.hourly_average_changelog(_readings(spark, data_dir)).drop("date_key")


def daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest single reading per date with its intersection."""
    return T.daily_peak(_readings(spark, data_dir))


def daily_peak_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row each time a reading beats every earlier reading of its date."""
    return T.daily_peak_changelog(_readings(spark, data_dir))


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, distinct reporting hours out of 96 quarter-hours."""
    return T.sensor_availability(_readings(spark, data_dir))


def sensor_availability_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, the share of the 96 quarter-hour windows with a reading."""
    return T.sensor_availability(_readings(spark, data_dir), unit="quarter_hour")


def availability_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability rows whenever a sensor-day's running hour count is a multiple of ten."""
    return T.availability_changelog(_readings(spark, data_dir))


def high_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every reading above 100 vehicles."""
    return T.high_volume_alerts(_readings(spark, data_dir))


def recent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the mean of the running means of the sensor's last three hour buckets."""
    return T.recent_average(_readings(spark, data_dir)).select(
        "seq", "sensor_id", "hour_key", "volume", "recent_average")


def volume_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert when a reading falls below 30% of the sensor's recent average."""
    return T.volume_drop_alerts(T.recent_average(_readings(spark, data_dir)))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume and volume-drop alerts together."""
    return T.traffic_alerts(keep(_readings(spark, data_dir)))


def retain_recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly rows whose last reading is within two days of the cut-off time."""
    return T.retain_recent_hours(_hourly(spark, data_dir), RETAIN_AS_OF)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative messages, volume, mean speed and volume per message after every message."""
    return T.running_totals(_decoded(spark, data_dir))


def traffic_stream_metrics_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The metrics processor over the raw topic, run as a restartable
    Structured Streaming query; returns the final hourly rows as stored."""
    out = output_dir or new_output_dir(spark, "traffic_stream_metrics")
    stored = run_traffic_metrics_stream(spark, f"{data_dir.rstrip('/')}/sensor_messages.parquet", out)
    return stored["hourly"].select(*T.HOURLY_COLUMNS)


def _sent() -> F.Column:
    """The number a sensor message was sent with, also where the JSON around it is broken."""
    return F.regexp_extract("msg_value", r'"sequence_id"\s*:\s*"?(\d+)', 1).try_cast("long")


def _deliver_sensor_messages(spark: SparkSession, data_dir: str, order: F.Column, deliveries: int, folder: str, consume) -> None:
    """Replay the raw topic in deliveries of similar size, in ascending ``order``."""
    messages = table(spark, data_dir, "sensor_messages")
    cuts = messages.agg(F.percentile_approx(order, [k / deliveries for k in range(1, deliveries)])).first()[0] or []
    part = sum(((order > cut).cast("int") for cut in cuts), F.lit(0))
    deliver(messages, part, folder, consume)


def traffic_alert_stream_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, deliveries: int = 3) -> DataFrame:
    """Turn the raw topic, arriving in several deliveries, into an alert topic
    keyed by sensor; a restart neither loses nor repeats an alert.  Returns the
    published messages, decoded."""
    out = output_dir or new_output_dir(spark, "traffic_alert_stream")
    stored = []
    _deliver_sensor_messages(spark, data_dir, _sent(), deliveries, f"{out}/incoming", lambda: stored.append(
        run_traffic_metrics_stream(spark, f"{out}/incoming/*", f"{out}/stream", source_is_table_file=False, alerts_only=True)))
    return read_alerts(stored[-1]["topics"])


def traffic_archive_stream_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, deliveries: int = 3) -> DataFrame:
    """Append each decoded reading to a CSV archive once while the topic
    arrives in several deliveries; returns the totals so far after every 20th
    message and after the last."""
    out = output_dir or new_output_dir(spark, "traffic_archive_stream")
    reports = []
    _deliver_sensor_messages(spark, data_dir, _sent(), deliveries, f"{out}/incoming", lambda: reports.append(
        run_traffic_archive_stream(spark, f"{out}/incoming/*", f"{out}/stream")))
    return reports[-1]


def traffic_hour_close_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, deliveries: int = 3) -> DataFrame:
    """Total each sensor's hours while the topic arrives in several deliveries;
    an hour is published once, two days after its end, and readings that come
    later are set aside."""
    out = output_dir or new_output_dir(spark, "traffic_hour_close")
    hours = []
    _deliver_sensor_messages(spark, data_dir, F.unix_micros("msg_time"), deliveries, f"{out}/incoming", lambda: hours.append(
        run_hour_close_stream(spark, f"{out}/incoming/*", f"{out}/stream")))
    return hours[-1]


def traffic_metrics_store_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish every metric and alert update as tagged messages, consume
    them as a stream that routes each micro-batch into four date-partitioned
    tables (idempotent per batch), and count the rows each date holds."""
    out = output_dir or new_output_dir(spark, "traffic_metrics_store")
    readings = write_parquet(_readings(spark, data_dir), f"{out}/readings")
    msgs = metric_messages(
        T.hourly_average_changelog(readings), T.daily_peak_changelog(readings),
        T.availability_changelog(readings), T.traffic_alerts(readings))
    write_parquet(msgs, f"{out}/messages")
    from driftline.streaming.metrics_store import run_metrics_store_stream
    tables = run_metrics_store_stream(spark, f"{out}/messages", out)
    parts = [t.groupBy("date").agg(F.count(F.lit(1)).alias("stored_rows"))
             .select(F.lit(name).alias("table_name"), "date", "stored_rows") for name, t in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def traffic_daily_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per date: peak, availability summary and alert count from final
    metric rows; the report's rankings and histograms are written beside it."""
    out = output_dir or new_output_dir(spark, "traffic_daily_report")
    readings = write_parquet(_readings(spark, data_dir), f"{out}/readings")
    hourly = write_parquet(T.hourly_average(readings), f"{out}/hourly_averages")
    avail = write_parquet(T.sensor_availability(readings), f"{out}/sensor_availability")
    peaks = write_parquet(T.daily_peak(readings), f"{out}/daily_peaks")
    alerts = write_parquet(T.traffic_alerts(readings), f"{out}/traffic_alerts")
    write_parquet(R.busiest_hours(hourly), f"{out}/busiest_hours")
    write_parquet(R.availability_ranking(avail), f"{out}/availability_ranking")
    write_parquet(R.hour_of_day_profile(hourly), f"{out}/hour_of_day_profile")
    write_parquet(R.top_intersections_by_volume(hourly), f"{out}/top_intersections_by_volume")
    write_parquet(R.volume_histogram(hourly), f"{out}/volume_histogram")
    return write_parquet(R.daily_report(peaks, avail, alerts), f"{out}/daily_report")


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the five sensor-hours with the highest hourly mean volume."""
    return R.busiest_hours(_hourly(spark, data_dir))


def availability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, sensors ranked by availability."""
    return R.availability_ranking(sensor_availability(spark, data_dir))


def availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, mean, best and worst availability over sensors."""
    return R.availability_summary(sensor_availability(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the number of alerts and the five stored last."""
    return R.recent_alerts(keep(traffic_alerts(spark, data_dir)))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the mean hourly volume for each hour of the day."""
    return R.hour_of_day_profile(_hourly(spark, data_dir))


def top_intersections_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the five intersections with the largest hourly mean volume."""
    return R.top_intersections_by_volume(_hourly(spark, data_dir))


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, sensor-hours in each band of hourly mean volume, empty bands included."""
    return R.volume_histogram(_hourly(spark, data_dir))


def traffic_live_monitor_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readable form of each decoded reading; running totals are reported
    every 10 messages and after the last one."""
    out = output_dir or new_output_dir(spark, "traffic_live_monitor")
    decoded = _decoded(spark, data_dir)
    totals = T.running_totals(decoded)
    last = totals.agg(F.max("message_count")).scalar()
    report = totals.filter((F.col("message_count") % 10 == 0) | (F.col("message_count") == last))
    write_parquet(report, f"{out}/running_totals")
    return write_parquet(T.readable_readings(decoded), f"{out}/readable")


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.archive_rows(_decoded(spark, data_dir))


def traffic_archive_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append every decoded reading to a CSV archive with header and write
    the archive's summaries; returns the archived rows."""
    out = output_dir or new_output_dir(spark, "traffic_archive")
    rows = write_parquet(_archive(spark, data_dir), f"{out}/archive_table")
    write_csv(rows, f"{out}/archive_csv", mode="append")
    write_parquet(T.archive_summary(rows), f"{out}/archive_summary")
    write_parquet(T.measure_stats(rows), f"{out}/measure_stats")
    write_parquet(T.top_intersections_by_records(rows), f"{out}/top_intersections_by_records")
    write_parquet(T.direction_distribution(rows), f"{out}/direction_distribution")
    return rows.select(*T.ARCHIVE_COLUMNS)


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean speed, intersections, time range and row count of the archive."""
    return T.archive_summary(_archive(spark, data_dir))


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and speed statistics of the archived readings."""
    return T.measure_stats(_archive(spark, data_dir))


def top_intersections_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five intersections with the most archived readings."""
    return T.top_intersections_by_records(_archive(spark, data_dir))


def direction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived readings per travel direction."""
    return T.direction_distribution(_archive(spark, data_dir))


def _downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_downloads")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.reading_records(X.clean_readings(_downloads(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of the raw export."""
    return X.null_profile(_downloads(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, total volume, mean speed (missing as zero) and intersections of the cleaned export."""
    return X.ingest_summary(_records(spark, data_dir))


def with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude parsed from each exported reading's location text."""
    return X.with_coordinates(_downloads(spark, data_dir)).select("record_id", "location", "longitude", "latitude")


def sequence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order of the cleaned readings with sequence numbers and message keys."""
    return X.sequence_readings(_records(spark, data_dir))


def traffic_download_clean_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile missing values, clean the export, write the records as JSON
    lines (null fields left out) and the ingest summary; returns the records."""
    out = output_dir or new_output_dir(spark, "traffic_download_clean")
    write_parquet(X.null_profile(_downloads(spark, data_dir)), f"{out}/null_profile")
    records = write_parquet(_records(spark, data_dir), f"{out}/records_table")
    write_json_lines(records, f"{out}/records_jsonl")
    write_parquet(X.ingest_summary(records), f"{out}/ingest_summary")
    return records


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of quarter-hours in which a sensor sent nothing,
    which availability percentages hide."""
    return silent_windows(_readings(spark, data_dir))


def volume_forecast_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, split: str = "2025-03-25") -> DataFrame:
    """Learn hourly volumes from the days before ``split``, store the model,
    and hold its predictions for later hours against what came."""
    out = output_dir or new_output_dir(spark, "volume_forecast")
    hourly = write_parquet(_hourly(spark, data_dir).select("sensor_id", "hour_key", "hourly_avg_volume"), f"{out}/hourly")
    VolumeModel.fit(hourly.where(F.col("hour_key") < split)).save(f"{out}/model")
    later = hourly.where(F.col("hour_key") >= split).withColumnRenamed("hourly_avg_volume", "actual_volume")
    return VolumeModel.load(spark, f"{out}/model").predict(later)


def topic_delivery_audit_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What the sensor, tweet and comment topics lost, repeated or garbled, per
    partition.  Ranges of missing offsets and the undecodable messages, raw
    value kept, are written beside it."""
    out = output_dir or new_output_dir(spark, "topic_delivery_audit")
    audits = []
    for name in ("sensor_messages", "tweet_messages", "comment_messages"):
        messages = table(spark, data_dir, name)
        write_parquet(missing_ranges(messages), f"{out}/missing_offsets/{name}")
        bad = write_parquet(undecodable_messages(messages), f"{out}/quarantine/{name}")
        audits.append(delivery_audit(messages, bad).select(F.lit(name).alias("table_name"), "*"))
    return audits[0].union(audits[1]).union(audits[2])


def traffic_incident_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Join a sensor's alerts that follow each other within an hour into one
    incident; each alert is written with the start of its incident."""
    out = output_dir or new_output_dir(spark, "traffic_incidents")
    alerts = write_parquet(traffic_alerts(spark, data_dir), f"{out}/alerts")
    return P.incidents(write_parquet(P.with_incidents(alerts), f"{out}/incident_alerts"))


def unusual_traffic_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hours in which a sensor counted far more or less than it usually does at
    that time of day; what is usual is written beside it."""
    out = output_dir or new_output_dir(spark, "unusual_traffic")
    known = write_parquet(P.with_usual_volume(_hourly(spark, data_dir)), f"{out}/hours")
    write_parquet(known.select("sensor_id", "hour_of_day", "usual_volume", "spread").distinct(), f"{out}/usual_volumes")
    return P.unusual_hours(known)


def peak_hour_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each intersection's busiest hour per date and how evenly traffic filled it."""
    return P.peak_hours(_readings(spark, data_dir))
