"""Traffic-sensor metrics.

Readings come from raw sensor messages.  ``seq`` (the producer's
``sequence_id``) is arrival order.  Final metrics are plain grouped
aggregates.  The *changelog* forms reproduce what a per-record stream
processor emits after every reading; they are running aggregates over
``seq`` computed with the two-level scan of :mod:`driftline.functions.scan`,
so a hot sensor or date is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import as_double, as_int, as_long, round_ratio_half_even
from driftline.functions.scan import Run, running
from driftline.functions.timeparse import iso_timestamp
from driftline.sources.messages import decode_json_fields, distinct_messages, with_source_metadata

# Fields of a reading message, in the order the producer writes them.
READING_FIELDS = ["record_id", "atd_device_id", "read_date", "intersection_name", "direction", "movement",
                  "heavy_vehicle", "volume", "speed_average", "speed_stddev", "seconds_in_zone_average",
                  "seconds_in_zone_stddev", "month", "day", "year", "hour", "minute", "day_of_week",
                  "bin_duration", "kafka_timestamp", "data_type", "sequence_id"]
_LONG_FIELDS = ["volume", "sequence_id"]
_INT_FIELDS = ["month", "day", "year", "hour", "minute", "day_of_week", "bin_duration"]
_DOUBLE_FIELDS = ["speed_average", "speed_stddev", "seconds_in_zone_average", "seconds_in_zone_stddev"]

TOTAL_WINDOWS = 96          # quarter-hour windows in a day
HIGH_VOLUME_THRESHOLD = 100.0
DROP_RATIO = 0.3
RECENT_BUCKETS = 3
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def is_true(text) -> F.Column:
    """True only for ``true`` in any case (JSON true arrives as that text)."""
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def decode_sensor_messages(msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per distinct message: source metadata, ``value_ok``,
    and the reading fields typed (numbers from JSON numbers or numeric
    text, integers truncated, bad text null).

    The JSON is parsed in the scan tasks, before the deduplicating shuffle,
    and the raw value is carried on only for messages that failed to decode,
    so the shuffle moves typed columns rather than JSON text.  Streams
    deduplicate within a watermark first and pass ``dedupe=False``."""
    dec = decode_json_fields(with_source_metadata(msgs), READING_FIELDS)
    typed = {f: as_long(F.col(f)) for f in _LONG_FIELDS}
    typed.update({f: as_int(F.col(f)) for f in _INT_FIELDS})
    typed.update({f: as_double(F.col(f)) for f in _DOUBLE_FIELDS})
    typed["heavy_vehicle"] = F.when(F.col("value_ok"), is_true(F.col("heavy_vehicle")))
    typed["msg_value"] = F.when(~F.col("value_ok"), F.col("msg_value"))
    out = dec.withColumns(typed)
    return distinct_messages(out) if dedupe else out


DECODED_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "key", "value_ok", "record_id",
                   "atd_device_id", "read_date", "intersection_name", "direction", "volume", "speed_average",
                   "heavy_vehicle", "year", "month", "day", "hour", "sequence_id"]


def quarantined(decoded: DataFrame) -> DataFrame:
    """Messages that are not JSON objects, with the raw value kept."""
    return decoded.filter(~F.col("value_ok")).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "key", "msg_time", F.col("msg_value").alias("raw_value"))


def traffic_readings(decoded: DataFrame, fallback_time=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid readings with sensor, date and hour keys.

    A reading needs a decodable value, a non-empty sensor id and an
    ISO-8601 ``read_date`` (``T`` or a space, optional fraction, optional
    ``Z``; no zone means UTC).  Keys come from the ``year``/``month``/
    ``day``/``hour`` fields (absent as 0), not from ``read_date``.  With a
    ``fallback_time`` a reading whose ``read_date`` does not parse takes
    that time instead of being set aside (never the wall clock).  ``keep``
    names further columns to pass on.
    """
    read_time = iso_timestamp(F.col("read_date"), allow_space=True, allow_offset=False)
    if fallback_time is not None:
        read_time = F.coalesce(read_time, F.lit(fallback_time).cast("timestamp"))
    y, m, d, h = (F.coalesce(F.col(c), F.lit(0)) for c in ("year", "month", "day", "hour"))
    date_key = F.format_string("%d-%02d-%02d", y, m, d)
    return (decoded.withColumn("read_time", read_time)
            .filter(F.col("value_ok") & (F.length(F.col("atd_device_id")) > 0) & F.col("read_time").isNotNull())
            .select(F.col("sequence_id").alias("seq"), F.col("atd_device_id").alias("sensor_id"),
                    "intersection_name", F.coalesce(F.col("volume"), F.lit(0)).alias("volume"),
                    h.cast("int").alias("hour"), date_key.alias("date_key"),
                    F.format_string("%s-%02d", date_key, h).alias("hour_key"), "read_time",
                    F.coalesce(F.col("minute"), F.lit(0)).cast("int").alias("minute"), *keep))


READING_COLUMNS = ["seq", "sensor_id", "intersection_name", "volume", "hour", "date_key", "hour_key", "read_time"]


def _hourly_mean(total, count) -> F.Column:
    return round_ratio_half_even(total, count, 2)


def hourly_average(readings: DataFrame) -> DataFrame:
    """Final hourly row per sensor and hour: mean volume to 2 places (ties
    to even on the exact ratio), totals, and the intersection of the
    latest-arrived reading."""
    g = readings.groupBy("sensor_id", "hour_key").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("record_count"),
        F.max_by("intersection_name", "seq").alias("intersection_name"),
        F.max_by("read_time", "seq").alias("last_read_time"))
    return g.select("sensor_id", "hour_key", "intersection_name",
                    _hourly_mean(F.col("total_volume"), F.col("record_count")).alias("hourly_avg_volume"),
                    "total_volume", "record_count", "last_read_time")


HOURLY_COLUMNS = ["sensor_id", "hour_key", "intersection_name", "hourly_avg_volume", "total_volume", "record_count"]


def _count_readings(name: str, readings: DataFrame, by: tuple[str, ...] = ()) -> Run:
    """Running number of readings; a row with ``records`` stands for so many."""
    return Run(name, "sum", "records", by=by) if "records" in readings.columns else Run(name, "count", by=by)


def hourly_average_changelog(readings: DataFrame) -> DataFrame:
    """The running hourly row of each reading's sensor and hour, after it."""
    r = running(readings, ["seq"], [Run("total_volume", "sum", "volume"), _count_readings("record_count", readings)],
                keys=["sensor_id", "hour_key"])
    return r.select("seq", "sensor_id", "hour_key", "intersection_name",
                    _hourly_mean(F.col("total_volume"), F.col("record_count")).alias("hourly_avg_volume"),
                    "total_volume", "record_count", "date_key")


def daily_peak(readings: DataFrame) -> DataFrame:
    """Largest single reading per date; the first arrival wins ties; dates
    without a positive volume give no row."""
    pos = readings.filter(F.col("volume") > 0)
    best = F.max_by(F.struct("intersection_name", "seq"), F.struct(F.col("volume"), -F.col("seq")))
    g = pos.groupBy("date_key").agg(F.max("volume").alias("peak_volume"), best.alias("_b"))
    return g.select(F.col("date_key").alias("date"), "peak_volume",
                    F.col("_b.intersection_name").alias("peak_intersection"), F.col("_b.seq").alias("peak_seq"))


def daily_peak_changelog(readings: DataFrame) -> DataFrame:
    """A row whenever a reading strictly beats every earlier reading of its
    date (the running peak starts at 0)."""
    r = running(readings.select("seq", "date_key", "volume", "intersection_name"), ["seq"],
                [Run("_prev_peak", "max", "volume", exclusive=True)], keys=["date_key"])
    hit = r.filter((F.col("volume") > F.coalesce(F.col("_prev_peak"), F.lit(0))) & (F.col("volume") > 0))
    return hit.select("seq", F.col("date_key").alias("date"), F.col("volume").alias("peak_volume"),
                      F.col("intersection_name").alias("peak_intersection"))


def _window_of(unit: str) -> F.Column:
    if unit == "hour":
        return F.col("hour")
    if unit == "quarter_hour":
        return F.col("hour") * 4 + F.floor(F.col("minute") / 15)
    raise ValueError(f"unknown availability unit {unit!r}")


def sensor_availability(readings: DataFrame, unit: str = "hour") -> DataFrame:
    """Per sensor and date, distinct reporting windows out of 96.  With
    ``unit='hour'`` hours are counted (so at most 25%); ``quarter_hour``
    counts the quarter-hour windows themselves."""
    g = readings.groupBy("sensor_id", "date_key").agg(F.count_distinct(_window_of(unit)).alias("received_windows"))
    return g.select("sensor_id", F.col("date_key").alias("date"),
                    round_ratio_half_even(F.col("received_windows") * 100, F.lit(TOTAL_WINDOWS), 2)
                    .alias("availability_percentage"),
                    "received_windows", F.lit(TOTAL_WINDOWS).cast("long").alias("total_windows"))


def availability_changelog(readings: DataFrame, every: int = 10, unit: str = "hour") -> DataFrame:
    """An availability row for every reading at which the running count of
    distinct windows of its sensor and date is a positive multiple of
    ``every``.  The running distinct count is a running sum of first
    sightings, so it is decomposable like any other sum."""
    keyed = readings.withColumn("_w", _window_of(unit)).persist(StorageLevel.MEMORY_AND_DISK)
    first = keyed.groupBy("sensor_id", "date_key", "_w").agg(F.min("seq").alias("_first"))
    marked = keyed.join(first, ["sensor_id", "date_key", "_w"]) \
        .withColumn("_new", (F.col("seq") == F.col("_first")).cast("long"))
    r = running(marked.select("seq", "sensor_id", "date_key", "_new"), ["seq"],
                [Run("received_windows", "sum", "_new")], keys=["sensor_id", "date_key"])
    keyed.unpersist()
    hit = r.filter((F.col("received_windows") > 0) & (F.col("received_windows") % every == 0))
    return hit.select("seq", "sensor_id", F.col("date_key").alias("date"),
                      round_ratio_half_even(F.col("received_windows") * 100, F.lit(TOTAL_WINDOWS), 2)
                      .alias("availability_percentage"),
                      F.col("received_windows").cast("long").alias("received_windows"),
                      F.lit(TOTAL_WINDOWS).cast("long").alias("total_windows"))


def high_volume_alerts(readings: DataFrame, threshold: float = HIGH_VOLUME_THRESHOLD) -> DataFrame:
    return readings.filter(F.col("volume") > threshold).select(
        "seq", F.lit("HIGH_VOLUME").alias("alert_type"), "sensor_id",
        F.col("intersection_name").alias("intersection"), "volume",
        F.lit(float(threshold)).alias("threshold"), F.col("read_time").alias("alert_time"))


def recent_average(readings: DataFrame, buckets: int = RECENT_BUCKETS) -> DataFrame:
    """Per reading, the plain mean of the running means of the sensor's
    ``buckets`` most recently opened hour buckets (by first arrival).

    Bucket ``r`` (1-based rank by first ``seq``) owns slot ``r % buckets``.
    With ``m`` the running maximum rank, a reading of a bucket with
    ``r > m - buckets`` writes its bucket's running mean into that slot; once
    a bucket opens, only it writes to its slot until a newer bucket takes
    the slot over.  Carrying each slot's last value forward therefore holds
    exactly the last ``buckets`` buckets, with late readings of those buckets
    updating their means, and no self-join is needed.
    """
    src = readings.persist(StorageLevel.MEMORY_AND_DISK)
    first = src.groupBy("sensor_id", "hour_key").agg(F.min("seq").alias("_first"))
    # One row per sensor and hour: a sensor's bucket count is bounded by the
    # hours its data spans, not by its number of readings, so a plain window
    # per sensor is safe here even for the busiest sensor.
    ranked = first.withColumn("_r", F.row_number().over(Window.partitionBy("sensor_id").orderBy("_first")))
    rows = src.join(ranked.select("sensor_id", "hour_key", "_r"), ["sensor_id", "hour_key"])
    rows = running(rows, ["seq"], [Run("_bsum", "sum", "volume", by=("hour_key",)),
                                   _count_readings("_bcnt", readings, by=("hour_key",)), Run("_m", "max", "_r")],
                   keys=["sensor_id"])
    src.unpersist()
    mean = F.col("_bsum") / F.col("_bcnt")
    write = F.col("_r") > F.col("_m") - buckets
    slot = F.col("_r") % buckets
    rows = rows.withColumns({f"_s{i}": F.when(write & (slot == i), mean) for i in range(buckets)})
    rows = running(rows, ["seq"], [Run(f"_c{i}", "last", f"_s{i}") for i in range(buckets)], keys=["sensor_id"])
    slots = F.array(*[F.col(f"_c{i}") for i in range(buckets)])
    # Oldest bucket first: ranks m-buckets+1 .. m.
    ordered = [F.get(slots, F.pmod(F.col("_m") - (buckets - 1 - j), F.lit(buckets)).cast("int"))
               for j in range(buckets)]
    valid = [F.col("_m") - (buckets - 1 - j) >= 1 for j in range(buckets)]
    total = F.lit(0.0)
    count = F.lit(0)
    for v, ok in zip(ordered, valid):
        total = total + F.when(ok & v.isNotNull(), v).otherwise(0.0)
        count = count + F.when(ok & v.isNotNull(), 1).otherwise(0)
    return rows.select(*readings.columns, (total / count).alias("recent_average"))


def volume_drop_alerts(with_recent: DataFrame, ratio: float = DROP_RATIO) -> DataFrame:
    """``VOLUME_DROP`` when the volume falls below ``ratio`` times the
    sensor's non-zero recent average (which already counts the reading)."""
    hit = with_recent.filter((F.col("recent_average") != 0) & (F.col("volume") < F.lit(ratio) * F.col("recent_average")))
    return hit.select("seq", F.lit("VOLUME_DROP").alias("alert_type"), "sensor_id",
                      F.col("intersection_name").alias("intersection"), "volume", "recent_average",
                      F.col("read_time").alias("alert_time"))


def traffic_alerts(readings: DataFrame, with_recent: DataFrame | None = None) -> DataFrame:
    """High-volume and volume-drop alerts together; a reading can raise both."""
    recent = with_recent if with_recent is not None else recent_average(readings)
    high = high_volume_alerts(readings)
    drop = volume_drop_alerts(recent)
    return high.unionByName(drop, allowMissingColumns=True).select(
        "seq", "alert_type", "sensor_id", "intersection", "volume",
        F.col("threshold").cast("double"), F.col("recent_average").cast("double"), "alert_time")


def retain_recent_hours(hourly: DataFrame, as_of, ttl_hours: int = 48) -> DataFrame:
    """Hour buckets whose last-arrived reading is at or after ``as_of`` minus
    the time to live.  Expiry is on event time, never on the wall clock."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    return hourly.filter(F.col("last_read_time") >= cutoff)


def running_totals(decoded: DataFrame) -> DataFrame:
    """After every decoded message in ``sequence_id`` order: message count,
    total volume (missing as 0), mean speed (missing or NaN as 0) and
    volume per message.  A global running sum, so it uses the two-level
    scan rather than an unpartitioned window."""
    ok = decoded.filter(F.col("value_ok")).select(
        "sequence_id", F.coalesce(F.col("volume"), F.lit(0)).alias("_v"),
        F.when(F.isnan("speed_average") | F.col("speed_average").isNull(), 0.0)
        .otherwise(F.col("speed_average")).alias("_s"))
    r = running(ok, ["sequence_id"], [Run("message_count", "count"), Run("total_volume", "sum", "_v"),
                                       Run("_speed", "sum", "_s")])
    return r.select("sequence_id", "message_count", "total_volume",
                    (F.col("_speed") / F.col("message_count")).alias("avg_speed"),
                    (F.col("total_volume") / F.col("message_count")).alias("volume_per_message"))


def _zero(c: str) -> F.Column:
    """An integer field, absent as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def readable_readings(decoded: DataFrame, monday: int = 0) -> DataFrame:
    """Each decoded reading in readable form: time as ``yyyy-MM-dd
    HH:mm:ss`` (UTC) when ``read_date`` is ISO text with a ``T``, the bin as
    ``HH:MM``, the date as ``M/D/Y``, the flag as Yes/No and the day name
    (``monday`` is the number of Monday; out of range gives ``Day n``)."""
    rd = F.col("read_date")
    ts = F.when(rd.contains("T"), iso_timestamp(rd, allow_space=False, allow_offset=True))
    shown = F.when(ts.isNotNull(), F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(F.coalesce(rd, F.lit("N/A")))
    dow = _zero("day_of_week") - monday
    day = F.when((dow >= 0) & (dow < 7), F.get(F.array(*[F.lit(d) for d in DAY_NAMES]), dow)) \
        .otherwise(F.concat(F.lit("Day "), _zero("day_of_week").cast("string")))
    return decoded.filter(F.col("value_ok")).select(
        "sequence_id", "atd_device_id", "intersection_name", shown.alias("measurement_time"),
        F.format_string("%02d:%02d", _zero("hour"), _zero("minute")).alias("time_bin"),
        F.format_string("%d/%d/%d", _zero("month"), _zero("day"), _zero("year")).alias("date_text"),
        F.when(F.col("heavy_vehicle"), "Yes").otherwise("No").alias("heavy"), day.alias("day_name"))


ARCHIVE_COLUMNS = ["record_id", "atd_device_id", "intersection_name", "direction", "movement", "volume",
                   "speed_average", "heavy_vehicle", "read_date", "kafka_topic", "kafka_partition", "kafka_offset"]


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Every decoded reading for the archive: the preferred columns first,
    then the remaining measures and the consumed time."""
    rest = ["speed_stddev", "seconds_in_zone_average", "seconds_in_zone_stddev", "month", "day", "year", "hour",
            "minute", "day_of_week", "bin_duration", "kafka_timestamp", "data_type", "sequence_id", "key",
            F.col("msg_time").alias("consumed_time")]
    return decoded.filter(F.col("value_ok")).select(*ARCHIVE_COLUMNS, *rest)


def _no_nan(c: str) -> F.Column:
    return F.when(~F.isnan(c), F.col(c))


def archive_summary(archive: DataFrame) -> DataFrame:
    t = iso_timestamp(F.col("read_date"), allow_space=True, allow_offset=False)
    return archive.agg(
        F.sum("volume").alias("total_volume"), F.avg(_no_nan("speed_average")).alias("avg_speed"),
        F.count_distinct("intersection_name").alias("intersections"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"), F.count(F.lit(1)).alias("data_points"))


def measure_stats(archive: DataFrame) -> DataFrame:
    s = _no_nan("speed_average")
    return archive.agg(
        F.sum("volume").alias("volume_sum"), F.avg("volume").alias("volume_mean"),
        F.max("volume").alias("volume_max"), F.min("volume").alias("volume_min"),
        F.avg(s).alias("speed_mean"), F.max(s).alias("speed_max"), F.min(s).alias("speed_min"))


def top_intersections_by_records(archive: DataFrame, k: int = 5) -> DataFrame:
    g = archive.filter(F.col("intersection_name").isNotNull()).groupBy("intersection_name") \
        .agg(F.count(F.lit(1)).alias("records"))
    top = g.orderBy(F.desc("records"), "intersection_name").limit(k)
    return _numbered(top, [F.desc("records"), F.col("intersection_name")]).select(
        "rank", "intersection_name", "records")


def _numbered(small: DataFrame, order) -> DataFrame:
    """Rank a table already cut to a few rows (a top-k result)."""
    from pyspark.sql import Window
    return small.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def direction_distribution(archive: DataFrame) -> DataFrame:
    return archive.filter(F.col("direction").isNotNull()).groupBy("direction") \
        .agg(F.count(F.lit(1)).alias("records"))
