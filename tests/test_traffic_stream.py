"""The streaming processor agrees with the batch operators and survives a
restart from its checkpoints without repeating output."""

from pyspark.sql import functions as F

from driftline.operators import traffic as T
from driftline.session import table
from driftline.streaming.traffic_stream import run_traffic_metrics_stream
from tests.compare import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restarts_cleanly(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    readings = T.traffic_readings(T.decode_sensor_messages(table(spark, data_dir, "sensor_messages")))
    first = run_traffic_metrics_stream(spark, f"{data_dir}/sensor_messages.parquet", scratch_dir)

    assert_same(first["hourly"].select(*T.HOURLY_COLUMNS),
                T.hourly_average(readings).select(*T.HOURLY_COLUMNS).toPandas())
    assert_same(first["availability"], T.availability_changelog(readings).toPandas())
    assert_same(first["peaks"], T.daily_peak_changelog(readings).toPandas())
    assert_same(first["alerts"], T.traffic_alerts(readings).toPandas())
    assert_same(first["hourly_changelog"], T.hourly_average_changelog(readings).drop("date_key").toPandas())
    topics = {r.topic for r in spark.read.parquet(f"{scratch_dir}/topics").select("topic").distinct().collect()}
    assert topics == {"traffic-metrics", "traffic-alerts"}

    counts = {k: v.count() for k, v in first.items()}
    again = run_traffic_metrics_stream(spark, f"{data_dir}/sensor_messages.parquet", scratch_dir)
    assert {k: v.count() for k, v in again.items()} == counts
    assert _rows(again["hourly"].drop("last_read_time")) == _rows(first["hourly"].drop("last_read_time"))


def test_streamed_availability_equals_batch(spark, data_root, scratch_dir):
    """Needs sensors that report in ten hours of a day, which the smallest tables lack."""
    data_dir = f"{data_root}/sf0.01"
    readings = T.traffic_readings(T.decode_sensor_messages(table(spark, data_dir, "sensor_messages")))
    expected = T.availability_changelog(readings).toPandas()
    assert len(expected)
    got = run_traffic_metrics_stream(spark, f"{data_dir}/sensor_messages.parquet", scratch_dir)
    assert_same(got["availability"], expected)


def test_changelog_last_row_equals_final(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    readings = T.traffic_readings(T.decode_sensor_messages(table(spark, data_dir, "sensor_messages")))
    cl = T.hourly_average_changelog(readings)
    last = cl.groupBy("sensor_id", "hour_key").agg(F.max_by(F.struct(*T.HOURLY_COLUMNS[2:]), "seq").alias("r")) \
        .select("sensor_id", "hour_key", "r.*")
    assert _rows(last) == _rows(T.hourly_average(readings).select(*T.HOURLY_COLUMNS))
    peaks = T.daily_peak_changelog(readings)
    last_peak = peaks.groupBy("date").agg(F.max_by(F.struct("peak_volume", "peak_intersection", "seq"), "seq")
                                          .alias("r")).select("date", "r.*")
    assert _rows(last_peak) == _rows(T.daily_peak(readings))


def test_metrics_store_stream_is_idempotent(spark, data_root, scratch_dir):
    from driftline.sources.metrics import metric_messages
    from driftline.streaming.metrics_store import run_metrics_store_stream
    data_dir = f"{data_root}/sf0.001"
    readings = T.traffic_readings(T.decode_sensor_messages(table(spark, data_dir, "sensor_messages")))
    msgs = metric_messages(T.hourly_average_changelog(readings), T.daily_peak_changelog(readings),
                           T.availability_changelog(readings), T.traffic_alerts(readings))
    msgs.write.parquet(f"{scratch_dir}/messages")
    first = {k: v.count() for k, v in run_metrics_store_stream(spark, f"{scratch_dir}/messages", scratch_dir).items()}
    assert first["hourly_averages"] == readings.count()
    again = {k: v.count() for k, v in run_metrics_store_stream(spark, f"{scratch_dir}/messages", scratch_dir).items()}
    assert again == first


def test_one_busy_sensor_is_spread_over_tasks(spark, scratch_dir):
    """Readings made up for the test: one sensor, one hour, one micro-batch.
    Every task that writes rows leaves a file of its own."""
    n = 40_000
    value = F.format_string('{"atd_device_id": "s", "read_date": "2024-01-01T05:00:00", "intersection_name": "x", "year": 2024, '
                            '"month": 1, "day": 1, "hour": 5, "volume": %d, "sequence_id": %d}', F.col("id") + 1, F.col("id"))
    spark.range(n).select(F.lit("t").alias("topic"), F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"),
                          F.lit("s").alias("msg_key"), value.alias("msg_value"), F.lit("2024-01-01").cast("timestamp").alias("msg_time")) \
        .coalesce(1).write.parquet(f"{scratch_dir}/incoming")
    got = run_traffic_metrics_stream(spark, f"{scratch_dir}/incoming", f"{scratch_dir}/out", source_is_table_file=False)
    for name in ("hourly_changelog", "peaks"):
        assert got[name].count() == n
        assert got[name].select(F.input_file_name()).distinct().count() > 1
