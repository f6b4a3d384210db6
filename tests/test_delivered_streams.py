"""Streams whose topic arrives in several deliveries, with a stop and a
restart between them, against plain versions over all messages."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.operators import social as S
from driftline.operators import traffic as T
from driftline.plans import social_jobs, traffic_jobs
from driftline.session import table
from driftline.streaming.batches import deliver
from driftline.streaming.traffic_archive import run_traffic_archive_stream
from driftline.streaming.traffic_stream import run_traffic_metrics_stream
from tests.compare import assert_same

HOUR = dt.timedelta(hours=1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/odd"


def decoded(spark, data_dir):
    return T.decode_sensor_messages(table(spark, data_dir, "sensor_messages"))


def test_alert_topic(spark, data_dir, scratch_dir):
    got = traffic_jobs.traffic_alert_stream_job(spark, data_dir, scratch_dir, 2)
    assert got.where("message_key <> sensor_id").count() == 0
    assert_same(got.drop("message_key"), T.traffic_alerts(T.traffic_readings(decoded(spark, data_dir))).toPandas())
    again = run_traffic_metrics_stream(spark, f"{scratch_dir}/incoming/*", f"{scratch_dir}/stream", source_is_table_file=False, alerts_only=True)
    assert again["topics"].inputFiles() == spark.read.parquet(f"{scratch_dir}/stream/topics").inputFiles()


def test_archive_totals(spark, data_dir, scratch_dir):
    got = traffic_jobs.traffic_archive_stream_job(spark, data_dir, scratch_dir, 2)
    ok = sorted((r.sequence_id or 0, r.volume or 0) for r in decoded(spark, data_dir).where("value_ok").collect())
    want, total = [], 0
    for count, (number, volume) in enumerate(ok, 1):
        total += volume
        if count % 20 == 0 or count == len(ok):
            want.append((count, number, total, total / count))
    assert sorted(map(tuple, got.collect())) == want
    archive = spark.read.option("header", True).csv(f"{scratch_dir}/stream/archive")
    places = ["kafka_topic", "kafka_partition", "kafka_offset"]
    assert archive.count() == len(ok) == archive.select(*places).distinct().count()
    again = run_traffic_archive_stream(spark, f"{scratch_dir}/incoming/*", f"{scratch_dir}/stream")
    assert sorted(map(tuple, again.collect())) == want


@pytest.mark.parametrize("deliveries", [1, 3])
def test_hours_close_once(spark, data_dir, scratch_dir, deliveries):
    got = traffic_jobs.traffic_hour_close_job(spark, data_dir, scratch_dir, deliveries)
    readings = T.traffic_readings(decoded(spark, data_dir), keep=("msg_time", "kafka_topic", "kafka_partition", "kafka_offset")).collect()
    hours, latest, late = defaultdict(list), dt.datetime(1, 1, 1), 0
    for r in sorted(readings, key=lambda r: (r.msg_time, r.kafka_topic, r.kafka_partition, r.kafka_offset)):
        start = r.read_time.replace(minute=0, second=0, microsecond=0)
        if start + 49 * HOUR <= latest:
            late += 1
        else:
            hours[r.sensor_id, start].append(r.volume)
        latest = max(latest, r.read_time)
    want = [(s, h, sum(v), len(v), sum(v) / len(v), h + 49 * HOUR <= latest) for (s, h), v in hours.items()]
    assert rows(got) == sorted(want, key=repr)
    assert spark.read.parquet(f"{scratch_dir}/stream/late").count() == late


def check_windows(got, events, measures):
    """Counts lie between those without messages that must not count and those
    with all that may, as the watermark moves between hourly deliveries."""
    marks, latest = {}, dt.datetime(1, 1, 1)
    by_hour = defaultdict(list)
    for e in events:
        by_hour[e.msg_time.replace(minute=0, second=0, microsecond=0)].append(e)
    earlier = latest
    sure, possible = defaultdict(int), defaultdict(int)
    for hour in sorted(by_hour):
        for e in by_hour[hour]:
            for name, (seconds, labels) in measures.items():
                start = e.event_time - dt.timedelta(microseconds=((e.event_time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)) % (seconds * 10**6))
                end = start + dt.timedelta(seconds=seconds)
                for label in labels(e):
                    sure[name, start, end, label] += end > latest
                    possible[name, start, end, label] += end > earlier
        earlier, latest = latest, max([latest, *(e.event_time - dt.timedelta(seconds=5) for e in by_hour[hour])])
    found = {tuple(r)[:4]: r.messages for r in got.collect()}
    assert found and set(found) <= set(possible)
    for key in possible:
        assert sure[key] <= found.get(key, 0) <= possible[key]


TWEETS = {"matching_tweets": (5, lambda e: [""] * e.matches), "tweet_rate": (10, lambda e: [""] * e.matches)}
COMMENTS = {"comments": (60, lambda e: [""]), "liked_comments": (30, lambda e: [""] * ((e.num_likes or 0) > 0)), "engagement": (30, lambda e: [e.tier])}


def test_windows_over_hourly_deliveries(spark, data_dir, scratch_dir):
    tweets = S.with_matches(S.tweet_events(table(spark, data_dir, "tweet_messages"))).collect()
    comments = S.comment_events(table(spark, data_dir, "comment_messages")).collect()
    tags = social_jobs.hashtag_stream_windows(spark, data_dir, f"{scratch_dir}/tags")
    check_windows(tags.select(F.lit("tags"), "window_start", "window_end", "hashtag", F.col("tag_count").alias("messages")), tweets,
                  {"tags": (5, lambda e: [t for t in e.tags if t in S.TARGET_TAGS])})
    got = social_jobs.social_stream_job(spark, data_dir, f"{scratch_dir}/social")
    assert got.where("abs(per_second * (unix_seconds(window_end) - unix_seconds(window_start)) - messages) > 1e-9").count() == 0
    check_windows(got.where(F.col("measure").isin(*TWEETS)), tweets, TWEETS)
    check_windows(got.where(F.col("measure").isin(*COMMENTS)), comments, COMMENTS)


def test_metrics_equal_batch_when_cut_by_partition_and_order(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    readings = T.traffic_readings(decoded(spark, data_dir))
    results = []
    deliver(table(spark, data_dir, "sensor_messages"), F.col("msg_partition"), f"{scratch_dir}/incoming",
            lambda: results.append(run_traffic_metrics_stream(spark, f"{scratch_dir}/incoming/*", f"{scratch_dir}/out", source_is_table_file=False)))
    assert len(results) > 1
    hourly = results[-1]["hourly"].select("sensor_id", "hour_key", "total_volume", "record_count")
    assert rows(hourly) == rows(T.hourly_average(readings).select(*hourly.columns))
    assert results[-1]["quarantine"].count() == decoded(spark, data_dir).where("not value_ok").count()
    last = results[-1]["quarantine"].select("raw_value").where("raw_value is not null").first()
    with pytest.raises(Exception):
        assert isinstance(json.loads(last[0]), dict)
