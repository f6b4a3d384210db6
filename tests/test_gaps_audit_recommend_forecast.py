"""Outages, delivery audit, recommendations and forecast against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.operators import traffic as T
from driftline.operators.forecast import VolumeModel
from driftline.operators.recommendations import friend_recommendations
from driftline.plans import graph_jobs, traffic_jobs
from driftline.session import table

QUARTER = dt.timedelta(minutes=15)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_outages(spark, data_dir):
    slots = defaultdict(set)
    for r in T.traffic_readings(T.decode_sensor_messages(table(spark, data_dir, "sensor_messages"))).collect():
        slots[r.sensor_id].add(r.read_time.replace(minute=r.read_time.minute // 15 * 15, second=0, microsecond=0))
    want = {(s, a + QUARTER, b, (b - a) // QUARTER - 1) for s, own in slots.items() for a, b in zip(sorted(own), sorted(own)[1:]) if b - a > QUARTER}
    got = list(map(tuple, traffic_jobs.sensor_outages(spark, data_dir).collect()))
    assert want and len(got) == len(want) and set(got) == want


def test_delivery_audit(spark, data_dir, scratch_dir):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in traffic_jobs.topic_delivery_audit_job(spark, data_dir, scratch_dir).collect()}
    want, listed, bad = {}, 0, {}
    bad["sensor_messages"] = T.decode_sensor_messages(table(spark, data_dir, "sensor_messages")).where("not value_ok").count()
    for name in ("sensor_messages", "tweet_messages", "comment_messages"):
        groups = defaultdict(list)
        for r in table(spark, data_dir, name).select("topic", "msg_partition", "msg_offset", "msg_time").collect():
            groups[name, r.topic, r.msg_partition].append(r)
        for key, own in groups.items():
            offsets = {r.msg_offset for r in own}
            want[key] = (len(offsets), len(own) - len(offsets), min(offsets), max(offsets), max(offsets) - min(offsets) + 1 - len(offsets),
                         min(r.msg_time for r in own), max(r.msg_time for r in own))
        listed += spark.read.parquet(f"{scratch_dir}/missing_offsets/{name}").agg(F.sum("missing")).first()[0] or 0
    assert {k: v[:5] + v[6:] for k, v in got.items()} == want
    assert listed == sum(v[4] for v in want.values())
    assert sum(v[5] for k, v in got.items() if k[0] == "sensor_messages") == bad["sensor_messages"]


def plain_recommendations(relations):
    friends, viewed = defaultdict(set), defaultdict(list)
    for a, kind, b, rating in relations:
        if kind == "IS_FRIENDS_WITH" and a != b:
            friends[a].add(b)
            friends[b].add(a)
        elif kind == "VIEWED":
            viewed[a, b].append(rating)
    by_member = defaultdict(set)
    for member, movie in viewed:
        by_member[member].add(movie)
    out = []
    for member, own in friends.items():
        counts = Counter(m for f in own for m in by_member[f] if m not in by_member[member])
        rated = {m: [r for f in own for r in viewed.get((f, m), []) if r is not None] for m in counts}
        mean = {m: sum(r) / len(r) if r else None for m, r in rated.items()}
        best = sorted(counts, key=lambda m: (-counts[m], mean[m] is None, -(mean[m] or 0), m))[:5]
        out += [(member, rank, m, counts[m], mean[m]) for rank, m in enumerate(best, 1)]
    return sorted(out)


def test_recommendations(spark, data_dir):
    relations = table(spark, data_dir, "graph_rels")
    want = plain_recommendations(map(tuple, relations.select("src_id", "rel_type", "dst_id", "rating").collect()))
    got = graph_jobs.movie_recommendation_job(spark, data_dir)
    titles = {r.movie_id: r.title for r in table(spark, data_dir, "movies").collect()}
    rows = sorted(map(tuple, got.collect()))
    assert want and all(r[3] == titles[r[2]] for r in rows)
    assert [r[:3] + (r[4],) for r in rows] == [r[:4] for r in want]
    assert [r[5] for r in rows] == pytest.approx([r[4] for r in want])
    assert friend_recommendations(relations.where("false")).count() == 0


def test_forecast_beats_the_hour_of_day(spark, data_root, scratch_dir):
    data_dir, split = f"{data_root}/sf0.01", "2025-03-25"
    got = traffic_jobs.volume_forecast_job(spark, data_dir, scratch_dir).toPandas()
    hourly = spark.read.parquet(f"{scratch_dir}/hourly").toPandas()
    train = hourly[hourly.hour_key < split]
    assert len(got) == len(hourly) - len(train) and got.predicted_volume.notna().all()
    means = train.groupby(train.hour_key.str[-2:]).hourly_avg_volume.mean()
    plain = got.hour_key.str[-2:].map(means).fillna(train.hourly_avg_volume.mean())
    assert (got.predicted_volume - got.actual_volume).abs().mean() < (plain - got.actual_volume).abs().mean()


def test_forecast_of_unknown_sensors_and_without_training(spark, scratch_dir):
    rows = spark.createDataFrame([("a", "2025-03-01-05", 10.0), ("a", "2025-03-02-05", 20.0)], "sensor_id string, hour_key string, hourly_avg_volume double")
    hours = spark.createDataFrame([("a", "2025-03-09-05"), ("new", "2025-03-09-05"), ("new", "2025-03-09-23"), ("a", "odd")], "sensor_id string, hour_key string")
    got = VolumeModel.fit(rows).predict(hours).collect()
    assert all(10 <= r.predicted_volume <= 20 for r in got) and len(got) == 4
    VolumeModel.fit(rows.where("false")).save(f"{scratch_dir}/none")
    assert all(r.predicted_volume is None for r in VolumeModel.load(spark, f"{scratch_dir}/none").predict(hours).collect())
