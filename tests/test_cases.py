"""Hand-worked cases on small tables built here, with odd rows on purpose."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from driftline.functions.numeric import as_double
from driftline.operators import degrees as D
from driftline.operators import graph as G
from driftline.operators import logs as L
from driftline.operators import report as R
from driftline.operators import social as S
from driftline.operators import traffic as T
from driftline.session import table
from driftline.sources.messages import decode_json_fields
from tests.compare import nan_counts

UTC = dt.timezone.utc


def _lines(spark, lines, file_name="f.txt", dataset="d"):
    rows = [(dataset, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset string, file_name string, line_no long, line string")


EDGE_FILE = ["# Directed graph", "# note", "1\t2", "1\t2", "3\t3", "4\t2\t9", "5 2", "x\t2", "", "6", "7\t02"]


def test_degree_statistics_median_is_a_data_value(spark):
    # in-degrees 1, 2, 3, 10: median 2, p95 10
    rows = [(0, 1)] + [(0, 2)] * 2 + [(0, 3)] * 3 + [(0, 4)] * 10 + [(None, 4), (5, None)]
    edges = spark.createDataFrame([("g", s, t) for s, t in rows], "dataset string, source long, target long")
    st = D.degree_stats(edges, ["dataset"]).collect()[0]
    assert (st.total_edges, st.total_nodes, st.median_in_degree, st.p95_in_degree) == (16, 4, 2, 10)
    assert st.avg_in_degree == 4.0
    tail = D.degree_tail_profile(D.degree_distribution(D.in_degree(edges, ["dataset"]), ["dataset"]),
                                 ["dataset"]).collect()[0]
    assert (tail.low_nodes, tail.high_nodes, tail.heavy_tail) == (3, 0, True)


def test_sampled_and_approximate_statistics_bounds(spark, data_root):
    edges = spark.read.parquet(f"{data_root}/sf0.01/graph_edges.parquet")
    exact = {r.dataset: r for r in D.degree_stats(edges, ["dataset"]).collect()}
    for r in D.sampled_degree_stats(edges, ["dataset"]).collect():
        e = exact[r.dataset]
        big_e = e.total_edges
        if r.fraction == 1.0:
            assert (r.total_edges, r.total_nodes, r.max_in_degree, r.median_in_degree) == \
                (e.total_edges, e.total_nodes, e.max_in_degree, e.median_in_degree)
        else:
            bound = 4 * math.sqrt(big_e * r.fraction * (1 - r.fraction)) + 1
            assert abs(r.total_edges - big_e * r.fraction) <= bound
    deg = D.in_degree(edges, ["dataset"])
    for r in D.degree_stats_approx(edges, ["dataset"]).collect():
        values = sorted(x.in_degree for x in deg.filter(F.col("dataset") == r.dataset).collect())
        n = len(values)
        for q, got in ((0.5, r.median_in_degree), (0.95, r.p95_in_degree)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def _movie_graph(spark, extra_friends=()):
    users = [("U1", "Alice"), ("U2", "Bob"), ("U3", "Carol"), ("U4", "Dave"), ("U5", "Eve")]
    movies = [("M1", "Inception"), ("M2", "The Matrix"), ("M3", "The Shawshank Redemption"),
              ("M4", "Pulp Fiction"), ("M5", "The Dark Knight"), ("M6", "The Godfather")]
    actors = [("A1", "Leonardo DiCaprio"), ("A2", "Keanu Reeves"), ("A3", "Morgan Freeman"), ("A4", "Tom Hanks")]
    viewed = [("U1", "M1", 5), ("U3", "M1", 4), ("U5", "M1", 4), ("U2", "M2", 5), ("U4", "M2", 3), ("U1", "M3", 4),
              ("U3", "M3", 5), ("U1", "M4", 3), ("U5", "M4", 5), ("U2", "M5", 4), ("U3", "M5", 4), ("U2", "M6", 2),
              ("U4", "M6", 5)]
    acted = [("A1", "M1"), ("A2", "M2"), ("A3", "M3"), ("A4", "M3"), ("A3", "M5")]
    friends = [("U1", "U2"), ("U1", "U3"), ("U2", "U5"), ("U3", "U4"), *extra_friends]
    rels = [(s, "VIEWED", d, r) for s, d, r in viewed] + [(s, "ACTED_IN", d, None) for s, d in acted] + \
        [(s, "IS_FRIENDS_WITH", d, None) for s, d in friends]
    u = spark.createDataFrame([(i, n, None) for i, n in users], "member_id string, name string, age_group string")
    m = spark.createDataFrame([(i, t, None) for i, t in movies], "movie_id string, title string, genre string")
    a = spark.createDataFrame(actors, "actor_id string, name string")
    nodes = G.node_table([(u, "User", "member_id", "name", ["age_group"]), (m, "Movie", "movie_id", "title", ["genre"]),
                          (a, "Actor", "actor_id", "name", [])])
    r = spark.createDataFrame(rels, "src_id string, rel_type string, dst_id string, rating int")
    return nodes, G.edge_table(r), u


def test_friend_walks(spark):
    nodes, edges, users = _movie_graph(spark)
    walks = G.k_hop_paths(edges, "U1", ["IS_FRIENDS_WITH"], max_hops=2)
    assert sorted((r.end_id, r.hops) for r in walks.collect()) == [("U2", 1), ("U3", 1), ("U4", 2), ("U5", 2)]
    _, edges2, _ = _movie_graph(spark, extra_friends=[("U2", "U3")])
    walks2 = sorted((r.end_id, r.hops) for r in G.k_hop_paths(edges2, "U1", ["IS_FRIENDS_WITH"]).collect())
    assert walks2 == [("U2", 1), ("U2", 2), ("U3", 1), ("U3", 2), ("U4", 2), ("U5", 2)]


def test_top_movies_and_shortest_path(spark):
    nodes, edges, _ = _movie_graph(spark)
    deg = G.typed_degree(nodes, edges, "Movie", {"users_watched": "VIEWED", "actors": "ACTED_IN"})
    top = [(r.rank, r.node_id, r.total_connections) for r in G.most_connected(deg, 3).collect()]
    assert top == [(1, "M1", 4), (2, "M3", 4), (3, "M2", 3)]
    path = G.describe_path(G.shortest_path(edges, "U2", "U4", ["VIEWED", "ACTED_IN"]), nodes).collect()
    assert [(p.node_ids, p.connection_path, p.hop_count) for p in path] == \
        [(["U2", "M2", "U4"], ["User: Bob", "Movie: The Matrix", "User: Dave"], 2)]
    assert G.shortest_path(edges, "U2", "NOBODY", ["VIEWED"]).count() == 0


def _one_sensor(spark):
    rows = [(1, 8, 100, "X"), (2, 8, 120, "X"), (3, 9, 10, "X"), (4, 11, 120, "Y"), (5, 7, 2, "X"), (6, 8, 20, "X"),
            (7, 9, 0, "X")]
    t0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
    data = [(seq, "S1", name, vol, h, "2025-03-01", f"2025-03-01-{h:02d}", t0 + dt.timedelta(hours=h, minutes=seq), 0)
            for seq, h, vol, name in rows]
    return spark.createDataFrame(data, "seq long, sensor_id string, intersection_name string, volume long, hour int, "
                                       "date_key string, hour_key string, read_time timestamp, minute int")


def test_one_sensor_one_date(spark):
    r = _one_sensor(spark)
    hourly_cl = {x.seq: x.hourly_avg_volume for x in T.hourly_average_changelog(r).collect()}
    assert hourly_cl == {1: 100.0, 2: 110.0, 3: 10.0, 4: 120.0, 5: 2.0, 6: 80.0, 7: 5.0}
    recent = {x.seq: x.recent_average for x in T.recent_average(r).collect()}
    expected = {1: 100, 2: 110, 3: 60, 4: 80, 5: 44, 6: 44, 7: 127 / 3}
    assert all(math.isclose(recent[k], v) for k, v in expected.items())
    alerts = sorted((x.seq, x.alert_type) for x in T.traffic_alerts(r).collect())
    assert alerts == [(2, "HIGH_VOLUME"), (3, "VOLUME_DROP"), (4, "HIGH_VOLUME"), (5, "VOLUME_DROP"),
                      (7, "VOLUME_DROP")]
    assert [(x.seq, x.peak_volume) for x in T.daily_peak_changelog(r).orderBy("seq").collect()] == [(1, 100), (2, 120)]
    peak = T.daily_peak(r).collect()[0]
    assert (peak.peak_volume, peak.peak_intersection, peak.peak_seq) == (120, "X", 2)
    av = T.sensor_availability(r).collect()[0]
    assert (av.received_windows, av.availability_percentage) == (4, 4.17)
    assert T.availability_changelog(r).count() == 0
    hist = {x.volume_range: x.sensor_hours for x in R.volume_histogram(T.hourly_average(r)).collect()}
    assert hist == {"0-10": 2, "11-25": 0, "26-50": 0, "51-100": 1, "100+": 1}


def test_half_even_rounding_on_exact_ratio(spark):
    from driftline.functions.numeric import round_ratio_half_even
    df = spark.createDataFrame([(3125, 1000), (1005, 1000), (2675, 1000), (-3125, 1000), (1, 3)], "n long, d long")
    got = [r.x for r in df.select(round_ratio_half_even(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert got == [3.12, 1.0, 2.68, -3.12, 0.33]


def _messages(spark, topic, values, seconds):
    base = dt.datetime(2025, 3, 8, 18, 0, tzinfo=UTC)
    rows = [(topic, 0, i, f"k{i}", v, base + dt.timedelta(seconds=s)) for i, (v, s) in enumerate(zip(values, seconds))]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_key string, "
                                       "msg_value string, msg_time timestamp")


def test_tweet_tags_and_windows(spark):
    tags = [["UFC", "mma"], json.dumps(["ufc", "UFC"]), ["#ufc", "ufc300"], [1, None, "ESPN"], ""]
    secs = [1, 2, 4, 5, 6]
    values = [json.dumps({"id": str(i), "date_posted": f"1970-01-01T00:00:0{s}Z", "hashtags": t})
              for i, (t, s) in enumerate(zip(tags, secs))]
    values.append('{"id": "7", "hashtags": ["ufc"')  # made-up truncated message for the test
    msgs = _messages(spark, "tweets", values, [*secs, 7])
    ev = S.with_matches(S.tweet_events(msgs)).cache()
    assert ev.filter("matches").count() == 3
    tags_found = sorted((r.msg_offset, r.hashtag) for r in S.matched_hashtags(ev).collect())
    assert tags_found == [(0, "mma"), (0, "ufc"), (1, "ufc"), (1, "ufc"), (3, "espn")]
    late = S.with_lateness(ev, {"late_5s": 5})
    w5 = sorted((r.window_start.second, r.matching_tweets)
                for r in S.window_counts(late, 5, F.col("matches") & ~F.col("late_5s"), "matching_tweets").collect())
    assert w5 == [(0, 2), (5, 1)]
    bad = ev.filter(~F.col("value_ok")).collect()
    assert len(bad) == 1 and bad[0].tags == []


def test_late_tweets_follow_earlier_arrivals_only(spark):
    # event seconds 101, 102, 112, 103, 104, 106 in arrival order (made up)
    secs = [101, 102, 112, 103, 104, 106]
    values = [json.dumps({"id": str(i), "date_posted": f"1970-01-01T00:{s // 60:02d}:{s % 60:02d}Z", "hashtags": []})
              for i, s in enumerate(secs)]
    msgs = _messages(spark, "tweets", values, list(range(len(secs))))
    late = S.with_lateness(S.tweet_events(msgs), {"late_5s": 5})
    flags = [r.late_5s for r in late.orderBy("msg_offset").collect()]
    # watermark before 103 is 112 - 5 = 107: window [100,105) ends at 105 <= 107, so 103 and 104 are late
    assert flags == [False, False, False, True, True, False]


def test_comment_tiers_and_windows(spark):
    cases = [(0, 0, 0), (10, 1, 3), (29, "3.0", 2), (30, 10, "absent"), (59, "absent", "absent"), (60, 0, None)]
    values = []
    for i, (s, likes, replies) in enumerate(cases):
        body = {"post_id": f"p{i}", "date_created": f"1970-01-01T00:{s // 60:02d}:{s % 60:02d}Z"}
        if likes != "absent":
            body["num_likes"] = 3.0 if likes == "3.0" else likes
        if replies != "absent":
            body["num_replies"] = replies
        values.append(json.dumps(body))
    ev = S.comment_events(_messages(spark, "comments", values, [c[0] for c in cases])).cache()
    tiers = [r.tier for r in ev.orderBy("msg_offset").collect()]
    assert tiers == ["zero_engagement", "low_engagement", "medium_engagement", "high_engagement",
                     "zero_engagement", "error"]
    assert ev.filter(F.col("num_likes") > 0).count() == 3
    late = S.with_lateness(ev, {"late_30s": 30, "late_60s": 60})
    per_min = sorted((r.window_start.minute, r.comments)
                     for r in S.window_counts(late, 60, ~F.col("late_60s"), "comments").collect())
    assert per_min == [(0, 5), (1, 1)]
    liked = sorted((r.window_start.second, r.liked_comments) for r in S.window_counts(
        late, 30, (F.col("num_likes") > 0) & ~F.col("late_30s"), "liked_comments").collect())
    assert liked == [(0, 2), (30, 1)]


def _log(spark, tool, lines, run="r1"):
    rows = [(run, "h", tool, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run string, host string, tool string, line_no long, line string")


def test_log_parsers(spark):
    top = _log(spark, "top", [
        "top - 10:00:01 up 1 day,  1 user,  load average: 0.10, 0.20, 0.30",
        "%Cpu(s): 12.5 us,  2.5 sy,  0.0 ni, 85.0 id,  0.0 wa",
        "MiB Mem :   8000.0 total,   1000.0 free,   3000.0 used,   4000.0 buff/cache"])
    s = L.cpu_memory_samples(top).collect()[0]
    assert (s.time, s.user_cpu, s.busy_cpu, s.free_mib, s.used_mib) == ("10:00:01", 12.5, 15.0, 1000.0, 3000.0)
    io = _log(spark, "iostat", [
        "sdb    9.00 9.00 9.00 9.00 1.00",
        "avg-cpu:  %user %nice %system %iowait %steal %idle",
        "          12.50  0.00    2.50    0.00   0.00 85.00",
        "Device r/s  w/s rkB/s wkB/s rrqm/s wrqm/s %rrqm %wrqm r_await w_await aqu-sz rareq-sz wareq-sz svctm %util",
        "sda    1.00 2.00 30.00 40.00 0.00  0.00   0.00  0.00  0.50    0.50    0.01   30.00    20.00    0.10  7.50",
        "loop0  0.00 0.00 0.00 0.00 0.00  0.00   0.00  0.00  0.00    0.00    0.00   0.00    0.00    0.00  0.00"])
    disk = sorted((r.sample_no, r.device, r.read_kbs, r.write_kbs, r.util) for r in L.disk_samples(io).collect())
    assert disk == [(1, "sdb", None, None, 1.0), (2, "sda", 30.0, 40.0, 7.5)]
    garbled = _log(spark, "iostat", ["Device rkB/s wkB/s %util", "sda 5d 2.0 1.5", "sda 3.0 x 5d"])
    assert [tuple(r)[3:] for r in L.disk_samples(garbled).orderBy("sample_no").collect()] == [(None, 2.0, 1.5), (3.0, None, None)]
    trail = [r.value for r in L.trailing_value_series(io).orderBy("line_no").collect()]
    assert trail == [1.0, 85.0, 7.5, 0.0]
    net = _log(spark, "ifstat", ["  Time           eth0", "HH:MM:SS   KB/s in  KB/s out",
                                 "10:00:01     12.50      3.25", "10:00:02       n/a       n/a"])
    assert [tuple(r) for r in L.network_samples(net).collect()] == [("r1", 1, "10:00:01", 12.5, 3.25)]


def test_describe_samples_quartiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 10]] + [("b", 5.0)], "run string, x double")
    got = {r.run: r for r in L.describe_samples(df, ["x"]).collect()}
    a = got["a"]
    assert (a["count"], a["min"], a["p25"], a["p50"], a["p75"], a["max"]) == (5, 1.0, 2.0, 3.0, 4.0, 10.0)
    assert got["b"]["stddev"] is None and got["b"]["p50"] == 5.0


def test_options_distinct_walks_fallback_time_drop_and_changelog(spark):
    _, edges, _ = _movie_graph(spark, extra_friends=[("U2", "U3")])
    walks = G.k_hop_paths(edges, "U1", ["IS_FRIENDS_WITH"], distinct=True)
    assert sorted((r.end_id, r.hops) for r in walks.collect()) == [("U2", 1), ("U3", 1), ("U4", 2), ("U5", 2)]
    # made-up readings: one with a date that does not parse
    body = [{"atd_device_id": "9", "read_date": "2025-03-01T01:00:00Z", "year": 2025, "month": 3, "day": 1,
             "hour": 1, "volume": 5, "sequence_id": 1},
            {"atd_device_id": "9", "read_date": "not a date", "year": 2025, "month": 3, "day": 1, "hour": 2,
             "volume": 7, "sequence_id": 2}]
    msgs = _messages(spark, "traffic", [json.dumps(b) for b in body], [0, 1])
    dec = T.decode_sensor_messages(msgs)
    assert T.traffic_readings(dec).count() == 1
    kept = T.traffic_readings(dec, fallback_time="2025-03-01T02:00:00Z").orderBy("seq").collect()
    assert [r.read_time.hour for r in kept] == [1, 2]
    tweets = _messages(spark, "tweets", [json.dumps({"id": "1", "date_posted": "2024"}),
                                         json.dumps({"id": "2", "date_posted": "1970-01-01T00:00:01Z"})], [0, 1])
    assert S.tweet_events(tweets).count() == 2
    assert [r.tweet_id for r in S.tweet_events(tweets, on_error="drop").collect()] == ["2"]
    counts = S.running_count(S.with_matches(S.tweet_events(tweets)), "seen").orderBy("msg_offset").collect()
    assert [r.seen for r in counts] == [1, 2]


def test_message_values_must_be_one_json_object(spark):
    # Deliberately broken values, made up for the test.
    values = ['{"a": 1}', '{"a": 1} xyz', '{"a": 1}{"a": 2}', "{'a': 1}", '{"a": 1}] x', '[{"a": 1}]', '{"a": 1', "", None, ' {"a": NaN} ', "{}",
              '{"a": 1}] x {}', '{"a": 1}, {"a": 2}', '{"a": 1}] [{}', '{"a": 1},{}']
    rows = spark.createDataFrame(list(enumerate(values)), "i int, msg_value string")
    found = {r.i: (r.value_ok, r.a) for r in decode_json_fields(rows, ["a"]).collect()}
    assert [i for i in found if found[i][0]] == [0, 9, 10]
    assert found[0][1] == "1" and found[9][1] == "NaN" and found[10][1] is None


def test_numbers_are_decimal_text(spark):
    texts = ["5", " 5.5 ", "-1e3", ".5", "5d", "0x1p3", "x", "", None, "NaN"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = [r.n for r in rows.select("i", as_double(F.col("t")).alias("n")).orderBy("i").collect()]
    assert found[:4] == [5.0, 5.5, -1000.0, 0.5] and found[4:9] == [None] * 5 and math.isnan(found[9])


def test_shortest_path_has_no_length_limit(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(5)]
    edges = G.edge_table(spark.createDataFrame([(a, "T", b, None) for a, b in chain],
                                               "src_id string, rel_type string, dst_id string, rating int"))
    assert G.shortest_path(edges, "n000", "n005", ["T"]).first().hop_count == 5


def test_describe_samples_with_repeated_values(spark):
    df = spark.createDataFrame([("a", x) for x in [0.0] * 50 + [1.0, 2.0, 9.0]] + [("b", 4.0)], "run string, x double")
    got = {r.run: r for r in L.describe_samples(df, ["x"]).collect()}
    assert tuple(got["a"])[2:3] + tuple(got["a"])[5:] == (53, 0.0, 0.0, 0.0, 0.0, 9.0)
    assert (got["b"].p25, got["b"].p50, got["b"].p75, got["b"].stddev) == (4.0, 4.0, 4.0, None)


def test_nan_speeds_stay_apart_from_nulls(spark, data_root):
    messages = table(spark, f"{data_root}/sf0.01", "sensor_messages")
    assert nan_counts(T.decode_sensor_messages(messages))["speed_average"] > 0
