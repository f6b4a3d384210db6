"""Social stream jobs over ``tweet_messages``, ``comment_messages`` and
``post_exports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import posts as P
from driftline.operators import social as S
from driftline.operators import trends
from driftline.session import new_output_dir, table
from driftline.sources.sinks import write_parquet
from driftline.streaming.batches import deliver, table_glob

_LATE = {"late_5s": 5, "late_10s": 10}


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_matches(S.tweet_events(table(spark, data_dir, "tweet_messages")))


def _late_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the columns the windows need go through the cached scan.
    slim = _tweets(spark, data_dir).select("topic", "msg_partition", "msg_offset", "msg_time", "event_time", "tags",
                                           "matches")
    return S.with_lateness(slim, _LATE)


def tweet_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decoded tweets: event time, lower-cased tags and whether a target tag
    occurs; messages that are not JSON objects are written, raw, to a quarantine folder."""
    out = output_dir or new_output_dir(spark, "tweet_events")
    write_parquet(S.malformed_messages(table(spark, data_dir, "tweet_messages"), S.TWEET_FIELDS), f"{out}/quarantine")
    return _tweets(spark, data_dir).select(
        "msg_partition", "msg_offset", "msg_time", "value_ok", "tweet_id", "user_posted", "event_time", "tags",
        "matches")


def late_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tweet, whether the watermark had closed its 5-second and 10-second windows on arrival."""
    return _late_tweets(spark, data_dir).select("msg_partition", "msg_offset", "event_time", "late_5s", "late_10s")


def matched_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per target tag occurrence, repeats kept, with its position."""
    return S.matched_hashtags(_tweets(spark, data_dir))


def total_matching_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tweets carrying a target tag, each tweet once, late ones included."""
    return _tweets(spark, data_dir).agg(F.count_if("matches").alias("matching_tweets"))


def matching_tweet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with a target tag per 5-second window, late tweets left out."""
    return S.window_counts(_late_tweets(spark, data_dir), 5, F.col("matches") & ~F.col("late_5s"), "matching_tweets")


def tweet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching tweets per second in each 10-second event-time window."""
    w = S.window_counts(_late_tweets(spark, data_dir), 10, F.col("matches") & ~F.col("late_10s"), "matching_tweets")
    return w.withColumn("tweets_per_second", F.col("matching_tweets") / 10.0)


def _windows(spark: SparkSession, data_dir: str, name: str, out: str) -> DataFrame:
    """All windowed counts of a topic, read as one stream."""
    from driftline.streaming import social_windows as W
    decode, measures = {"tweet_messages": (S.tweet_events, W.tweet_measures()), "comment_messages": (S.comment_events, W.comment_measures())}[name]
    return W.run_window_stream(spark, table_glob(f"{data_dir.rstrip('/')}/{name}.parquet"), f"{out}/stream",
                               lambda messages: decode(messages, dedupe=False), list(measures.values()))


def _one_measure(windows: DataFrame, measure: str, messages: str, label: str | None = None) -> DataFrame:
    columns = [F.col("label").alias(label)] if label else []
    return windows.where(F.col("measure") == measure).select("window_start", "window_end", *columns, F.col("messages").alias(messages))


def hashtag_window_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Target tags per 5-second window without late tweets, counted by a
    restartable stream; matching tweets per 5 seconds and the 10-second rate
    come from the same stream and are written beside it."""
    out = output_dir or new_output_dir(spark, "hashtag_windows")
    windows = _windows(spark, data_dir, "tweet_messages", out)
    write_parquet(_one_measure(windows, "matching_tweets", "matching_tweets"), f"{out}/matching_tweet_windows")
    write_parquet(_one_measure(windows, "tweet_rate", "matching_tweets")
                  .withColumn("tweets_per_second", F.col("matching_tweets") / 10.0), f"{out}/tweet_rate")
    return write_parquet(_one_measure(windows, "hashtags", "tag_count", "hashtag"), f"{out}/hashtag_windows")


def _hour(column: str) -> F.Column:
    return F.floor(F.unix_micros(column) / 3_600_000_000)


def hashtag_stream_windows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Target tags per 5-second window while the topic arrives hour by hour
    and the watermark moves only between these deliveries."""
    from driftline.streaming import social_windows as W
    out = output_dir or new_output_dir(spark, "hashtag_stream")
    windows = []
    deliver(table(spark, data_dir, "tweet_messages"), _hour("msg_time"), f"{out}/incoming", lambda: windows.append(W.run_window_stream(
        spark, f"{out}/incoming/*", f"{out}/stream", lambda m: S.tweet_events(m, dedupe=False), [W.tweet_measures()["hashtags"]], each_message=False)))
    return _one_measure(windows[-1], "hashtags", "tag_count", "hashtag")


def social_stream_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Matching tweets and their rate, comments, liked comments and engagement
    tiers per event-time window, while both topics arrive hour by hour as
    restartable streams of their own."""
    from driftline.streaming import social_windows as W
    out = output_dir or new_output_dir(spark, "social_stream")
    tweets, comments = W.tweet_measures(), W.comment_measures()
    topics = {"tweet_messages": (S.tweet_events, [tweets["matching_tweets"], tweets["tweet_rate"]]),
              "comment_messages": (S.comment_events, list(comments.values()))}
    results = {}
    for name, (decode, measures) in topics.items():
        folder = f"{out}/{name}"

        def consume() -> None:
            results[name] = W.run_window_stream(spark, f"{folder}/incoming/*", f"{folder}/stream", lambda m: decode(m, dedupe=False),
                                                measures, each_message=False)
        deliver(table(spark, data_dir, name), _hour("msg_time"), f"{folder}/incoming", consume)
    windows = results["tweet_messages"].union(results["comment_messages"])
    seconds = F.unix_seconds("window_end") - F.unix_seconds("window_start")
    return windows.select("measure", "window_start", "window_end", "label", "messages", (F.col("messages") / seconds).alias("per_second"))


def hashtag_counter_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the tweet topic as a stream from its earliest offset, keep
    tweets with a target tag, store a preview of each and the running count
    (restartable from the checkpoint); returns the stored previews."""
    from driftline.streaming.social_stream import run_hashtag_stream
    out = output_dir or new_output_dir(spark, "hashtag_counter")
    stored = run_hashtag_stream(spark, f"{data_dir.rstrip('/')}/tweet_messages.parquet", out, windows=False)
    return stored["previews"]


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.comment_events(table(spark, data_dir, "comment_messages"))


def _late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    slim = _comments(spark, data_dir).select("topic", "msg_partition", "msg_offset", "msg_time", "event_time",
                                             "num_likes", "tier")
    return S.with_lateness(slim, {"late_30s": 30, "late_60s": 60})


def comment_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decoded comments: event time, likes and replies as numbers, engagement
    tier; messages that are not JSON objects count too and are also written,
    raw, to a quarantine folder."""
    out = output_dir or new_output_dir(spark, "comment_events")
    write_parquet(S.malformed_messages(table(spark, data_dir, "comment_messages"), S.COMMENT_FIELDS), f"{out}/quarantine")
    return _comments(spark, data_dir).select(
        "msg_partition", "msg_offset", "msg_time", "value_ok", "post_id", "event_time", "num_likes", "num_replies",
        "tier")


def total_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comment messages, malformed and late ones included."""
    return _comments(spark, data_dir).agg(F.count(F.lit(1)).alias("comments"))


def liked_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comments with a numeric like count above zero."""
    return _comments(spark, data_dir).agg(F.count_if(F.col("num_likes") > 0).alias("liked"))


def popular_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked comments per 30-second window, late comments left out."""
    return S.window_counts(_late_comments(spark, data_dir), 30, (F.col("num_likes") > 0) & ~F.col("late_30s"),
                           "liked_comments")


def comment_window_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Comments per minute without late ones, counted by a restartable stream.
    Liked comments per 30 seconds come from the same stream and are written
    beside it; the stream's ``clock`` has the running total."""
    out = output_dir or new_output_dir(spark, "comment_windows")
    windows = _windows(spark, data_dir, "comment_messages", out)
    write_parquet(_one_measure(windows, "liked_comments", "liked_comments"), f"{out}/popular_comments")
    write_parquet(S.running_count(_comments(spark, data_dir), "comments"), f"{out}/total_comments")
    return write_parquet(_one_measure(windows, "comments", "comments"), f"{out}/comments_per_minute")


def engagement_window_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Comments per engagement tier per 30-second window without late ones,
    counted by a restartable stream; previews and the running total after each
    comment are written beside it."""
    out = output_dir or new_output_dir(spark, "engagement_windows")
    windows = _windows(spark, data_dir, "comment_messages", out)
    write_parquet(S.comment_preview(_comments(spark, data_dir)), f"{out}/previews")
    write_parquet(S.running_count(_comments(spark, data_dir), "comments"), f"{out}/total_comments")
    return write_parquet(_one_measure(windows, "engagement", "comments", "tier"), f"{out}/engagement_windows")


def comment_counter_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the comment topic as a stream, store a preview of every
    decodable comment, set malformed messages aside and keep running counts
    of all and of liked comments
    (restartable from the checkpoint); returns the stored previews."""
    from driftline.streaming.social_stream import run_comment_stream
    out = output_dir or new_output_dir(spark, "comment_counter")
    stored = run_comment_stream(spark, f"{data_dir.rstrip('/')}/comment_messages.parquet", out, windows=False)
    return stored["previews"]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_posts(table(spark, data_dir, "post_exports"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of the exported post files with missing cells filled."""
    return _clean(spark, data_dir)


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts with source, record id, quote-free date and processing time."""
    return P.post_records(_clean(spark, data_dir)).select(
        "file_name", "_record_id", "_source", "posted_clean", "_processed_timestamp")


def post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message key of each cleaned post."""
    return P.post_keys(_clean(spark, data_dir)).select("file_name", "row_index", "message_key")


def social_post_loader_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the exported rows, add metadata and keys, publish each record as
    a keyed JSON message on its topic and count records per file."""
    out = output_dir or new_output_dir(spark, "social_post_loader")
    records = write_parquet(P.post_keys(P.post_records(_clean(spark, data_dir))), f"{out}/records")
    write_parquet(P.post_messages(records), f"{out}/messages", partition_by=["topic"])
    write_parquet(records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")), f"{out}/file_counts")
    return records.select("file_name", "_record_id", "message_key", "_source")


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, commenters, likes, replies and time span of each comment thread."""
    return trends.post_engagement(_comments(spark, data_dir))


def trending_hashtags_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per hour, the ten hashtags that gained most tweets over the hour before;
    the hourly tweets of every hashtag are written beside it."""
    out = output_dir or new_output_dir(spark, "trending_hashtags")
    hours = write_parquet(trends.hashtag_hours(S.tweet_events(table(spark, data_dir, "tweet_messages"))), f"{out}/hashtag_hours")
    return trends.trending(hours)
