"""Tweet and comment jobs as restartable Structured Streaming queries.

Each query reads the topic from its earliest offset (a Kafka topic, or a
folder of message files with the same columns), keeps its progress in a
checkpoint and writes every micro-batch to its own ``batch=<id>`` folder in
overwrite mode, so a restart neither loses nor repeats output.

Windowed counts use Spark's own event-time watermark (``withWatermark``),
which advances between micro-batches; the batch jobs in
:mod:`driftline.plans.social_jobs` give the exact per-arrival definition of
lateness.  Tags are exploded before they are filtered, so every tweet, not
only matching ones, passes the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import social as S
from driftline.sources.messages import MESSAGE_ID, decode_json_fields
from driftline.streaming.batches import MESSAGE_SCHEMA, BatchTables, stream_source, table_glob

WATERMARK_DELAY = f"{S.ALLOWED_DELAY_SECONDS} seconds"


def _deduped(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(MESSAGE_ID)


def _event_time_deduped(events: DataFrame) -> DataFrame:
    """One watermark per stream: window queries watermark event time and
    drop redelivered copies (which share it) within the same watermark."""
    return events.withWatermark("event_time", WATERMARK_DELAY).dropDuplicatesWithinWatermark(MESSAGE_ID)


def _write_batches(df: DataFrame, name: str, out: str, mode: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoints/{name}")
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest stored version of each key (update-mode outputs)."""
    rows = BatchTables(spark, path.rsplit("/", 1)[0]).all(path.rsplit("/", 1)[1], schema)
    if not keys:
        last = rows.agg(F.max("batch").alias("_b"))
        return rows.join(last, rows.batch == last._b).drop("_b", "batch")
    return rows.groupBy(*keys).agg(F.max_by(F.struct("*"), "batch").alias("r")).select("r.*").drop("batch")


def run_hashtag_stream(spark: SparkSession, messages_path: str, out: str,
                       source_is_table_file: bool = True, windows: bool = True,
                       previews: bool = True, counts: bool = True) -> dict[str, DataFrame]:
    """Previews of matching tweets, the running count of matches, and
    target-tag counts per 5-second window (each part can be left out)."""
    path = table_glob(messages_path) if source_is_table_file else messages_path
    tweets = S.with_matches(S.tweet_events(_deduped(stream_source(spark, path)), dedupe=False))
    if previews:
        _write_batches(S.tweet_preview(tweets), "previews", out, "append")
    if counts:
        _write_batches(tweets.agg(F.count_if("matches").alias("matching_tweets")), "matching_count", out, "complete")
    if windows:
        timed = _event_time_deduped(S.tweet_events(stream_source(spark, path), dedupe=False))
        tags = timed.select("event_time", F.explode("tags").alias("hashtag")).filter(S.is_target(F.col("hashtag")))
        per_window = tags.groupBy(F.window("event_time", "5 seconds").alias("w"), "hashtag").agg(
            F.count(F.lit(1)).alias("tag_count")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "tag_count")
        _write_batches(per_window, "hashtag_windows", out, "update")
    return {
        "previews": BatchTables(spark, out).all("previews",
                            "msg_partition int, msg_offset long, user string, date string, tags array<string>, "
                            "text string").drop("batch"),
        "matching_count": _latest(spark, f"{out}/matching_count", "matching_tweets long", []),
        "hashtag_windows": _latest(spark, f"{out}/hashtag_windows",
                                   "window_start timestamp, window_end timestamp, hashtag string, tag_count long",
                                   ["window_start", "hashtag"]),
    }


def run_comment_stream(spark: SparkSession, messages_path: str, out: str,
                       source_is_table_file: bool = True, windows: bool = True,
                       previews: bool = True, counts: bool = True) -> dict[str, DataFrame]:
    """Previews of decodable comments with the malformed messages set aside in
    ``quarantine``, running counts of all and of liked comments, and comments
    per one-minute window (each part can be left out)."""
    path = table_glob(messages_path) if source_is_table_file else messages_path
    messages = _deduped(stream_source(spark, path))
    comments = S.comment_events(messages, dedupe=False)
    if previews:
        _write_batches(S.comment_preview(comments), "previews", out, "append")
        malformed = decode_json_fields(messages, S.COMMENT_FIELDS).where(~F.col("value_ok"))
        _write_batches(malformed.select(*messages.columns), "quarantine", out, "append")
    if counts:
        totals = comments.agg(F.count(F.lit(1)).alias("comments"),
                              F.count_if(F.col("num_likes") > 0).alias("liked"))
        _write_batches(totals, "counts", out, "complete")
    if windows:
        timed = _event_time_deduped(S.comment_events(stream_source(spark, path), dedupe=False))
        per_minute = timed.groupBy(F.window("event_time", "1 minute").alias("w")) \
            .agg(F.count(F.lit(1)).alias("comments")) \
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "comments")
        _write_batches(per_minute, "comment_windows", out, "update")
    return {
        "previews": BatchTables(spark, out).all("previews",
                            "msg_partition int, msg_offset long, user string, date string, likes double, "
                            "replies double, text string").drop("batch"),
        "quarantine": BatchTables(spark, out).all("quarantine", MESSAGE_SCHEMA).drop("batch"),
        "counts": _latest(spark, f"{out}/counts", "comments long, liked long", []),
        "comment_windows": _latest(spark, f"{out}/comment_windows",
                                   "window_start timestamp, window_end timestamp, comments long", ["window_start"]),
    }
