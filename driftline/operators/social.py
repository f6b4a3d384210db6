"""Tweet and comment streams: decoding, event time, lateness and windows.

Windows are tumbling, aligned to the epoch and half-open.  A message is
*late* for window size W when its window ends at or before the watermark,
the greatest event time among strictly earlier arrivals minus the allowed
delay.  Every message moves the watermark, matching or not and malformed
too; so windowed counts drop late rows with a conditional count after the
lateness flag is known, never with a filter ahead of it.  The watermark is a
global running maximum over arrival order, computed with the two-level scan
so it does not run in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.scan import Run, running
from driftline.functions.text import preview
from driftline.functions.timeparse import iso_timestamp
from driftline.sources.messages import decode_json_fields, distinct_messages

# Target hashtags, lower case, compared whole (no '#' stripping).
TARGET_TAGS = ["ufctampa", "ufc", "espn", "mma"]
ALLOWED_DELAY_SECONDS = 5
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]
TWEET_FIELDS = ["id", "user_posted", "description", "date_posted", "hashtags", "likes", "reposts"]
COMMENT_FIELDS = ["post_id", "user_name", "comment_text", "date_created", "num_likes", "num_replies"]
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Engagement tiers: minimum likes + replies for each, highest first.
ENGAGEMENT_TIERS = [(10, "high_engagement"), (5, "medium_engagement"), (1, "low_engagement")]


def event_time(text: F.Column, fallback: F.Column, on_error: str = "fallback") -> F.Column:
    """ISO text with every double quote removed, else the message time
    (``on_error='fallback'``) or null (``on_error='drop'``, so the caller
    can set the message aside and keep it from moving the watermark)."""
    parsed = iso_timestamp(F.regexp_replace(text, '"', ""), allow_space=False, allow_offset=True)
    if on_error == "drop":
        return parsed
    return F.coalesce(parsed, fallback)


def tag_list(hashtags_text: F.Column) -> F.Column:
    """String elements, lower-cased, of a JSON array given as JSON or as a
    string holding one; anything else gives an empty list."""
    arr = F.try_variant_get(F.try_parse_json(hashtags_text), "$", "array<variant>")
    strings = F.filter(arr, lambda e: F.schema_of_variant(e) == "STRING")
    return F.coalesce(F.transform(strings, lambda e: F.lower(F.variant_get(e, "$", "string"))),
                      F.array().cast("array<string>"))


def is_target(tag: F.Column) -> F.Column:
    return tag.isin(*TARGET_TAGS)


def tweet_events(msgs: DataFrame, dedupe: bool = True, on_error: str = "fallback") -> DataFrame:
    """Decoded tweets: id, user, event time, lower-cased tags (string
    elements only), description and raw date.  ``on_error='drop'`` leaves
    out tweets without a parsable date instead of using the message time."""
    src = distinct_messages(msgs) if dedupe else msgs
    dec = decode_json_fields(src, TWEET_FIELDS)
    tags = tag_list(F.col("hashtags"))
    out = dec.select(
        "topic", "msg_partition", "msg_offset", "msg_time", "value_ok", F.col("id").alias("tweet_id"),
        "user_posted", event_time(F.col("date_posted"), F.col("msg_time"), on_error).alias("event_time"),
        tags.alias("tags"), "description", "date_posted")
    return out.filter(F.col("event_time").isNotNull()) if on_error == "drop" else out


def malformed_messages(msgs: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct messages that are not JSON objects, with the raw value kept."""
    bad = decode_json_fields(distinct_messages(msgs), fields).where(~F.col("value_ok"))
    return bad.select("topic", "msg_partition", "msg_offset", "msg_key", "msg_time", F.col("msg_value").alias("raw_value"))


def with_matches(events: DataFrame) -> DataFrame:
    return events.withColumn("matches", F.exists("tags", is_target))


def window_end(ts: F.Column, seconds: int | F.Column) -> F.Column:
    """End of the epoch-aligned tumbling window holding ``ts``."""
    size = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("long") * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / size) + 1) * size)


def with_lateness(events: DataFrame, windows: dict[str, int], delay_seconds: int = ALLOWED_DELAY_SECONDS) -> DataFrame:
    """Add one boolean per ``name -> window seconds``: the message arrives
    after the watermark has closed its window."""
    r = running(events, ARRIVAL_ORDER, [Run("_watermark_base", "max", "event_time", exclusive=True)])
    mark = F.col("_watermark_base") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    flags = {name: F.coalesce(window_end(F.col("event_time"), w) <= mark, F.lit(False))
             for name, w in windows.items()}
    return r.withColumns(flags).drop("_watermark_base")


def window_counts(df: DataFrame, seconds: int, count_if: F.Column, name: str, keys: list = ()) -> DataFrame:
    """Per window (and keys): the number of rows meeting ``count_if``;
    windows whose count is zero are left out."""
    w = F.window("event_time", f"{seconds} seconds")
    g = df.groupBy(w.alias("w"), *keys).agg(F.count_if(count_if).alias(name)).filter(F.col(name) > 0)
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name)


def matched_hashtags(events: DataFrame) -> DataFrame:
    """One row per target tag occurrence, repeats kept, with its position."""
    return events.select("msg_partition", "msg_offset", "event_time", F.posexplode("tags").alias("position", "hashtag")) \
        .filter(is_target(F.col("hashtag"))) \
        .select("msg_partition", "msg_offset", F.col("position").cast("int"), "event_time", "hashtag")


def tweet_preview(events: DataFrame, width: int = 80) -> DataFrame:
    return events.filter(F.col("matches")).select(
        "msg_partition", "msg_offset", F.coalesce("user_posted", F.lit("unknown")).alias("user"),
        F.coalesce(F.substring("date_posted", 1, 19), F.lit("")).alias("date"), "tags",
        preview(F.col("description"), width).alias("text"))


def _number(v: F.Column) -> F.Column:
    """A JSON number as a double; text, null or absent give null."""
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.try_variant_get(v, "$", "double"))


def _tier(ok: F.Column, likes_v: F.Column, replies_v: F.Column) -> F.Column:
    def usable(v):
        return v.isNull() | F.schema_of_variant(v).rlike(_NUMERIC_VARIANT)
    total = F.coalesce(_number(likes_v), F.lit(0.0)) + F.coalesce(_number(replies_v), F.lit(0.0))
    tier = F.when(~ok | ~usable(likes_v) | ~usable(replies_v), "error")
    for low, name in ENGAGEMENT_TIERS:
        tier = tier.when(total >= low, name)
    return F.coalesce(tier.otherwise("zero_engagement"), F.lit("error"))


def comment_events(msgs: DataFrame, dedupe: bool = True, on_error: str = "fallback") -> DataFrame:
    """Decoded comments: event time, likes and replies as doubles when they
    are JSON numbers, and the engagement tier (``error`` for bad JSON or a
    null or non-numeric count; absent counts are 0)."""
    src = distinct_messages(msgs) if dedupe else msgs
    dec = decode_json_fields(src, COMMENT_FIELDS)
    v = F.try_parse_json(F.when(F.col("value_ok"), F.col("msg_value")))
    likes_v = F.try_variant_get(v, "$.num_likes", "variant")
    replies_v = F.try_variant_get(v, "$.num_replies", "variant")
    out = dec.select(
        "topic", "msg_partition", "msg_offset", "msg_time", "value_ok", "post_id",
        event_time(F.col("date_created"), F.col("msg_time"), on_error).alias("event_time"),
        _number(likes_v).alias("num_likes"), _number(replies_v).alias("num_replies"),
        _tier(F.col("value_ok") & v.isNotNull(), likes_v, replies_v).alias("tier"),
        "user_name", "comment_text", "date_created")
    return out.filter(F.col("event_time").isNotNull()) if on_error == "drop" else out


def comment_preview(events: DataFrame, width: int = 100) -> DataFrame:
    return events.filter(F.col("value_ok")).select(
        "msg_partition", "msg_offset", F.coalesce("user_name", F.lit("Unknown")).alias("user"),
        F.coalesce(F.substring("date_created", 1, 19), F.lit("")).alias("date"),
        F.col("num_likes").alias("likes"), F.col("num_replies").alias("replies"),
        preview(F.col("comment_text"), width).alias("text"))


def running_count(events: DataFrame, name: str, condition: F.Column | None = None) -> DataFrame:
    """The changelog of a running count: after every message in arrival
    order, how many messages so far (meeting ``condition``, if given).  The
    stream emits the same count once per trigger; this is every step."""
    flag = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    r = running(events.withColumn("_hit", flag), ARRIVAL_ORDER, [Run(name, "sum", "_hit")])
    return r.select("msg_partition", "msg_offset", "msg_time", name)
