"""Event-time windows over social posts that arrive in many micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions import scan
from driftline.functions.scan import Run, running
from driftline.operators import social as S
from driftline.sources.messages import MESSAGE_ID
from driftline.streaming.batches import BatchTables, stream_source

_COUNTS = "measure string, seconds int, window_start timestamp, label string, messages long"
_CLOCK = "latest timestamp, messages long"


@dataclass(frozen=True)
class Measure:
    """Counts each of a message's ``labels`` in windows of ``seconds``."""

    name: str
    seconds: int
    labels: Column


def counted_if(condition: Column) -> Column:
    """One empty label for messages that meet the condition, else none."""
    return F.when(condition, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))


def tweet_measures() -> dict[str, Measure]:
    targets = F.filter("tags", S.is_target)
    return {m.name: m for m in (Measure("hashtags", 5, targets), Measure("matching_tweets", 5, counted_if(F.size(targets) > 0)),
                                Measure("tweet_rate", 10, counted_if(F.size(targets) > 0)))}


def comment_measures() -> dict[str, Measure]:
    return {m.name: m for m in (Measure("comments", 60, counted_if(F.lit(True))), Measure("liked_comments", 30, counted_if(F.col("num_likes") > 0)),
                                Measure("engagement", 30, F.array("tier")))}


def run_window_stream(spark: SparkSession, messages_path: str, out: str, decode: Callable[[DataFrame], DataFrame],
                      measures: list[Measure], each_message: bool = True, delay_seconds: int = S.ALLOWED_DELAY_SECONDS) -> DataFrame:
    """``measure, window_start, window_end, label, messages`` of all messages
    that are not late; a label counts as often as a message holds it.

    The watermark is the greatest event time that came before, less the
    allowed delay, and a message is late if its own window ended by then.
    All messages move it, malformed and late ones too.  With ``each_message`` it moves from message to
    message in arrival order, else only between micro-batches.

    Counts of different micro-batches add up, so ``clock`` alone is carried
    on: the greatest event time and the number of messages so far.
    """
    tables = BatchTables(spark, out)
    entries = F.array(*(F.struct(F.lit(m.name).alias("measure"), F.lit(m.seconds).alias("seconds"), m.labels.alias("labels")) for m in measures))

    def write(messages: DataFrame, batch: int) -> None:
        held = scan.held()
        events = tables.write("events", decode(messages).select(*MESSAGE_ID, "msg_time", "event_time", entries.alias("entries")), batch)
        latest, before = tables.before("clock", _CLOCK, batch).first() or (None, 0)
        rows, seen = events, F.lit(latest).cast("timestamp")
        if each_message:
            rows = running(events, [*S.ARRIVAL_ORDER, "topic"], [Run("seen", "max", "event_time", exclusive=True)])
            seen = F.greatest("seen", seen)
        rows = rows.select("event_time", seen.alias("seen"), F.explode("entries").alias("m"))
        end = S.window_end(F.col("event_time"), F.col("m.seconds"))
        late = F.coalesce(end <= F.col("seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS"), F.lit(False))
        counted = rows.where(~late).select("m.measure", "m.seconds", end.alias("window_end"), F.explode("m.labels").alias("label"))
        start = F.timestamp_micros(F.unix_micros("window_end") - F.col("seconds").cast("long") * 1_000_000)
        tables.write("counts", counted.groupBy("measure", "seconds", start.alias("window_start"), "label").agg(F.count("*").alias("messages")), batch)
        tables.write("clock", events.agg(F.greatest(F.max("event_time"), F.lit(latest).cast("timestamp")).alias("latest"),
                                         (F.count("*") + before).alias("messages")), batch)
        scan.release(held)

    tables.consume(stream_source(spark, messages_path).dropDuplicates(MESSAGE_ID), "windows", write)
    totals = tables.all("counts", _COUNTS).groupBy("measure", "seconds", "window_start", "label").agg(F.sum("messages").alias("messages"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("seconds").cast("long") * 1_000_000)
    return totals.select("measure", "window_start", end.alias("window_end"), "label", "messages")
