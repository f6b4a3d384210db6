"""What message topics lost, repeated or garbled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.scan import Run, running
from driftline.sources.messages import MESSAGE_ID, decode_json_fields

_PARTITION = MESSAGE_ID[:2]


def missing_ranges(messages: DataFrame) -> DataFrame:
    """``topic, msg_partition, first_missing, last_missing, missing`` for every
    run of offsets between two messages that no message has.  A partition's
    messages are spread over many tasks."""
    offsets = messages.select(*MESSAGE_ID).distinct()
    known = running(offsets, ["msg_offset"], [Run("before", "max", "msg_offset", exclusive=True)], keys=_PARTITION)
    return known.where(F.col("msg_offset") > F.col("before") + 1).select(
        *_PARTITION, (F.col("before") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("before") - 1).alias("missing"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value is not one JSON object, as they came."""
    bad = decode_json_fields(messages, []).where(~F.col("value_ok"))
    return bad.select(*messages.columns).dropDuplicates(MESSAGE_ID)


def delivery_audit(messages: DataFrame, undecodable: DataFrame) -> DataFrame:
    """One row per topic and partition: messages, repeated rows, the range of
    offsets and how many in it are missing, undecodable messages, and times."""
    copies = messages.groupBy(*MESSAGE_ID).agg(F.count("*").alias("rows"), F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
    totals = copies.groupBy(*_PARTITION).agg(
        F.count("*").alias("messages"), (F.sum("rows") - F.count("*")).alias("repeated_rows"), F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    bad = undecodable.groupBy(*_PARTITION).agg(F.count("*").alias("bad"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return totals.join(bad, _PARTITION, "left").select(
        *_PARTITION, "messages", "repeated_rows", "first_offset", "last_offset", missing.alias("missing_offsets"),
        F.coalesce("bad", F.lit(0).cast("long")).alias("undecodable"), "first_time", "last_time")
