"""Keyed message logs (topic, partition, offset, key, value, time).

A message is identified by ``(topic, partition, offset)``; a redelivered copy
has the same identity and is dropped.  Values are JSON objects decoded once
with ``from_json`` into text fields, so numbers and text arrive alike and are
typed afterwards; anything that is not a single JSON object (null, empty,
truncated, an array or a bare scalar) is flagged ``value_ok = false`` and
kept aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
_END = "_end_of_message"
# What the parser makes of the bare literals for numbers that are not finite.
_QUOTED_LITERALS = ['"NaN"', '"Infinity"', '"-Infinity"']


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per message identity (redelivered copies removed)."""
    return msgs.dropDuplicates(MESSAGE_ID)


def decode_json_fields(msgs: DataFrame, fields: list[str], value_col: str = "msg_value",
                       into: str = "_json") -> DataFrame:
    """Add ``value_ok`` and one text column per field of the JSON object in
    ``value_col``.  The non-standard literal ``NaN`` is accepted.  Nested
    values arrive as their JSON text."""
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*fields, _END]]))
    # In an array that ends with a mark, anything after the object shows: it
    # adds elements or ends the array before the mark.  A parser of single
    # objects would stop reading before it.
    value = F.col(value_col)
    alone = F.when(value.rlike(r"(?s)^\s*\{.*\}\s*$"), F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"end"}}]')))
    parsed = F.from_json(alone, schema, {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    out = msgs.withColumn(into, F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull(), F.get(parsed, F.lit(0))))
    out = out.withColumn("value_ok", F.col(into).isNotNull())

    def field(name: str) -> Column:
        text = F.col(f"{into}.{name}")
        return F.when(text.isin(_QUOTED_LITERALS), F.btrim(text, F.lit('"'))).otherwise(text).alias(name)

    return out.select(*msgs.columns, "value_ok", *[field(f) for f in fields])


def with_source_metadata(msgs: DataFrame, default_key: str = "no-key") -> DataFrame:
    """Message position as ``kafka_topic``, ``kafka_partition``,
    ``kafka_offset``; a null key becomes ``default_key``."""
    return msgs.withColumns({
        "kafka_topic": F.col("topic"),
        "kafka_partition": F.col("msg_partition").cast("int"),
        "kafka_offset": F.col("msg_offset").cast("long"),
        "key": F.coalesce(F.col("msg_key"), F.lit(default_key)),
    })


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A message table stored as files with the message columns."""
    return spark.read.format(fmt).load(path)


def to_messages(df: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Rows as keyed JSON messages ``(topic, key, value)``; null fields are
    left out of each value."""
    body = [c for c in df.columns if c != key_col]
    return df.select(F.lit(topic).alias("topic"), F.col(key_col).cast("string").alias("key"),
                     F.to_json(F.struct(*body), {"ignoreNullFields": "true"}).alias("value"))


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows (``key``, ``value``, ``topic``, ``partition``,
    ``offset``, ``timestamp``) in the message layout used by the decoders."""
    return kafka_df.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"))


def read_kafka(spark: SparkSession, servers: str, topics: list[str], streaming: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset (needs the Spark
    Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return kafka_messages(raw)
