"""Record files: CSV exports with a header and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sources.messages import to_messages


def read_records_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """CSV with a header; quoted cells may span lines.  Without a schema
    every cell is read as text (types are decided by the cleaning step, not
    guessed from a sample)."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.schema(schema).csv(paths) if schema is not None else reader.csv(paths)


def read_jsonl(spark: SparkSession, paths, schema, streaming: bool = False) -> DataFrame:
    """One JSON object per line (blank lines are skipped), batch or stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).json(paths)


def write_messages(df: DataFrame, topic: str, key_col: str, path: str, mode: str = "append") -> None:
    """Publish rows as keyed JSON messages to a message folder (the layout
    a Kafka sink takes: topic, key, value)."""
    to_messages(df, topic, key_col).write.mode(mode).partitionBy("topic").parquet(path)


def write_messages_to_kafka(df: DataFrame, topic: str, key_col: str, servers: str) -> None:
    """The same messages to a Kafka topic (needs the Spark Kafka connector)."""
    to_messages(df, topic, key_col).drop("topic").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def with_file_name(df: DataFrame) -> DataFrame:
    """The source file of each row, for readers that need it."""
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
