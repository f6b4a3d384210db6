"""The persistence consumer: metric and alert update messages, read as a
stream, routed into four date-partitioned tables.

Each micro-batch is routed and written under ``batch=<id>`` in overwrite
mode, and the stream's progress is checkpointed, so a restart that replays
a batch replaces it rather than appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.sources.metrics import read_metric_tables, route_metrics, store_metric_tables

UPDATE_SCHEMA = "topic string, key string, value string, seq long"


def run_metrics_store_stream(spark: SparkSession, messages_path: str, out: str) -> dict[str, DataFrame]:
    """Consume the update messages under ``messages_path`` until they are
    all stored; returns every stored table."""
    updates = spark.readStream.schema(UPDATE_SCHEMA).parquet(messages_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_metric_tables(route_metrics(batch), f"{out}/tables", batch_id)

    q = (updates.writeStream.option("checkpointLocation", f"{out}/_checkpoints/store")
         .foreachBatch(store).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_metric_tables(spark, f"{out}/tables")
