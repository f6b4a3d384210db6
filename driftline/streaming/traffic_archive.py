"""The raw traffic topic kept as an archive, with running statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions import scan
from driftline.operators import traffic as T
from driftline.sources.sinks import write_csv
from driftline.streaming.batches import BatchTables, stream_source
from driftline.streaming.traffic_stream import decoded_stream

_REPORT = "message_count long, sequence_id long, total_volume long, volume_per_message double"


def run_traffic_archive_stream(spark: SparkSession, messages_path: str, out: str, every: int = 20) -> DataFrame:
    """Append all new decodable messages to the CSV files under ``archive``
    and report the totals so far after every ``every``-th message and after
    the last one.

    The totals are carried from micro-batch to micro-batch in ``totals``.
    Messages count in ``sequence_id`` order inside a micro-batch.
    """
    tables = BatchTables(spark, out)

    def write(decoded: DataFrame, batch: int) -> None:
        held = scan.held()
        decoded = tables.write("decoded", decoded, batch)
        write_csv(T.archive_rows(decoded), f"{out}/archive/batch={batch}")
        before = tables.before("totals", _REPORT, batch).first()
        count, volume = (before["message_count"], before["total_volume"]) if before else (0, 0)
        running = T.running_totals(decoded).select(
            (F.col("message_count") + count).alias("message_count"), "sequence_id", (F.col("total_volume") + volume).alias("total_volume"))
        totals = running.withColumn("volume_per_message", F.col("total_volume") / F.col("message_count"))
        tables.write("reports", totals.where(F.col("message_count") % every == 0), batch)
        last = totals.agg(F.max(F.struct(*totals.columns)).alias("t")).where("t is not null").select("t.*")
        tables.write("totals", last if not last.isEmpty() else tables.before("totals", _REPORT, batch), batch)
        scan.release(held)

    tables.consume(decoded_stream(stream_source(spark, messages_path)), "archive", write)
    unfinished = tables.latest("totals", _REPORT).where(F.col("message_count") % every != 0)
    return tables.all("reports", _REPORT).drop("batch").union(unfinished)
