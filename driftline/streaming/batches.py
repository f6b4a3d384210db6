"""What streams share: message sources, and tables with one part per micro-batch.

A micro-batch writes each of its tables to a ``batch=<id>`` folder of its own in
overwrite mode, so one that is repeated after a failure replaces its first
attempt.  What later micro-batches must know is such a table too, written whole
each time: they read only the part of the micro-batch before them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, "
                  "msg_time timestamp")


def stream_source(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Message files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def table_glob(path: str) -> str:
    """A glob that matches exactly ``path``; the file source needs a folder
    or a pattern, not a single file."""
    head, name = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


class BatchTables:
    """The tables of a stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """Store a micro-batch's part of a table and read it back."""
        part = f"{self.path}/{name}/batch={batch}"
        rows.write.mode("overwrite").parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def all(self, name: str, schema: str) -> DataFrame:
        """A whole table with the ``batch`` of each row; empty before the first."""
        path = f"{self.path}/{name}"
        try:
            return self.spark.read.schema(schema + ", batch int").option("basePath", path).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema + ", batch int")

    def before(self, name: str, schema: str, batch: int) -> DataFrame:
        """The part written by the micro-batch before; empty for the first."""
        if batch == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/batch={batch - 1}")

    def latest(self, name: str, schema: str) -> DataFrame:
        """The last part of a table that every micro-batch writes whole."""
        files = self.all(name, schema).inputFiles()
        return self.before(name, schema, max((int(re.search(r"/batch=(\d+)/", f)[1]) for f in files), default=-1) + 1)

    def consume(self, stream: DataFrame, name: str, write: Callable[[DataFrame, int], None]) -> None:
        """Hand all input that is there to ``write``; a restart goes on after it."""
        query = (stream.writeStream.option("checkpointLocation", f"{self.path}/_checkpoints/{name}")
                 .foreachBatch(write).trigger(availableNow=True).start())
        query.awaitTermination()


def deliver(messages: DataFrame, part: Column, folder: str, consume: Callable[[], None]) -> None:
    """Replay a stored topic: put the messages of each part, in ascending
    order, into ``folder`` and let a stream consume them before the next.

    The stream stops after every part and starts again from its checkpoint.
    ``part`` is a whole number of few values; messages without one come first.
    """
    parted = messages.withColumn("_part", part)
    first = parted.agg(F.coalesce(F.min("_part").cast("string"), F.lit("0"))).first()[0]
    parted = parted.withColumn("_part", F.coalesce(F.col("_part").cast("string"), F.lit(first)))
    parts = sorted((r[0] for r in parted.select("_part").distinct().collect()), key=lambda v: (len(v), v))
    for number, value in enumerate(parts):
        parted.where(F.col("_part") == value).drop("_part").write.parquet(f"{folder}/part-{number:05d}")
        consume()
