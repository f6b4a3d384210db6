"""Text files as ordered lines.

Spark reads a large file in splits, several tasks at a time, and has no line
numbers.  :func:`read_text_lines` numbers the lines of each split and adds how
many lines the splits before it hold.  Callers that already hold a
``(file_name, line_no, line)`` table pass it straight to the parsers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` with 1-based line numbers per file.
    ``.gz`` files are decompressed by Spark, each in one task.  Only a line feed
    ends a line, and a final one does not make an extra empty line."""
    # Ids grow with the lines of a split, and are the same each time it is read.
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = lines.groupBy("path", "split").agg(F.count("*").alias("lines"), F.min("id").alias("first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["path", "split"]).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_log_lines(spark: SparkSession, paths: str | list[str], tool: str) -> DataFrame:
    """Monitor log files as ``(run, tool, line_no, line)``: one run per file,
    named by the file name without its extension."""
    lines = read_text_lines(spark, paths)
    return lines.select(F.regexp_replace("file_name", r"\.[^.]*$", "").alias("run"), F.lit(tool).alias("tool"),
                        "line_no", "line")
