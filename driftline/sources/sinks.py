"""Writers for job outputs.  Every writer targets a folder the job was given
(or made for itself in this run) and returns what it wrote, read back, so a
caller continues from stored data rather than recomputing the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] = (), mode: str = "overwrite") -> DataFrame:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # With the written schema, text in partition folders stays text ("007").
    data = [c for c in df.columns if c not in partition_by]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*data, *partition_by)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              partition_by: list[str] = (), mode: str = "overwrite") -> None:
    w = df.write.mode(mode).option("header", header).option("sep", sep)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; null fields are left out of each object."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)


def write_degree_text(df: DataFrame, path: str, by: list[str] = ("dataset",)) -> None:
    """``node<TAB>degree`` text part files, one folder per group of ``by``."""
    line = F.concat("node_id", F.lit("\t"), F.col("in_degree").cast("string"))
    df.select(*by, line.alias("value")).write.mode("overwrite").partitionBy(*by).option("lineSep", "\n").text(path)
