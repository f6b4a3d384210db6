"""Turn raw documents into packed training sequences.

Each stage gets what the one before it kept, written as Parquet in the
cluster's shared folder, so a lost executor never costs more than one stage.

Every row counts for itself, also where ids are null or repeat; of rows that
repeat a text the second stage keeps one.  Null and empty texts have no
language and go first, unless no document at all has a known language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from driftline.llm.row_keys import on_unique_ids
from driftline.session import new_output_dir, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` from the text; documents without a recognisable language go."""
    return language_id.keep_known_languages(docs, language_id.learn(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return on_unique_ids(docs, near_duplicates.drop_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    benchmark = table(spark, data_dir, "benchmark")
    return on_unique_ids(docs, lambda own: decontamination.decontaminate(own, benchmark))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return on_unique_ids(docs, secret_scan.mask_secrets).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bytes of every document piece with its place in the training sequences."""
    return on_unique_ids(docs, packing.packed_pieces)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", identify_language),
    ("drop_copies", drop_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mask_credentials", mask_credentials),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, data_dir, "documents")
    out = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
