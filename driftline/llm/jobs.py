"""Jobs over the tables ``documents``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import (decontamination, embedding_links, importance_resampling, language_id, language_model, near_duplicates,
                           packing, quality_rules, repeated_bytes, secret_scan, sharding)
from driftline.llm.hard_negatives import mine_hard_negatives
from driftline.session import table


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share it covers."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of a document goes in the training sequences."""
    return packing.pack(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.predict_language(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes that keep equal texts together."""
    return sharding.shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a trigram model of all other documents predicts each one."""
    return language_model.score_documents(table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-identical embeddings of a label."""
    return embedding_links.link_embeddings(table(spark, data_dir, "embeddings"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere."""
    return repeated_bytes.remove_repeated(table(spark, data_dir, "documents"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For each hundredth vector its positives and the other labels' vectors that come closest to them."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark items."""
    drawn = importance_resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
