"""The operators as jobs ``(spark, tables_dir) -> DataFrame`` over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm import (
    chat_format,
    exact_dedup,
    filter_audit,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, quality score and verdict of every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and the target of its source."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in Hilbert order of language, source and size; shards hold equal row counts."""
    return sharding.hilbert_shards(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one of its equals that stays: the largest ``doc_id``."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's side, with the spans to learn from."""
    return chat_format.perspectives(_table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on its four leading components, one row each.

    ``deviation`` is NULL where it exceeds 64 bits.
    """
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return (white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                    F.col("on.whitened").alias("whitened"), F.col("on.explained").alias("explained"), "identity_error"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five corpus filters remove in each language, for every order of applying them."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of what fixed patterns find."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [personal_data.span_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS]
    base = personal_data.span_list(F.col("spans"), personal_data.PATTERN_KINDS)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))
