"""From raw documents to packed training sequences.

Five stages run in order.  Each takes the documents that the one before it
kept, and its result is written as Parquet and read again for the next, so a
restart or a lost executor never goes back beyond one stage.  What a stage
stores on the way is removed once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.llm import line_dedup, mixing, near_dedup, packing, quality
from pagesift.operators.ranking import stored, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the ``labels`` table."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that occur earlier."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents left out, taken once or repeated, so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"), keep=True)
    return docs
