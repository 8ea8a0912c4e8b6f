"""Declared schemas and readers for the system's tables.

Every table is read with a declared schema (no inference pass over the files)
so Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLASS_NAMES = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("ocr_text", T.StringType()),
])

PAGE_SCANS = T.StructType([
    T.StructField("row_pos", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("image", T.BinaryType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])

TOPIC = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

FILE_LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MANIFEST = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "class_names": CLASS_NAMES,
    "gold_pages": GOLD,
    "page_scans": PAGE_SCANS,
    "image_topic": TOPIC,
    "inbound_events": TOPIC,
    "raw_files": FILE_LISTING,
    "landing_files": FILE_LISTING,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of new files.

    A table may be a folder of Parquet files (new files arrive over time) or a
    single file; the file source only watches folders, so a single file is
    watched through a glob that matches exactly that file.
    """
    import os

    path = table_path(tables_dir, name)
    if os.path.isfile(path.removeprefix("file:")):
        folder, base = path.rsplit("/", 1)
        stem, _, ext = base.rpartition(".")
        path = f"{folder}/{stem}[.]{ext}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def union_fragments(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay and missing columns become NULL."""
    if not frames:
        raise ValueError("no fragments to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_labelled_splits(spark: SparkSession, paths_by_split: dict[str, str]) -> DataFrame:
    """Read one labelled image set per split and tag each row with its split name."""
    from pyspark.sql import functions as F

    return union_fragments([spark.read.parquet(path).withColumn("split", F.lit(split))
                            for split, path in paths_by_split.items()])
