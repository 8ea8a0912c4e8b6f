"""Preparing labelled scans for publishing: numbering, caps, gates and records.

A split can hold most of the rows (train is about 80%), so record ids are exact
ranks over range-partitioned slices, never a window over a whole split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.images import fit_within
from pagesift.functions.paths import SPLITS, category_slug, storage_path
from pagesift.functions.wire import encode_image_message, image_message_fields, with_parsed_json
from pagesift.operators.ranking import ranked

MAX_PAYLOAD_BYTES = 9_000_000


def record_ids(df: DataFrame, order_col: str = "row_pos", split_col: str = "split") -> DataFrame:
    """(split, order_col, id): zero-based position of each row within its split."""
    return ranked(df.select(split_col, order_col), [split_col], [order_col], "id")


def number_within_split(df: DataFrame, order_col: str = "row_pos", split_col: str = "split") -> DataFrame:
    """Add ``id`` to every row; ids are computed on the narrow keys and joined back."""
    return df.join(record_ids(df, order_col, split_col), [split_col, order_col])


def cap_per_split(numbered: DataFrame, n: int | None = None) -> DataFrame:
    """Keep rows with ``id < n``; ``None`` or 0 keeps everything."""
    if not n:
        return numbered
    return numbered.filter(F.col("id") < F.lit(n))


def first_ids(df: DataFrame, n: int, order_col: str = "row_pos", split_col: str = "split") -> DataFrame:
    """(split, order_col, id) of the first ``n`` rows of each split, without numbering the rest.

    ``row_number() <= n`` over a split lets Spark insert a per-task group
    limit before the shuffle (``WindowGroupLimit``): each task forwards at most
    n rows per split, so the window sees at most n x tasks rows of a split
    however large the split is.
    """
    rn = F.row_number().over(Window.partitionBy(split_col).orderBy(order_col))
    return (df.select(split_col, order_col).withColumn("_rn", rn).filter(F.col("_rn") <= F.lit(n))
            .select(split_col, order_col, (F.col("_rn") - 1).cast("bigint").alias("id")))


def fitted_sizes(df: DataFrame, max_side: int = 1000) -> DataFrame:
    w, h = fit_within("width", "height", max_side)
    return df.withColumn("out_width", w).withColumn("out_height", h)


def payload_gate(df: DataFrame, payload_col: str, limit: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Add n_bytes and kept (true when the payload is at most ``limit`` bytes)."""
    n_bytes = F.octet_length(F.col(payload_col)).cast("bigint")
    return df.withColumn("n_bytes", n_bytes).withColumn("kept", F.col("n_bytes") <= F.lit(limit))


def with_storage_path(df: DataFrame, root: str) -> DataFrame:
    return df.withColumn("path", storage_path("split", "category", "label", "id", root))


def wire_roundtrip(numbered: DataFrame) -> DataFrame:
    """Encode each record as a topic message, decode it back and compare every field."""
    msg = encode_image_message("id", "split", "label", "category", "width", "height", "image")
    encoded = with_parsed_json(numbered.withColumn("_msg", msg), "_msg")
    decoded = image_message_fields("_msg")
    same = (
        (decoded["id"] == F.col("id")) & (decoded["split"] == F.col("split"))
        & (decoded["label"] == F.col("label")) & (decoded["category"] == F.col("category"))
        & (decoded["width"] == F.col("width")) & (decoded["height"] == F.col("height"))
        & (decoded["content"] == F.col("image"))
    )
    return encoded.select("split", "row_pos", F.coalesce(same, F.lit(False)).alias("same"),
                          F.octet_length("_msg").cast("bigint").alias("message_bytes"))


def split_profile(df: DataFrame) -> DataFrame:
    """Per split: rows, distinct labels and the ascending label set (bounded by the class count)."""
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("label").alias("n_classes"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )


def class_layout(dictionary: DataFrame, splits=SPLITS) -> DataFrame:
    """Every split x class folder, empty ones included (a generator, not a join)."""
    split_array = F.array(*[F.lit(s) for s in splits])
    return dictionary.select(F.explode(split_array).alias("split"), "label", "category").select(
        "split", "label", "category",
        F.concat_ws("/", F.col("split"), F.concat(F.col("category"), F.lit("_class_"), F.col("label").cast("string"))).alias("folder"))


def slugged(df: DataFrame) -> DataFrame:
    return df.withColumn("category", category_slug("category"))
