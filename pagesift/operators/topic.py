"""Decoding, validating and reducing the image topic.

These functions take the topic as a DataFrame ``(topic_offset, value, ...)``
and work the same whether it is a batch read or a stream, except for the final
per-path reduction, which is a batch or ``foreachBatch`` step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.paths import SPLITS, category_slug, storage_path
from pagesift.functions.wire import image_message_fields, with_parsed_json

DECODED_COLUMNS = ["topic_offset", "id", "split", "label", "category", "width", "height", "n_bytes", "valid", "error"]


def decode_image_messages(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields, byte count, decoded bytes, validity and error of every record."""
    fields = image_message_fields("value")
    return with_parsed_json(topic).select("topic_offset", *keep, *[c.alias(name) for name, c in fields.items()])


def valid_records(decoded: DataFrame) -> DataFrame:
    """Valid records with their raw-zone relative path and slugged category."""
    return (decoded.filter(F.col("valid"))
            .withColumn("slug", category_slug("category"))
            .withColumn("path", storage_path("split", "category", "label", "id")))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that cannot be landed, with the raw value and a reason."""
    return decoded.filter(~F.col("valid")).select("topic_offset", "value", F.col("error").alias("reason"))


def landed_files(valid: DataFrame) -> DataFrame:
    """One row per path: the bytes of the latest record (largest offset) and the write count.

    A replayed path is reduced map-side first (``max_by`` keeps one payload per
    path per task), so repeated resends do not multiply the shuffled bytes.
    """
    return valid.groupBy("path").agg(
        F.first("split").alias("split"),
        F.first("slug").alias("category"),
        F.first("label").alias("label"),
        F.first("id").alias("id"),
        F.max_by("content", "topic_offset").alias("content"),
        F.count(F.lit(1)).alias("n_writes"),
    )


def landed_folder_counts(valid: DataFrame, layout: DataFrame) -> DataFrame:
    """Distinct landed files per dictionary folder, empty folders included.

    ``layout`` is the split x class grid (48 rows); the landed side is first
    reduced to one row per (split, class, label) folder, so the join is between
    two folder-sized tables.
    """
    per_folder = (valid.groupBy("split", F.col("slug").alias("category"), "label")
                  .agg(F.count_distinct("id").alias("n_files")))
    return (layout.join(per_folder, ["split", "category", "label"], "left")
            .select("split", "label", "category", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files")))


def _all_splits(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def approx_distinct_paths(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct landed paths per split (every split reported)."""
    est = valid.groupBy("split").agg(F.approx_count_distinct("path", rsd).alias("n_paths"))
    return (_all_splits(valid).join(est, "split", "left")
            .select("split", F.coalesce("n_paths", F.lit(0)).cast("bigint").alias("n_paths")))


def payload_size_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of payload bytes per split (bounded sketch per split)."""
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("split").agg(q.alias("q"))
            .select("split", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def split_counts(valid: DataFrame) -> DataFrame:
    """Valid records per split (resends counted each time)."""
    return valid.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Every split (0 when absent) plus a 'total' row holding their sum."""
    full = (_all_splits(counts).join(counts, "split", "left")
            .select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    total = full.agg(F.lit("total").alias("split"), F.sum("n").cast("bigint").alias("n"))
    return full.unionByName(total)


def resend_audit(valid: DataFrame) -> DataFrame:
    """Per split: valid records, distinct paths, byte-identical and changed resends.

    For a path with k records and d distinct payloads, k - 1 records are
    resends, d - 1 of them changed the bytes and k - d repeated bytes already
    sent.  Payloads are compared by SHA-256 digest; every split is reported.
    """
    per_path = valid.groupBy("split", "path").agg(
        F.count(F.lit(1)).alias("k"), F.count_distinct(F.sha2("content", 256)).alias("d"))
    per_split = per_path.groupBy("split").agg(
        F.sum("k").alias("n_records"), F.count(F.lit(1)).alias("n_paths"),
        F.sum(F.col("k") - F.col("d")).alias("identical_resends"),
        F.sum(F.col("d") - F.lit(1)).alias("changed_resends"))
    return (_all_splits(valid).join(per_split, "split", "left")
            .select("split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("n_records", "n_paths", "identical_resends", "changed_resends")]))
