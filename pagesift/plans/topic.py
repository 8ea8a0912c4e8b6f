"""Batch jobs over the image topic: decoding, rejects, landed layout and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import ingest, topic
from pagesift.plans.sqltext import image_decoded
from pagesift.sources.tables import read_table


def image_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_topic")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.valid_records(topic.decode_image_messages(image_topic(spark, tables_dir)))


def decode_image_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image-topic record parsed into typed fields with byte count and validity."""
    return topic.decode_image_messages(image_topic(spark, tables_dir)).select(*topic.DECODED_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image-topic records that cannot be landed, with the raw value and a reason."""
    decoded = topic.decode_image_messages(image_topic(spark, tables_dir), keep=("value",))
    return topic.rejected_records(decoded)


def landed_folder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed files in each of the 48 class folders, empty ones included."""
    layout = ingest.class_layout(read_table(spark, tables_dir, "class_names"))
    return topic.landed_folder_counts(_valid(spark, tables_dir), layout)


def approx_distinct_landed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct files per split after landing (HyperLogLog, about 1% error)."""
    return topic.approx_distinct_paths(_valid(spark, tables_dir))


def topic_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of image payload bytes per split."""
    return topic.payload_size_quantiles(_valid(spark, tables_dir))


def topic_resend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often image records were re-sent per split, and whether the resends changed the bytes."""
    return topic.resend_audit(_valid(spark, tables_dir))


def image_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image-topic records that cannot be landed, counted by reason (first failing rule)."""
    decoded = topic.decode_image_messages(image_topic(spark, tables_dir), keep=("value",))
    return (topic.rejected_records(decoded).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n"), F.min("topic_offset").alias("first_offset")))


DECODE_IMAGE_MESSAGES_SQL = f"""
WITH {image_decoded()}
SELECT topic_offset, id, split, label, category, width, height, n_bytes, error IS NULL AS valid, error FROM x
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {image_decoded()}
SELECT topic_offset, value, error AS reason FROM x WHERE error IS NOT NULL
"""

IMAGE_REJECT_REASONS_SQL = f"""
WITH {image_decoded()}
SELECT error AS reason, count(*) AS n, min(topic_offset) AS first_offset FROM x WHERE error IS NOT NULL GROUP BY error
"""

LANDED_FOLDER_COUNTS_SQL = f"""
WITH {image_decoded()},
p AS (SELECT split, slug, label, count(DISTINCT id) AS n FROM ok GROUP BY split, slug, label)
SELECT splits.split, c.label, c.category, coalesce(p.n, 0)::BIGINT AS n_files
FROM class_names c CROSS JOIN splits
LEFT JOIN p ON p.split = splits.split AND p.slug = c.category AND p.label = c.label
"""

TOPIC_RESEND_AUDIT_SQL = f"""
WITH {image_decoded()},
pp AS (SELECT split, split || '/' || slug || '_class_' || label || '/img_' || id || '.jpg' AS path,
              count(*) AS k, count(DISTINCT img) AS d FROM ok GROUP BY ALL),
ps AS (SELECT split, sum(k) AS n_records, count(*) AS n_paths, sum(k - d) AS identical_resends,
              sum(d - 1) AS changed_resends FROM pp GROUP BY split)
SELECT splits.split, coalesce(n_records, 0)::BIGINT AS n_records, coalesce(n_paths, 0)::BIGINT AS n_paths,
       coalesce(identical_resends, 0)::BIGINT AS identical_resends, coalesce(changed_resends, 0)::BIGINT AS changed_resends
FROM splits LEFT JOIN ps USING (split)
"""
