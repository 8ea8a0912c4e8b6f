"""Jobs over the labelled source scans: numbering, caps, sizes, paths and wire checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import ingest
from pagesift.sources.tables import read_table

RAW_ROOT = "/data/raw/scans"


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_scans")


def number_within_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based record id of every scan within its split, before any row is skipped."""
    return ingest.record_ids(scans(spark, tables_dir).select("split", "row_pos"))


NUMBER_WITHIN_SPLIT_SQL = """
SELECT split, row_pos, (row_number() OVER (PARTITION BY split ORDER BY row_pos) - 1)::BIGINT AS id
FROM page_scans
"""


def cap_per_split(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The first n scans of each split by record id (all rows when n is None or 0)."""
    keys = scans(spark, tables_dir).select("split", "row_pos")
    return ingest.first_ids(keys, n) if n else ingest.record_ids(keys)


def cap_per_split_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap with n = 100, the size of a trial publish."""
    return cap_per_split(spark, tables_dir, 100)


CAP_PER_SPLIT_SQL = """
SELECT split, row_pos, id FROM (
  SELECT split, row_pos, (row_number() OVER (PARTITION BY split ORDER BY row_pos) - 1)::BIGINT AS id
  FROM page_scans)
"""

CAP_PER_SPLIT_100_SQL = CAP_PER_SPLIT_SQL + "WHERE id < 100\n"


def fit_image_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each scan fitted within 1000 px on its longer side, never upscaled."""
    df = scans(spark, tables_dir).select("split", "row_pos", "width", "height")
    return ingest.fitted_sizes(df)


FIT_IMAGE_SIZES_SQL = """
SELECT split, row_pos, width, height,
  CASE WHEN greatest(width, height) <= 1000 THEN width
       ELSE greatest(floor(width * (1000.0 / greatest(width, height))), 1) END::INTEGER AS out_width,
  CASE WHEN greatest(width, height) <= 1000 THEN height
       ELSE greatest(floor(height * (1000.0 / greatest(width, height))), 1) END::INTEGER AS out_height
FROM page_scans
"""


def storage_paths(spark: SparkSession, tables_dir: str, root: str = RAW_ROOT) -> DataFrame:
    """Raw-zone path of every scan from its split, slugged class, label and record id."""
    df = scans(spark, tables_dir).select("split", "row_pos", "category", "label")
    numbered = ingest.number_within_split(df)
    return ingest.with_storage_path(numbered, root).select("split", "row_pos", "path")


STORAGE_PATHS_SQL = f"""
SELECT split, row_pos,
  '{RAW_ROOT}/' || split || '/' || lower(replace(category, ' ', '_')) || '_class_' || label
  || '/img_' || (row_number() OVER (PARTITION BY split ORDER BY row_pos) - 1) || '.jpg' AS path
FROM page_scans
"""


def wire_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every scan as an image-topic message, decode it and check nothing is lost."""
    return ingest.wire_roundtrip(ingest.number_within_split(scans(spark, tables_dir)))


def inspect_dataset_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct classes and the sorted label set of each split."""
    return ingest.split_profile(scans(spark, tables_dir).select("split", "label"))


INSPECT_DATASET_SPLITS_SQL = """
SELECT split, count(*) AS n, count(DISTINCT label) AS n_classes, list_sort(list(DISTINCT label)) AS labels
FROM page_scans GROUP BY split
"""


def payload_gate(spark: SparkSession, tables_dir: str, limit: int = ingest.MAX_PAYLOAD_BYTES) -> DataFrame:
    """Each scan's byte size and whether it is kept under the payload limit."""
    df = scans(spark, tables_dir).select("split", "row_pos", "image")
    return ingest.payload_gate(df, "image", limit).select("split", "row_pos", "n_bytes", "kept")


def payload_gate_4000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload gate with a 4,000-byte limit, low enough to skip some scans."""
    return payload_gate(spark, tables_dir, 4000)


PAYLOAD_GATE_SQL = f"""
SELECT split, row_pos, octet_length(image)::BIGINT AS n_bytes, octet_length(image) <= {ingest.MAX_PAYLOAD_BYTES} AS kept
FROM page_scans
"""

PAYLOAD_GATE_4000_SQL = """
SELECT split, row_pos, octet_length(image)::BIGINT AS n_bytes, octet_length(image) <= 4000 AS kept
FROM page_scans
"""


def class_folder_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 48 split/class folders of the raw zone, from the class dictionary."""
    return ingest.class_layout(read_table(spark, tables_dir, "class_names"))


CLASS_FOLDER_LAYOUT_SQL = """
SELECT s.split, c.label, c.category, s.split || '/' || c.category || '_class_' || c.label AS folder
FROM class_names c, (VALUES ('train'), ('test'), ('validation')) s(split)
"""

