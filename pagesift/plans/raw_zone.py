"""Batch jobs over the raw zone: catalogue, text extraction and batch classification."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.paths import archive_path, file_name, is_accepted_upload
from pagesift.functions.prediction import format_result
from pagesift.functions.text import is_blank, snippet, strip_ws
from pagesift.operators import catalogue, ocr, routing
from pagesift.operators import model as clf
from pagesift.plans.sqltext import clean_line
from pagesift.plans import classifier
from pagesift.session import work_root
from pagesift.sources.tables import read_table
from pagesift.sources.versions import new_version

# Root of the raw zone that the listing was taken from.
RAW_ZONE_ROOT = "hdfs://namenode-a:9000/data/raw/scans"

TEXT_LAYER = ocr.TextLayerEngine()


def zone_dir(spark: SparkSession, tables_dir: str) -> str:
    key = hashlib.sha256(tables_dir.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/raw_zone/{key}"


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files")


def write_catalogue(spark: SparkSession, tables_dir: str, root: str = RAW_ZONE_ROOT) -> str:
    """Write a new manifest version (the previous one stays, unread) and return its folder."""
    listing = raw_files(spark, tables_dir).select("path")
    catalogue.require_rows(listing, "raw-zone listing")
    return catalogue.write_manifest(catalogue.build_manifest(listing, root), f"{zone_dir(spark, tables_dir)}/manifest")


def catalogue_raw_zone(spark: SparkSession, tables_dir: str, root: str = RAW_ZONE_ROOT) -> DataFrame:
    """List every raw-zone file and write its split, category and label as the manifest."""
    return catalogue.read_manifest(spark, write_catalogue(spark, tables_dir, root))


CATALOGUE_RAW_ZONE_SQL = f"""
WITH l AS (SELECT path, substr(path, {len(RAW_ZONE_ROOT) + 2}) AS rel,
                  regexp_extract(path, '(?:^|/)([^/]+)_class_([0-9]+)(?:/|$)', 1) AS cls,
                  regexp_extract(path, '(?:^|/)([^/]+)_class_([0-9]+)(?:/|$)', 2) AS num
           FROM raw_files)
SELECT path AS image_path,
       CASE WHEN starts_with(path, '{RAW_ZONE_ROOT}/') AND contains(rel, '/')
                 AND split_part(rel, '/', 1) IN ('train', 'test', 'validation')
            THEN split_part(rel, '/', 1) END AS split,
       lower(replace(cls, ' ', '_')) AS category,
       TRY_CAST(NULLIF(num, '') AS INTEGER) AS label
FROM l
"""


EXTRACT_TEXT_GOLD_SQL = f"""
WITH l AS (SELECT path, content, substr(path, {len(RAW_ZONE_ROOT) + 2}) AS rel,
                  regexp_extract(path, '(?:^|/)([^/]+)_class_([0-9]+)(?:/|$)', 1) AS cls,
                  regexp_extract(path, '(?:^|/)([^/]+)_class_([0-9]+)(?:/|$)', 2) AS num,
                  try(decode(content)) AS txt
           FROM raw_files)
SELECT path AS image_path,
       CASE WHEN starts_with(path, '{RAW_ZONE_ROOT}/') AND contains(rel, '/')
                 AND split_part(rel, '/', 1) IN ('train', 'test', 'validation')
            THEN split_part(rel, '/', 1) END AS split,
       lower(replace(cls, ' ', '_')) AS category,
       TRY_CAST(NULLIF(num, '') AS INTEGER) AS label,
       coalesce({clean_line('txt')}, '') AS ocr_text,
       CASE WHEN txt IS NULL THEN 'page content is not valid UTF-8' END AS error
FROM l
"""


def extract_text_gold(spark: SparkSession, tables_dir: str, engine=TEXT_LAYER,
                      root: str = RAW_ZONE_ROOT) -> DataFrame:
    """Catalogue the pages, extract their text and write the gold table.

    Text is extracted where the pages are read, and only text moves to meet the
    manifest.  Failed pages are kept with ocr_text '' and an error message;
    without an engine the job fails.
    """
    ocr.require_engine(engine)
    manifest = catalogue.read_manifest(spark, write_catalogue(spark, tables_dir, root))
    texts = ocr.extract_text(raw_files(spark, tables_dir).select("path", "content"), engine).select("path", "ocr_text", "error")
    gold = manifest.join(texts, F.col("image_path") == F.col("path")).select("image_path", "category", "label", "split", "ocr_text", "error")
    out = new_version(f"{zone_dir(spark, tables_dir)}/gold")
    gold.write.partitionBy("split").parquet(out)
    return (spark.read.schema("image_path string, category string, label int, ocr_text string, error string, split string")
            .parquet(out).select("image_path", "split", "category", "label", "ocr_text", "error"))


def extract_text_from_files(spark: SparkSession, raw_root: str, work_dir: str, engine=TEXT_LAYER,
                            root_name: str | None = None) -> DataFrame:
    """Catalogue a real raw-zone folder and build the gold table from its files.

    Paths are listed without reading contents, the manifest is written as a
    new version under ``work_dir``, then every task reads its own rows' files
    by path (no shuffle of page bytes), extracts the text and the gold table is
    written as a new version.  ``root_name`` is the raw zone's name recorded in
    the manifest (default: the listed paths as they are).
    """
    ocr.require_engine(engine)
    listing = catalogue.scan_files(spark, raw_root).select("path")
    catalogue.require_rows(listing, f"listing of {raw_root}")
    prefix = raw_root.rstrip("/") + "/"
    named = listing if root_name is None else listing.select(
        F.concat(F.lit(root_name.rstrip("/") + "/"), F.substring("path", len(prefix) + 1, 1 << 30)).alias("path"))
    root = root_name or prefix.rstrip("/")
    manifest = catalogue.read_manifest(spark, catalogue.write_manifest(catalogue.build_manifest(named, root),
                                                                      f"{work_dir}/manifest"))
    physical = (manifest if root_name is None else manifest.withColumn(
        "_file", F.concat(F.lit(prefix), F.substring("image_path", len(root_name.rstrip("/")) + 2, 1 << 30))))
    pages = catalogue.fetch_from_storage(physical, raw_root, "image_path" if root_name is None else "_file")
    pages = pages.withColumn("content", F.when(F.col("fetch_error").isNull(), F.col("content")))
    gold = ocr.extract_text(pages, engine)
    gold = gold.withColumn("error", F.coalesce(F.col("fetch_error"), F.col("error")))
    out = new_version(f"{work_dir}/gold")
    gold.select("image_path", "category", "label", "split", "ocr_text", "error").write.partitionBy("split").parquet(out)
    return (spark.read.schema("image_path string, category string, label int, ocr_text string, error string, split string")
            .parquet(out).select("image_path", "split", "category", "label", "ocr_text", "error"))


def classify_pages(pages: DataFrame, model, names: DataFrame, engine=TEXT_LAYER) -> DataFrame:
    """Extract text, classify it and build the snippet; blank pages are 'Unreadable'.

    ``pages`` has ``(image_path, content)``.  Unreadable bytes give an error and
    NULL results; text with no known term is still classified.
    """
    text = ocr.extract_text(pages, engine).withColumn("stripped", strip_ws("raw_text"))
    scored = clf.decode_labels(clf.predict(model, text), names)
    failed = F.col("error").isNotNull()
    blank = is_blank("stripped")
    return scored.select(
        "image_path",
        F.when(failed, F.lit(None)).when(blank, F.lit(clf.UNREADABLE)).otherwise(F.col("category")).alias("category"),
        F.when(failed, F.lit(None)).when(blank, F.lit(0.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(failed, F.lit(None)).otherwise(snippet("stripped")).alias("snippet"),
        "error",
    )


def classify_raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every raw-zone page with the trained model, with confidence and snippet."""
    model, _ = classifier.trained_model(spark, tables_dir)
    pages = raw_files(spark, tables_dir).select(F.col("path").alias("image_path"), "content")
    return classify_pages(pages, model, classifier.class_names(spark, tables_dir))


def analyse_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the sender of each accepted upload sees: class, confidence, excerpt and archive folder."""
    model, _ = classifier.trained_model(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "landing_files").where(is_accepted_upload(file_name("path")))
    result = classify_pages(uploads.select(F.col("path").alias("image_path"), "content"), model,
                            classifier.class_names(spark, tables_dir))
    name, percentage = format_result("category", "confidence")
    folder = routing.archive_folder("category", F.col("category") == clf.UNREADABLE)
    readable = F.col("error").isNull()
    return result.select(
        F.col("image_path").alias("path"), name.alias("category"), "confidence",
        F.when(readable, percentage).alias("confidence_text"), F.col("snippet").alias("excerpt"),
        F.when(readable, archive_path(folder, F.lit(""))).alias("archive_folder"), "error")
