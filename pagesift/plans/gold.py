"""Reports over the gold table: cleaning, class balance, samples and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import cleaning, settling
from pagesift.plans.sqltext import blank, usable_where
from pagesift.session import new_run_dir
from pagesift.sources.tables import read_table
from pagesift.sources.versions import new_version


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_pages")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, kept and removed because the extracted text is missing or blank."""
    return cleaning.cleaning_audit(gold(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS loaded,
       count(*) FILTER (WHERE NOT {blank()}) AS kept,
       count(*) FILTER (WHERE {blank()}) AS removed
FROM gold_pages
"""


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label -> category pairs of the cleaned data, for decoding predictions."""
    return cleaning.label_dictionary(gold(spark, tables_dir))


LABEL_DICTIONARY_SQL = f"""
SELECT DISTINCT label, category FROM gold_pages WHERE {usable_where()} ORDER BY label, category
"""


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class in each split of the usable data, with the class's share."""
    return cleaning.class_balance_by_split(gold(spark, tables_dir))


CLASS_BALANCE_BY_SPLIT_SQL = f"""
WITH c AS (
  SELECT split, label, count(*) AS n FROM gold_pages
  WHERE {usable_where()} AND split IS NOT NULL GROUP BY split, label)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""


def extraction_failure_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pages per class whose text extraction failed or gave only white space."""
    return cleaning.extraction_failure_rate_by_class(gold(spark, tables_dir))


EXTRACTION_FAILURE_RATE_BY_CLASS_SQL = f"""
SELECT label, count(*) AS n_rows, count(*) FILTER (WHERE {blank()}) AS n_blank,
       (count(*) FILTER (WHERE {blank()})) / count(*) AS blank_share
FROM gold_pages WHERE label IS NOT NULL GROUP BY label
"""


def preview_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five cleaned rows in (image_path, text) order."""
    return cleaning.preview(gold(spark, tables_dir), 5)


PREVIEW_GOLD_SQL = f"""
SELECT image_path, category, ocr_text FROM gold_pages WHERE NOT {blank()}
ORDER BY image_path, ocr_text LIMIT 5
"""


def sample_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reproducible random usable test documents (seed 42)."""
    return cleaning.sample_documents(gold(spark, tables_dir), n=5, seed=42, split="test")


SAMPLE_GOLD_SQL = f"""
SELECT image_path, label, category FROM (
  SELECT DISTINCT image_path, label, category, ocr_text FROM gold_pages WHERE {usable_where('test')})
ORDER BY md5('42:' || image_path), ocr_text LIMIT 5
"""


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reproducible, disjoint cross-validation folds over usable training rows."""
    train = cleaning.usable(gold(spark, tables_dir), "train")
    return cleaning.assign_folds(train, k=5, seed=42).select("image_path", "fold")


ASSIGN_FOLDS_SQL = f"""
SELECT image_path, (1 + ('0x' || substr(md5('42:' || image_path), 1, 8))::BIGINT % 5)::INTEGER AS fold
FROM gold_pages WHERE {usable_where('train')}
"""


def text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cleaned text length per class."""
    return cleaning.text_length_quantiles(gold(spark, tables_dir))


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of always predicting the most frequent training class."""
    return cleaning.majority_class_baseline(gold(spark, tables_dir))


MAJORITY_CLASS_BASELINE_SQL = f"""
WITH u AS (SELECT split, label FROM gold_pages WHERE {usable_where()}),
m AS (SELECT label AS majority_label FROM u WHERE split = 'train'
      GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT m.majority_label,
       (SELECT count(*) FROM u WHERE split = 'test') AS test_n,
       coalesce((SELECT count(*) FROM u WHERE split = 'test' AND label = m.majority_label)
                / nullif((SELECT count(*) FROM u WHERE split = 'test'), 0), 0.0) AS accuracy
FROM m
"""



def gold_path_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold paths extracted more than once with different texts (re-extraction conflicts)."""
    return cleaning.path_text_conflicts(gold(spark, tables_dir))


GOLD_PATH_CONFLICTS_SQL = """
SELECT image_path, count(*) AS n_rows, count(DISTINCT ocr_text) AS n_texts
FROM gold_pages GROUP BY image_path HAVING count(DISTINCT ocr_text) > 1
"""


def split_leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out gold texts that also appear verbatim in the training split (evaluation leakage)."""
    return cleaning.split_leakage(gold(spark, tables_dir))


SPLIT_LEAKAGE_AUDIT_SQL = f"""
SELECT sha256(ocr_text) AS text_sha256,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'validation') AS n_validation
FROM gold_pages WHERE {usable_where()} AND split IS NOT NULL
GROUP BY sha256(ocr_text)
HAVING count(*) FILTER (WHERE split = 'train') > 0
   AND (count(*) FILTER (WHERE split = 'test') > 0 OR count(*) FILTER (WHERE split = 'validation') > 0)
"""


def settle_repeated_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give pages with several extracted texts one agreed text, and write the settled gold table."""
    out = new_version(f"{new_run_dir(spark, 'settle_repeated_extractions')}/gold")
    settling.settle_texts(gold(spark, tables_dir)).write.partitionBy("split").parquet(out)
    return (spark.read.schema("image_path string, ocr_text string, n_texts long, disagreement double").parquet(out)
            .select("image_path", "ocr_text", "n_texts", "disagreement"))
