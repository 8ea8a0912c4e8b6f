"""Cleaning and profiling of the gold table (catalogued pages with their text).

A gold row is *usable* when its text is neither NULL nor white space only.
Repeated rows are kept and counted each time, as the training job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.hashing import seeded_bucket, seeded_md5
from pagesift.functions.text import is_blank

TEXT = "ocr_text"


def drop_blank_text(df: DataFrame, col: str = TEXT) -> DataFrame:
    """Remove NULL, empty and white-space-only text; kept text is unchanged."""
    return df.filter(~is_blank(col))


def select_split(df: DataFrame, name: str) -> DataFrame:
    """Rows of one split (train, test); pushed into the scan as a filter."""
    return df.filter(F.col("split") == name)


def usable(df: DataFrame, split: str | None = None) -> DataFrame:
    """Rows with usable text and a known label, optionally of one split."""
    out = drop_blank_text(df).filter(F.col("label").isNotNull())
    return select_split(out, split) if split else out


def cleaning_audit(gold: DataFrame) -> DataFrame:
    """One row: rows loaded, kept and removed for missing or blank text."""
    blank = is_blank(TEXT)
    return gold.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~blank).alias("kept"),
        F.count_if(blank).alias("removed"),
    )


def label_dictionary(gold: DataFrame) -> DataFrame:
    """Distinct (label, category) pairs of the cleaned data, ordered by label."""
    return (usable(gold).select("label", "category").distinct()
            .orderBy("label", "category"))


def class_balance_by_split(gold: DataFrame) -> DataFrame:
    """Rows per class within each split and the class's share of its split."""
    counts = (usable(gold).filter(F.col("split").isNotNull())
              .groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")))
    # The per-split total is a window over the (split, label) aggregate: at most
    # splits x classes rows, so it adds no shuffle of the page data.
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n", (F.col("n") / total).alias("share"))


def extraction_failure_rate_by_class(gold: DataFrame) -> DataFrame:
    """Per label: rows, rows whose extracted text is missing or blank, and their share."""
    blank = is_blank(TEXT)
    return (gold.filter(F.col("label").isNotNull())
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(blank).alias("n_blank"))
            .withColumn("blank_share", F.col("n_blank") / F.col("n_rows")))


def preview(gold: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` cleaned rows by (image_path, ocr_text); a top-k, not a sort."""
    return (drop_blank_text(gold)
            .orderBy(F.col("image_path").asc(), F.col(TEXT).asc())
            .limit(n)
            .select("image_path", "category", TEXT))


def sample_documents(gold: DataFrame, n: int = 5, seed: int = 42, split: str = "test",
                     keep_text: bool = False) -> DataFrame:
    """Exactly ``n`` reproducible random usable documents of ``split``.

    Candidates are distinct rows ranked by the seeded MD5 of the path (then by
    text), so the sample does not depend on partitioning or file order.  The
    n-th smallest distinct path hash is found first, on 32-byte hashes only;
    just the rows at or below it (at most n paths and their copies) are then
    de-duplicated and ordered, so full texts are never shuffled for the sample.
    """
    rows = usable(gold, split).withColumn("_h", seeded_md5("image_path", seed))
    cutoff = rows.select("_h").distinct().orderBy("_h").limit(n).agg(F.max("_h")).first()[0]
    if cutoff is None:
        return rows.select("image_path", "label", "category", *([TEXT] if keep_text else [])).limit(0)
    candidates = (rows.filter(F.col("_h") <= F.lit(cutoff))
                  .select("_h", "image_path", "label", "category", TEXT).distinct())
    return (candidates.orderBy(F.col("_h").asc(), F.col(TEXT).asc())
            .limit(n)
            .select("image_path", "label", "category", *([TEXT] if keep_text else [])))


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "image_path") -> DataFrame:
    """Add ``fold`` in 1..k from the seeded MD5 of ``key``; copies share a fold."""
    return df.withColumn("fold", seeded_bucket(key, seed, k) + F.lit(1))


def text_length_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cleaned text length per label.

    ``percentile_approx`` keeps a bounded quantile sketch per label and merges
    sketches map-side, so a hot label never collects its rows in one task.
    """
    lengths = drop_blank_text(gold).filter(F.col("label").isNotNull()).select(
        "label", F.length(TEXT).alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (lengths.groupBy("label").agg(q.alias("q"))
            .select("label", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")))


def majority_class_baseline(gold: DataFrame) -> DataFrame:
    """Accuracy on test of always predicting the most frequent training label.

    The page rows are reduced to one count per (split, label) first; the rest
    runs on that tiny table in one aggregation, without a join.
    """
    rows = usable(gold).filter(F.col("split").isin("train", "test")).select("split", "label")
    per_class = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    summary = per_class.agg(
        # Most training rows wins; ties go to the smaller label.
        F.max_by(F.when(is_train, F.col("label")),
                 F.when(is_train, F.struct(F.col("n"), -F.col("label")))).alias("majority_label"),
        F.coalesce(F.sum(F.when(is_test, F.col("n"))), F.lit(0)).cast("bigint").alias("test_n"),
        F.map_from_entries(F.collect_list(F.when(is_test, F.struct("label", "n")))).alias("test_counts"),
    )
    hits = F.coalesce(F.try_element_at("test_counts", F.col("majority_label")), F.lit(0))
    return summary.select(
        "majority_label", "test_n",
        F.when(F.col("test_n") > 0, hits / F.col("test_n")).otherwise(F.lit(0.0)).alias("accuracy"),
    )


def path_text_conflicts(gold: DataFrame) -> DataFrame:
    """Paths carrying more than one distinct non-NULL text, with row and text counts.

    Texts are compared by their SHA-256, so the shuffle carries 64-character
    digests instead of page texts; a path repeated many times is pre-reduced
    per task by the two-phase distinct aggregation.
    """
    return (gold.groupBy("image_path")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.sha2(TEXT, 256)).alias("n_texts"))
            .filter(F.col("n_texts") > 1))


def split_leakage(gold: DataFrame) -> DataFrame:
    """Texts used for training that also occur in the test or validation split.

    Usable rows are grouped by the SHA-256 of their text (a 64-character key
    instead of the text); counts per split come from one partial aggregation.
    """
    rows = usable(gold).filter(F.col("split").isNotNull())
    per_text = rows.groupBy(F.sha2(TEXT, 256).alias("text_sha256")).agg(
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "test", "validation")])
    return per_text.filter((F.col("n_train") > 0) & ((F.col("n_test") > 0) | (F.col("n_validation") > 0)))
