"""Profiles of gold text from small mergeable summaries, one per version of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.text import is_blank

# Distinct texts are kept as samples of 2 to this power hashes: a standard error of about 0.6%.
TEXT_SAMPLE_BITS = 15
# Size of the length sketches; ranks are right within about 0.3%.
LENGTH_SKETCH = 1000


def summarise(gold: DataFrame, version: str) -> DataFrame:
    """One row per value of the column ``version``: its pages, and sketches of its texts and their lengths.

    A summary takes some hundred kilobytes however large its version is, and
    summaries of any versions can be merged.
    """
    text = F.when(~is_blank("ocr_text"), F.col("ocr_text"))
    texts_of = lambda split: F.theta_sketch_agg(F.when(F.col("split") == split, text), TEXT_SAMPLE_BITS)
    return gold.groupBy(F.col(version).alias("version")).agg(
        F.count("*").alias("n_pages"), F.theta_sketch_agg(text, TEXT_SAMPLE_BITS).alias("texts"),
        texts_of("train").alias("train_texts"), texts_of("test").alias("test_texts"),
        F.count(text).alias("n_lengths"), F.kll_sketch_agg_bigint(F.length(text).cast("long"), LENGTH_SKETCH).alias("lengths"))


def profile_spans(summaries: DataFrame) -> DataFrame:
    """A profile for every span of versions, from their summaries alone.

    Result: ``first_version, last_version, n_pages``, the estimated distinct texts
    ``n_texts`` and those in both train and test ``n_shared``, and the median and
    90th percentile of text length, ``p50_length`` and ``p90_length``, NULL
    without texts.
    """
    versions = summaries.select("version")
    first, last = versions.withColumnRenamed("version", "first_version"), versions.withColumnRenamed("version", "last_version")
    spans = first.join(last, F.col("first_version") <= F.col("last_version"))  # versions are few
    covered = spans.join(summaries, F.col("version").between(F.col("first_version"), F.col("last_version")))
    merged = lambda column: F.theta_union_agg(column, TEXT_SAMPLE_BITS)
    whole = covered.groupBy("first_version", "last_version").agg(
        F.sum("n_pages").alias("n_pages"), merged("texts").alias("texts"), merged("train_texts").alias("train_texts"),
        merged("test_texts").alias("test_texts"), F.sum("n_lengths").alias("n_lengths"),
        F.kll_merge_agg_bigint("lengths", LENGTH_SKETCH).alias("lengths"))
    length = lambda share: F.when(F.col("n_lengths") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)))
    return whole.select(
        "first_version", "last_version", "n_pages", F.theta_sketch_estimate("texts").alias("n_texts"),
        F.theta_sketch_estimate(F.theta_intersection("train_texts", "test_texts")).alias("n_shared"),
        length(0.5).alias("p50_length"), length(0.9).alias("p90_length"))
