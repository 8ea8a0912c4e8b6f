"""Term counts by signed changes and by subtraction equal counting anew."""

from pyspark.sql import functions as F

from pagesift.operators import cleaning, features, vocabulary
from pagesift.plans import classifier
from pagesift.plans.gold import gold

GOLD = "image_path string, ocr_text string, label int, split string, action string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counts_follow_changed_pages(spark, tmp_path):
    before = [("a", "red red fish", 1, "train"), ("b", "blue fish", 1, "train"), ("c", "old boat", 1, "train"), ("d", "gone", 1, "train"),
              ("e", "cold soup", 1, "test"), ("f", None, 1, "train")]
    after = [("a", "red red fish", 1, "train", "kept"), ("b", "green fish", 1, "train", "updated"), ("c", " ", 1, "train", "updated"),
             ("e", "cold soup", 1, "train", "updated"), ("f", None, 1, "train", "kept"), ("g", "green boat", 1, "train", "added"),
             ("h", "no label", None, "train", "added")]
    previous = spark.createDataFrame([(*r, "kept") for r in before], GOLD)
    refreshed = spark.createDataFrame(after, GOLD)
    counts = vocabulary.refresh_counts(vocabulary.count_terms(previous), previous, refreshed, str(tmp_path))
    assert _rows(counts) == _rows(vocabulary.count_terms(refreshed))
    kept = refreshed.withColumn("action", F.lit("kept"))
    assert _rows(vocabulary.refresh_counts(counts, refreshed, kept, str(tmp_path))) == _rows(counts)
    assert _rows(vocabulary.vocabulary(counts, 3).select("term", "index", "tf", "df")) == [
        ("fish", 0, 2, 2), ("green", 1, 2, 2), ("red", 2, 2, 1)]
    nothing = vocabulary.count_terms(previous.limit(0))
    assert vocabulary.vocabulary(nothing).collect() == []


def test_leaving_a_fold_out_equals_counting_the_others(spark, sf0001):
    settings = classifier.settings_for(spark, sf0001)
    folded = classifier.fold_terms(cleaning.usable(gold(spark, sf0001), "train"), settings)
    for fold in (0, 1, 4):
        others = features.fit_vocabulary(folded.without(fold), 50)
        assert _rows(features.top_terms(features.stats_without_fold(folded.stats, fold), 50)) == _rows(others)
