"""From labelled scans to a catalogued raw zone, and choosing the classifier's settings."""

from pyspark.sql import functions as F

from pagesift.functions.paths import storage_path
from pagesift.plans import classifier


def test_tuning_marks_and_saves_one_best_setting(spark, sf001):
    rows = classifier.tune_classifier(spark, sf001, [(300, 6), (5, 2)]).collect()
    assert [(r["n_terms"], r["n_trees"]) for r in rows] == [(5, 2), (300, 6)]
    assert [r["best"] for r in rows] == [False, True] and rows[0]["mean_accuracy"] < rows[1]["mean_accuracy"]
