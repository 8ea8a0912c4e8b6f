"""End-to-end flows that chain the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import cleaning, metrics
from pagesift.operators import model as clf
from pagesift.plans import classifier, raw_zone


def retrain_from_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue the raw zone, extract text, train on train and report held-out accuracy.

    Returns one row: files catalogued, usable training and test rows, and the
    accuracy of the freshly trained model on the test split.
    """
    gold = raw_zone.extract_text_gold(spark, tables_dir)
    train = cleaning.usable(gold, "train")
    test = cleaning.usable(gold, "test")
    model = clf.train_classifier(train, classifier.settings_for(spark, tables_dir))
    acc = metrics.accuracy(clf.predict(model, test.select("label", "ocr_text")))
    n_files, n_train = gold.count(), train.count()
    return acc.select(F.lit(n_files).cast("bigint").alias("n_files"), F.lit(n_train).cast("bigint").alias("n_train"),
                      F.col("n").alias("n_test"), "n_correct", "accuracy")
