"""Putting a retrained classifier into use only if it beats the one in use."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import metrics
from pagesift.operators import model as clf
from pagesift.sources.versions import is_committed, new_version, subdirs

REPORT = ("model string, n_train long, n_test long, n_correct long, accuracy double, low double, high double, in_use boolean")


def put_into_use(model: PipelineModel, dictionary: DataFrame, n_train: int, store: str) -> None:
    """Save a model with its label dictionary as the newest version in ``store``.

    The version counts once its last part is written, so a run that fails leaves
    the model in use as it was.
    """
    path = new_version(store)
    clf.save_model(model, dictionary, path)
    dictionary.sparkSession.createDataFrame([(n_train,)], "n_train long").coalesce(1).write.parquet(f"{path}/complete")


def model_in_use(spark: SparkSession, store: str) -> tuple[PipelineModel, DataFrame, int] | None:
    """The newest complete model in ``store``, its dictionary and its number of training pages."""
    for name in reversed(subdirs(store, "version=")):
        path = f"{store}/{name}"
        if is_committed(f"{path}/complete"):
            return *clf.load_model(spark, path), spark.read.schema("n_train long").parquet(f"{path}/complete").first()["n_train"]
    return None


def promote_if_better(train: DataFrame, test: DataFrame, dictionary: DataFrame, store: str,
                      settings: clf.ClassifierSettings) -> DataFrame:
    """Fit a candidate on ``train`` and put it into use if it gets more of ``test`` right than the model in use.

    A tie keeps the model in use; without one the candidate is taken.  Result, one
    row per model: ``model`` ('current' or 'candidate'), ``n_train, n_test,
    n_correct, accuracy``, the bounds ``low`` and ``high`` of 95% of the accuracies
    on redrawn test pages, and ``in_use``.
    """
    spark = train.sparkSession
    current, n_train = model_in_use(spark, store), train.count()
    candidate = clf.train_classifier(train, settings)
    models = {"current": (current[0], current[2])} if current else {}
    rows = {}
    for name, (model, pages) in (models | {"candidate": (candidate, n_train)}).items():
        score = metrics.accuracy(clf.predict(model, test.select("label", "ocr_text"))).first()
        n, right = score["n"] or 0, score["n_correct"] or 0
        rows[name] = name, pages, n, right, float(score["accuracy"] or 0), *metrics.accuracy_interval(n, right)
    best = max(rows, key=lambda name: rows[name][3])  # the first of equal ones
    if best == "candidate":
        put_into_use(candidate, dictionary, n_train, store)
    return spark.createDataFrame([(*row, name == best) for name, row in rows.items()], REPORT)
