"""Training, scoring and evaluating the document classifier.

The fitted model is kept in a model store under the shared work folder, keyed
by a fingerprint of the gold table's files (path, size, modification time) and
the training settings; each save is a new version folder marked complete at
the end, and loading takes the newest complete one.  Jobs that need the model load it from the store, so the
forest is trained once per gold snapshot rather than once per report; a new
snapshot gets a new key and is trained afresh.  Within one process a loaded
model is reused ("load once per process").
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import calibration, cleaning, features, metrics
from pagesift.operators import model as clf
from pagesift.operators.ranking import stored
from pagesift.plans.gold import gold
from pagesift.plans.sqltext import usable_where
from pagesift.session import new_run_dir, work_root
from pagesift.sources.tables import read_table, table_path
from pagesift.sources.versions import new_version

_LOADED: dict[str, tuple[PipelineModel, DataFrame]] = {}

# Part of the model-store key: bump when the saved pipeline's stages change.
MODEL_FORMAT = 2

# Vocabulary sizes and numbers of trees to compare.
TUNING_GRID = ((1000, 20), (1000, 100), (5000, 20), (5000, 100))


def _fingerprint(spark: SparkSession, path: str, settings: clf.ClassifierSettings) -> str:
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select("path", "length", "modificationTime").orderBy("path").collect())
    text = "|".join(f"{r.path}:{r.length}:{r.modificationTime}" for r in listing) + repr(settings) + f"|v{MODEL_FORMAT}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:24]


def class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_names")


def settings_for(spark: SparkSession, tables_dir: str) -> clf.ClassifierSettings:
    """Default settings with the class count taken from the class dictionary."""
    n = class_names(spark, tables_dir).agg(F.max("label")).first()[0]
    return clf.ClassifierSettings(num_classes=int(n) + 1)


def fit_and_save(spark: SparkSession, tables_dir: str, path: str,
                 settings: clf.ClassifierSettings | None = None) -> tuple[PipelineModel, DataFrame]:
    """Train on usable training rows only and save model + dictionary together."""
    settings = settings or settings_for(spark, tables_dir)
    g = gold(spark, tables_dir)
    train = cleaning.usable(g, "train")
    model = clf.train_classifier(train, settings)
    dictionary = cleaning.label_dictionary(g)
    clf.save_model(model, dictionary, path)
    cleaning.cleaning_audit(g).coalesce(1).write.parquet(f"{path}/cleaning_audit")
    spark.createDataFrame([(MODEL_FORMAT,)], "format int").coalesce(1).write.parquet(f"{path}/complete")
    return model, dictionary


def model_store(spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings) -> str:
    """The folder for models of this gold snapshot and these settings."""
    return f"{work_root(spark)}/models/{_fingerprint(spark, table_path(tables_dir, 'gold_pages'), settings)}"


def trained_model(spark: SparkSession, tables_dir: str,
                  settings: clf.ClassifierSettings | None = None) -> tuple[PipelineModel, DataFrame]:
    """The classifier for this gold snapshot: from memory, the store, or trained now."""
    settings = settings or settings_for(spark, tables_dir)
    store = model_store(spark, tables_dir, settings)
    cache_key = f"{spark.sparkContext.applicationId}|{store}"  # loaded frames belong to one session
    if cache_key in _LOADED:
        return _LOADED[cache_key]
    loaded = None
    for version in reversed(_complete_versions(store)):
        try:
            loaded = clf.load_model(spark, version)
            break
        except (AnalysisException, Py4JJavaError) as error:
            if not any(sign in str(error) for sign in ("PATH_NOT_FOUND", "does not exist")):
                raise  # only a version with missing files is passed over
    if loaded is None:
        loaded = fit_and_save(spark, tables_dir, new_version(store), settings)
    _LOADED[cache_key] = loaded
    return loaded


def _complete_versions(store: str) -> list[str]:
    """Saved model versions whose save finished (their 'complete' marker table committed)."""
    from pagesift.sources.versions import subdirs, is_committed

    names = subdirs(store, "version=")
    return [f"{store}/{n}" for n in names if is_committed(f"{store}/{n}/complete")]


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable test rows scored by the trained model (prediction, confidence, probability)."""
    model, _ = trained_model(spark, tables_dir)
    test = cleaning.usable(gold(spark, tables_dir), "test").select("image_path", "label", "ocr_text")
    return clf.predict(model, test)


def train_document_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse) the classifier; one row per training label with its name and row count."""
    _, dictionary = trained_model(spark, tables_dir)
    counts = (cleaning.usable(gold(spark, tables_dir), "train")
              .groupBy("label").agg(F.count(F.lit(1)).alias("n_train")))
    return (counts.join(dictionary, "label", "left")
            .select("label", "category", F.col("n_train").cast("bigint").alias("n_train")))


TRAIN_DOCUMENT_CLASSIFIER_SQL = f"""
SELECT t.label, d.category, t.n_train
FROM (SELECT label, count(*) AS n_train FROM gold_pages WHERE {usable_where('train')} GROUP BY label) t
LEFT JOIN (SELECT DISTINCT label, category FROM gold_pages WHERE {usable_where()}) d USING (label)
"""


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the model on the test split."""
    return metrics.classification_report(predictions(spark, tables_dir))


def predict_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents with predicted label, class probabilities, confidence and class name."""
    scored = clf.decode_labels(predictions(spark, tables_dir), class_names(spark, tables_dir))
    return scored.select("image_path", "label", "prediction", "confidence", "category", "probability")


def misclassified_test_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents whose predicted class differs from the true one, for error review."""
    return (predictions(spark, tables_dir).filter(F.col("prediction") != F.col("label"))
            .select("image_path", "label", "prediction", "confidence"))


def confidence_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicted class: rows, mean confidence and precision on the test split."""
    return (predictions(spark, tables_dir).groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("precision")))


def spot_check_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five sampled test documents with actual and predicted names and MATCH / MISMATCH."""
    model, _ = trained_model(spark, tables_dir)
    g = gold(spark, tables_dir)
    rows = cleaning.sample_documents(g, n=5, seed=42, split="test", keep_text=True)
    names = class_names(spark, tables_dir)
    scored = clf.predict(model, rows.select("image_path", F.col("category").alias("actual_name"), "ocr_text"))
    scored = clf.decode_labels(scored, names, "prediction", "predicted_name")
    actual, predicted = F.upper("actual_name"), F.upper("predicted_name")
    return scored.select(
        F.substring_index("image_path", "/", -1).alias("file"),
        actual.alias("actual"), predicted.alias("predicted"),
        F.when(actual == predicted, F.lit("MATCH")).otherwise(F.lit("MISMATCH")).alias("status"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model, save it again over itself, load it back and compare predictions."""
    path = new_run_dir(spark, "model_roundtrip")
    model, dictionary = fit_and_save(spark, tables_dir, path)
    clf.save_model(model, dictionary, path, overwrite=True)  # replaces the save made just above
    loaded, _ = clf.load_model(spark, path)
    test = cleaning.usable(gold(spark, tables_dir), "test").select("image_path", "ocr_text")
    before = clf.predict(model, test).select(
        "image_path", "ocr_text", F.col("prediction").alias("p0"), F.col("probability").alias("prob0"))
    after = clf.predict(loaded, before)
    same = (F.col("prediction") == F.col("p0")) & (F.col("probability") == F.col("prob0"))
    return after.select("image_path", F.coalesce(same, F.lit(False)).alias("same"))


MODEL_ROUNDTRIP_SQL = f"""
SELECT image_path, true AS same FROM gold_pages WHERE {usable_where('test')}
"""


@dataclass(frozen=True)
class FoldedTerms:
    """Tokenised training rows in folds, and their term counts by fold, for any number of fits."""

    rows: DataFrame
    stats: DataFrame
    sizes: dict[int, int]

    def without(self, fold: int) -> DataFrame:
        return self.rows.where(F.col("fold") != fold)

    def stages_without(self, fold: int, settings: clf.ClassifierSettings) -> list:
        """Feature stages fitted on all folds but one, by subtracting that fold's counts."""
        vocab = features.top_terms(features.stats_without_fold(self.stats, fold), settings.vocab_size)
        return clf.feature_stages(vocab, sum(self.sizes.values()) - self.sizes.get(fold, 0), settings)


def fold_terms(train: DataFrame, settings: clf.ClassifierSettings, k: int = 5) -> FoldedTerms:
    """Split the rows into folds, tokenise them and count their terms, each once."""
    folded = cleaning.assign_folds(train.select("image_path", "label", "ocr_text"), k=k, seed=42)
    rows = stored(clf.tokenized(folded, settings), "folded_terms")
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}  # k rows
    return FoldedTerms(rows, stored(features.term_stats_by_fold(rows, k), "fold_counts"), sizes)


def _cross_validate(folded: FoldedTerms, settings: clf.ClassifierSettings, refit: bool, k: int = 5,
                    parallelism: int | None = None) -> DataFrame:
    """Fit on k - 1 folds and score the held-out fold, k times; returns the fold summary.

    The k fits are independent Spark jobs, so small ones are submitted together from a
    driver thread pool (as MLlib's CrossValidator does with ``parallelism``);
    the cluster interleaves their tasks instead of idling between the many
    short jobs of level-by-level tree growing.  Fits that fill the cluster on
    their own run one after another, so only one forest's rows are in memory.  With ``refit`` each fold has its
    own vocabulary and IDF, else all share those of all training rows.
    """
    return metrics.fold_summary(_score_folds(folded, settings, refit, k, parallelism).select("fold", "label", "prediction"))


def fits_at_once(folded: FoldedTerms, settings: clf.ClassifierSettings, k: int = 5) -> int:
    """So many of the k fits that their tasks fit on the cluster's cores together, at least one."""
    cores = folded.rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(k, cores // clf.forest_tasks(sum(folded.sizes.values()), settings)))


def _score_folds(folded: FoldedTerms, settings: clf.ClassifierSettings, refit: bool, k: int = 5,
                 parallelism: int | None = None) -> DataFrame:
    """Every row scored by the model that was fitted on the other folds."""
    from concurrent.futures import ThreadPoolExecutor

    shared = None if refit else folded.stages_without(0, settings)  # there is no fold 0 to leave out

    def fit_fold(f: int) -> DataFrame:
        stages = shared or folded.stages_without(f, settings)
        forest = clf.train_forest(stages, folded.without(f), settings)
        return clf.predict(PipelineModel(stages + [forest]), folded.rows.drop("tokens").where(F.col("fold") == f))

    with ThreadPoolExecutor(max_workers=parallelism or fits_at_once(folded, settings, k)) as pool:
        scored = list(pool.map(fit_fold, range(1, k + 1)))
    return reduce(DataFrame.unionByName, scored)


def cross_validate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation with features fitted once on all training rows."""
    settings = settings_for(spark, tables_dir)
    return _cross_validate(fold_terms(cleaning.usable(gold(spark, tables_dir), "train"), settings), settings, refit=False)


def cross_validate_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation refitting vocabulary and IDF on each fold's training part."""
    settings = settings_for(spark, tables_dir)
    return _cross_validate(fold_terms(cleaning.usable(gold(spark, tables_dir), "train"), settings), settings, refit=True)


def tune_classifier(spark: SparkSession, tables_dir: str, grid: Sequence[tuple[int, int]] = TUNING_GRID) -> DataFrame:
    """Compare vocabulary sizes and numbers of trees by cross-validation, then train and save the best setting.

    Every pair is judged on the same folds of the training split, with
    vocabulary and IDF refitted for each; terms are counted once for all.  Of equally accurate settings the one
    with fewer terms wins, then the one with fewer trees.
    """
    base = settings_for(spark, tables_dir)
    folded = fold_terms(cleaning.usable(gold(spark, tables_dir), "train"), base)
    settings = {(n_terms, n_trees): replace(base, vocab_size=n_terms, num_trees=n_trees) for n_terms, n_trees in sorted(grid)}
    accuracy = {pair: _cross_validate(folded, s, refit=True).where("fold IS NULL").first()["accuracy"]
                for pair, s in settings.items()}
    best = max(accuracy, key=accuracy.get)  # the first of equal ones
    trained_model(spark, tables_dir, settings[best])
    return spark.createDataFrame([(*pair, mean, pair == best) for pair, mean in accuracy.items()],
                                 "n_terms int, n_trees int, mean_accuracy double, best boolean")


def calibrate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions with the confidence adjusted to how often such predictions are right.

    The adjustment is learned from training rows, each scored by a model that was
    fitted on other folds.  It is saved with the classifier, along with bands of
    confidence against the share of right predictions, before and after.
    """
    settings = settings_for(spark, tables_dir)
    folded = fold_terms(cleaning.usable(gold(spark, tables_dir), "train"), settings)
    model = calibration.fit_calibration(_score_folds(folded, settings, refit=True))
    pred = stored(calibration.calibrate(predictions(spark, tables_dir).drop("ocr_text", "probability"), model), "calibrated")
    saved = new_version(f"{model_store(spark, tables_dir, settings)}/calibration")
    if model is not None:
        model.save(f"{saved}/adjustment")
    bands = [calibration.reliability(pred, c).withColumn("column", F.lit(c)) for c in ("confidence", "calibrated")]
    bands[0].unionByName(bands[1]).coalesce(1).write.parquet(f"{saved}/bands")
    return pred.select("image_path", "label", "prediction", "confidence", "calibrated")


def contradicted_labels(train: DataFrame, settings: clf.ClassifierSettings) -> DataFrame:
    """(image_path, label, suggested_label, confidence): pages whose label a classifier that never saw them contradicts.

    Each page is judged by a model of the other folds.  Copies of a page share a
    fold, so no model knows a page by its copy.
    """
    judged = _score_folds(fold_terms(train, settings), settings, refit=True)
    return judged.where("prediction <> label").select("image_path", "label", F.col("prediction").alias("suggested_label"), "confidence")
