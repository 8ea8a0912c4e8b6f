"""The document classifier: TF-IDF features and a random forest, as one PipelineModel.

Stages (all stock MLlib, so the fitted pipeline saves, loads and scores
streaming frames):

1. ``SQLTransformer`` - tokens of the text (the same expression as
   ``functions.text.tokenize``), NULL text giving no token;
2. ``CountVectorizerModel.from_vocabulary`` - term counts over the fitted
   vocabulary (unknown terms ignored);
3. ``ElementwiseProduct`` - multiply by the smoothed IDF vector;
4. ``Normalizer(p=2)`` - L2-normalise each document;
5. ``RandomForestClassificationModel``.

The vocabulary and IDF are fitted with DataFrame aggregations (see
``operators.features``); only the k-term vocabulary (bounded by k) is brought
to the driver to build the stages.  Labels are used directly as class indices
(no ``StringIndexer``), so a probability index is a label even when some labels
are absent from the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.text import DEFAULT_STOP_WORDS, tokenize, tokenize_sql
from pagesift.operators import features
from pagesift.operators.partitioning import split_rows, spread
from pagesift.session import work_root

NUM_TREES = 100
MAX_DEPTH = 30
SEED = 42
UNREADABLE = "Unreadable"
# Memory that the rows of one task may take while a forest grows.
TASK_BYTES = 128 << 20


@dataclass
class ClassifierSettings:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED
    vocab_size: int = features.VOCAB_SIZE
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS
    text_col: str = "ocr_text"
    num_classes: int | None = None


def tokenized(docs: DataFrame, settings: ClassifierSettings, min_partitions: int = 1) -> DataFrame:
    """``docs`` with a ``tokens`` column, spread over the cluster's cores.

    Persist the result when it feeds several passes (vocabulary, document
    count, forest features) so the text is tokenised once.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return spread(docs, max(cores, min_partitions)).withColumn("tokens", tokenize(settings.text_col, settings.stop_words))


def fit_feature_stages(docs: DataFrame, settings: ClassifierSettings) -> tuple[list, DataFrame]:
    """Fit vocabulary and IDF on ``docs`` (with a ``tokens`` column) and return the feature stages.

    Stage 0 tokenises raw text, so the fitted pipeline scores text directly;
    stages 1-3 are what ``featurize_tokens`` applies to already tokenised rows.
    """
    vocab = features.fit_vocabulary(docs, settings.vocab_size)
    return feature_stages(vocab, docs.count(), settings), vocab


def feature_stages(vocab: DataFrame, n_docs: int, settings: ClassifierSettings) -> list:
    """The feature stages for a fitted vocabulary over ``n_docs`` documents."""
    idf = features.fit_idf(vocab, n_docs)
    rows = idf.orderBy("index").select("term", "idf").collect()  # at most vocab_size rows
    terms = [r.term for r in rows] or ["\u0000"]
    weights = [r.idf for r in rows] or [0.0]
    tokens_sql = tokenize_sql(settings.text_col, settings.stop_words)
    stages = [
        SQLTransformer(statement=f"SELECT *, {tokens_sql} AS tokens FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="tf", outputCol="tfidf"),
        Normalizer(p=2.0, inputCol="tfidf", outputCol="features"),
    ]
    return stages


def featurize_tokens(stages: list, docs: DataFrame) -> DataFrame:
    """Apply the count, IDF and L2 stages to rows that already carry ``tokens``."""
    return PipelineModel(stages[1:]).transform(docs)


def _with_class_label(df: DataFrame, num_classes: int) -> DataFrame:
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": "class_index"}}
    return df.withColumn("class_index", F.col("label").cast("double").alias("class_index", metadata=meta))


def forest_tasks(n_rows: int, settings: ClassifierSettings) -> int:
    """The number of tasks that a forest over ``n_rows`` needs.

    A growing forest holds four bytes a row for every term of the vocabulary,
    whether or not the text has it, so a small file can take gigabytes.
    """
    return max(1, -(-n_rows * settings.vocab_size * 4 // TASK_BYTES))


def train_forest(stages: list, docs: DataFrame, settings: ClassifierSettings):
    """Fit the random forest on tokenised rows featurised by already-fitted stages."""
    num_classes = settings.num_classes or (docs.agg(F.max("label")).first()[0] + 1)
    feats = _with_class_label(featurize_tokens(stages, docs), num_classes)
    feats = split_rows(feats.select("features", "class_index"), forest_tasks(docs.count(), settings)).persist()
    try:
        return RandomForestClassifier(
            featuresCol="features", labelCol="class_index", numTrees=settings.num_trees,
            maxDepth=settings.max_depth, featureSubsetStrategy="sqrt", seed=settings.seed,
            # Node ids are cached with the data, as finding them anew slows deep trees down.
            # Every running task holds its own split statistics, beside the cached rows.
            cacheNodeIds=True, maxMemoryInMB=256,
        ).fit(feats)
    finally:
        feats.unpersist()


def train_classifier(train: DataFrame, settings: ClassifierSettings | None = None) -> PipelineModel:
    """Fit features on ``train`` only, then the forest; returns one PipelineModel."""
    settings = settings or ClassifierSettings()
    # Tree growing checkpoints its node-id cache every 10 passes into the
    # shared checkpoint folder, cutting the lineage on long fits.
    work_root(train.sparkSession)
    docs = tokenized(train.select(settings.text_col, "label"), settings, forest_tasks(train.count(), settings)).persist()
    try:
        stages, _ = fit_feature_stages(docs, settings)
        forest = train_forest(stages, docs, settings)
    finally:
        docs.unpersist()
    return PipelineModel(stages + [forest])


def top_class(probability: str = "probability") -> tuple[F.Column, F.Column]:
    """(prediction, confidence): arg-max with the smallest index on ties, and 100 x its probability."""
    arr = vector_to_array(F.col(probability))
    best = F.array_max(arr)
    return (F.array_position(arr, best) - F.lit(1)).cast("int"), best * F.lit(100.0)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add prediction, confidence and probability (array<double>) to ``df``."""
    scored = model.transform(df)
    pred, conf = top_class("probability")
    # Coming out of a generator, the results can be filtered without scoring again.
    result = F.struct(pred.alias("prediction"), conf.alias("confidence"),
                      vector_to_array(F.col("probability")).alias("probability"))
    return scored.select(*df.columns, F.inline(F.array(result)))


def decode_labels(pred: DataFrame, dictionary: DataFrame, label_col: str = "prediction",
                  out: str = "category") -> DataFrame:
    """Attach the class name of ``label_col`` by joining on the label (never by position).

    The dictionary has one row per class (a fixed, small set), so it is broadcast.
    """
    d = dictionary.select(F.col("label").alias("_dict_label"), F.col("category").alias(out))
    return pred.join(F.broadcast(d), F.col(label_col) == F.col("_dict_label"), "left").drop("_dict_label")


def save_model(model: PipelineModel, dictionary: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save the pipeline and its class dictionary together under ``path``.

    With ``overwrite`` an existing model at ``path`` is replaced; by default an
    existing path is an error, so a caller's folder is never deleted by surprise.
    """
    writer = model.write().overwrite() if overwrite else model.write()
    writer.save(f"{path}/pipeline")
    (dictionary.select("label", "category").coalesce(1).write.mode("overwrite" if overwrite else "errorifexists")
     .parquet(f"{path}/dictionary"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    return PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/dictionary")
