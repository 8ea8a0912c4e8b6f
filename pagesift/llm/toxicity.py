"""Toxicity scores from a linear model over character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.operators.ranking import stored

NGRAMS = (4, 5)
HASH_BITS = 18
TRAINING_ROWS = 12_000
MIN_SCORE = 0.3
FOLDS = 4
HELD_OUT_FOLD = 2
MIN_DOCS = 4
MIN_RATIO = 1.5
# With TRAINING_ROWS this bounds what fitting gathers on the driver: 4 bytes for each text and n-gram in it.
MAX_NGRAMS = 1 << 14
_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of all character n-grams of the whole text, in lower case, with white space as one kind of space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").copy()
    codes[codes < 33] = 32
    found = []
    rolling = codes
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint32(15))) * _MULTIPLIER + codes[n - 1:]
        if n in NGRAMS:
            found.append((rolling * _MULTIPLIER) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` gives an n-gram's place among the weights, or -1."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> np.ndarray:
        slots = self.slot[ngram_hashes(text)]
        return np.unique(slots[slots >= 0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.features(text)].sum())))


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents whose labels no model learns."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each hashed n-gram: the log ratio of its smoothed shares of toxic and clean documents, and its documents."""
    size = 1 << HASH_BITS

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic, np.unique(ngram_hashes(text))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[0, seen], counts[1, seen])],
                                         names=["ngram", "clean", "toxic"])

    rows = (sample.select("text", "toxic").mapInArrow(tally, "ngram long, clean long, toxic long")
            .groupBy("ngram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("clean") + F.col("toxic") >= MIN_DOCS).toPandas())
    clean, toxic = np.ones(size), np.ones(size)
    clean[rows["ngram"]] += rows["clean"]
    toxic[rows["ngram"]] += rows["toxic"]
    return np.log(toxic / toxic.sum()) - np.log(clean / clean.sum()), clean + toxic - 2


def telling_ngrams(ratios: np.ndarray, seen: np.ndarray, most: int = MAX_NGRAMS) -> np.ndarray:
    """N-grams that get a weight: those that set toxic texts apart, at most ``most`` of them, in order."""
    chosen = np.flatnonzero((seen >= MIN_DOCS) & (np.abs(ratios) >= MIN_RATIO))
    strength = np.abs(ratios[chosen]) * np.sqrt(seen[chosen])
    return np.sort(chosen[np.argsort(-strength, kind="stable")[:most]])


def fit_weights(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, l2: float = 1.0,
                steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on features of value ``ratios``, by accelerated gradient descent; returns n-gram weights."""
    lengths = np.array([len(r) for r in rows])
    columns, owners = np.concatenate([*rows, np.empty(0, np.int64)]), np.repeat(np.arange(len(rows)), lengths)
    columns = columns.astype(np.int64)
    values, n = ratios[columns], len(ratios)
    # step length from a bound on the curvature: the squared norm of the feature matrix, by power iteration
    v = np.ones(n + 1) / np.sqrt(n + 1)
    norm = 1.0
    for _ in range(20):
        hit = np.bincount(owners, values * v[columns], len(rows)) + v[-1]
        v = np.append(np.bincount(columns, values * hit[owners], n), hit.sum())
        norm = float(np.linalg.norm(v)) or 1.0
        v /= norm
    rate = 1 / (0.3 * norm + l2)
    weights, ahead, momentum = np.zeros(n + 1), np.zeros(n + 1), 1.0
    for _ in range(steps):
        margin = np.bincount(owners, values * ahead[columns], len(rows)) + ahead[-1]
        error = 1 / (1 + np.exp(-margin)) - labels
        gradient = np.append(np.bincount(columns, values * error[owners], n) + l2 * ahead[:-1], error.sum())
        new, after = ahead - rate * gradient, (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / after * (new - weights)
        weights, momentum = new, after
    return weights[:-1] * ratios, float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents outside the held-out quarter.

    N-grams whose share differs little between toxic and clean documents get no
    weight.  With one label only, every text gets the share of toxic labels.
    """
    drawn = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    sample = stored(docs.where("text IS NOT NULL").select("doc_id", "text")
                    .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
                    .select("doc_id", "text", "toxic"), "labelled")
    ratios, seen = log_count_ratios(sample)
    chosen = telling_ngrams(ratios, seen)
    slot = np.full(len(ratios), -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    blank = ToxicityModel(slot, np.zeros(len(chosen)), 0.0)

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(blank.features)

    rows = sample.select("doc_id", "toxic", present("text").alias("slots")).toPandas().sort_values("doc_id", kind="stable")
    toxic = rows["toxic"].to_numpy(float)
    if len(set(toxic)) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.01
        return ToxicityModel(slot, blank.weights, float(np.log(share / (1 - share))))
    return ToxicityModel(slot, *fit_weights(list(rows["slots"]), ratios[chosen], toxic))


def toxicity_scores(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                    max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, from its whole text alone.

    ``predicted`` is 1 from ``min_score`` on.  NULL and empty texts get the score
    of a text without telling n-grams.  Rows that repeat a ``doc_id`` are scored
    one by one; a NULL ``doc_id`` is not held out.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, max_rows))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t or "") for t in texts], dtype=float)

    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.asNondeterministic()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
