"""Quality rules: boosted trees over document statistics."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.llm.boosted_trees import BoostedTrees, fit
from pagesift.llm.words import carrying_others

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
TRAINING_ROWS = 20_000
MIN_SCORE = 0.5
# Signs of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_exclamations", "n_digits", "n_stops", "n_distinct")
# What the trees see, and whether more of it may only lower the score (-1).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "words_per_line": 0, "capitals": -1, "exclamations": -1, "digits": -1, "stops": 0, "distinct": 0}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``window`` (a power of two) words that occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    span = 1
    while span < window:  # names of stretches twice as long, from pairs of the present ones
        pairs = names[:-span] * len(words) + names[span:]
        _, names, times = np.unique(pairs, return_inverse=True, return_counts=True)
        span *= 2
        if times.max() == 1:
            return 0
    starts = np.flatnonzero(times[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in COUNTS, over the whole text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return (len(words), len(text) - int(codes[[ord(c) for c in SPACES]].sum()), int(codes[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), int(codes[65:91].sum()),
            int(codes[33]), int(codes[48:58].sum()), int(codes[46]), len(set(words)))


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of COUNTS as rows of FEATURES."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, words / lines, c["n_capitals"] / chars, c["n_exclamations"] / words,
        c["n_digits"] / chars, c["n_stops"] / words, c["n_distinct"] / words])


def _measured(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """All columns of ``docs`` and ``measured``: COUNTS and the score, 1 without a model."""
    fields = ", ".join(f"{c} long" for c in COUNTS) + ", score double"

    @F.pandas_udf(fields)
    def measure(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([text_counts(t or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
        score = model.score(features(counts)) if model else np.ones(len(counts))
        return pd.DataFrame(counts, columns=list(COUNTS)).assign(score=score)

    # declared non-deterministic so that a filter on the result doesn't run it again
    return docs.withColumn("measured", measure.asNondeterministic()(docs["text"]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Fit the trees to ``labels.quality`` on at most ``max_rows`` labelled documents, drawn by a hash.

    Only their counts reach the driver.  Without documents of both labels there is no model.
    """
    drawn = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
             .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("quality"))
             .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    texts = docs.join(F.broadcast(drawn.select("labelled_id")), docs["doc_id"] == F.col("labelled_id"), "left_semi")
    rows = (_measured(texts.select("doc_id", "text")).select("doc_id", "measured.*")
            .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", *COUNTS, "quality").toPandas().sort_values(["doc_id", *COUNTS]))
    if rows["quality"].nunique() < 2:
        return None
    return fit(features(rows[list(COUNTS)].to_numpy()), rows["quality"].to_numpy(), list(FEATURES.values()))


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                     max_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: its counts, its score and whether it is kept.

    A document fails outright with fewer than 20 words, or if over 30% of them
    lie in repeated stretches of eight.  Boosted trees judge the others by
    shares of symbols, capitals, repeats and the like; their score can't rise
    with more of those.  ``kept`` needs ``min_score``.

    Result: ``doc_id``, the columns of COUNTS, ``score, base_failed, kept``.  A
    NULL text has no words and fails.  Rows that repeat a ``doc_id`` are judged
    one by one.  With no usable labels only the outright rules hold.
    """
    return (_judged(docs.select("doc_id", "text"), labels, min_score, max_rows)
            .select("doc_id", "measured.*", "base_failed", "kept"))


def _judged(docs: DataFrame, labels: DataFrame, min_score: float, max_rows: int) -> DataFrame:
    n_words, repeated = F.col("measured.n_words"), F.col("measured.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return (_measured(docs, train(docs, labels, max_rows)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("measured.score") >= min_score)))


@carrying_others
def good_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                   max_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` that `quality_verdicts` keeps; no text is shuffled."""
    return _judged(docs, labels, min_score, max_rows).where("kept").select(*docs.columns)
