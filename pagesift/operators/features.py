"""Text features: tokens, vocabulary, smoothed IDF and L2-normalised TF-IDF.

Weights follow the smoothed formula ``tf * (ln((1 + n) / (1 + df)) + 1)``
divided by the document's L2 norm.  (MLlib's ``IDF`` stage omits the ``+ 1``,
so the IDF vector is computed here and applied with ``ElementwiseProduct``.)

Scale notes:
* term statistics are a word count: one explode, one shuffle keyed by term
  with map-side partial aggregation, so a hot term is pre-summed per task;
* the vocabulary is a top-k (``TakeOrderedAndProject``), never a full sort, and
  is bounded by ``k`` rows, which is what makes broadcasting it safe;
* per-document work happens inside each row or after a shuffle keyed by
  document, never by collecting a group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.text import DEFAULT_STOP_WORDS, tokenize
from pagesift.operators.partitioning import spread

VOCAB_SIZE = 5000


def with_tokens(df: DataFrame, text_col: str = "ocr_text", stop_words: Iterable[str] | None = DEFAULT_STOP_WORDS,
                out: str = "tokens") -> DataFrame:
    """Add the token array; tokenising is CPU work, so a one-task input is spread first."""
    return spread(df).withColumn(out, tokenize(text_col, stop_words))


def term_stats(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, tf, df): total count and number of rows containing each term.

    Each row contributes one (term, 1, 0) entry per token and one (term, 0, 1)
    entry per distinct token, so tf and df come from a single scan and a
    single shuffle.
    """
    tokens = F.col(tokens_col)
    entries = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))),
    )
    return (docs.select(F.explode(entries).alias("e"))
            .groupBy(F.col("e.term").alias("term"))
            .agg(F.sum("e.tf").cast("bigint").alias("tf"), F.sum("e.df").cast("bigint").alias("df")))


def term_stats_by_fold(docs: DataFrame, folds: int, tokens_col: str = "tokens") -> DataFrame:
    """(term, tf, df) with one count per fold, from a single shuffle; `stats_without_fold` leaves one out."""
    tokens = docs.select("fold", F.explode(tokens_col).alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))
    held = docs.select("fold", F.explode(F.array_distinct(tokens_col)).alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))
    of_fold = lambda count: F.array(*[F.sum(F.when(F.col("fold") == f, F.col(count)).otherwise(0)) for f in range(1, folds + 1)])
    return tokens.unionByName(held).groupBy("term").agg(of_fold("tf").alias("tf"), of_fold("df").alias("df"))


def stats_without_fold(by_fold: DataFrame, fold: int) -> DataFrame:
    """(term, tf, df) of all folds but one: the total minus that fold's own counts, if there is such a fold."""
    rest = lambda count: (F.aggregate(count, F.lit(0).cast("long"), lambda a, b: a + b) - F.coalesce(F.get(count, F.lit(fold - 1)), F.lit(0))).alias(count)
    return by_fold.select("term", rest("tf"), rest("df")).where("tf > 0")


def fit_vocabulary(train_docs: DataFrame, k: int = VOCAB_SIZE, tokens_col: str = "tokens") -> DataFrame:
    """(term, index, tf, df) of the ``k`` most frequent terms, ties by term."""
    return top_terms(term_stats(train_docs, tokens_col), k)


def top_terms(stats: DataFrame, k: int = VOCAB_SIZE) -> DataFrame:
    """The vocabulary in a table of term counts.

    ``index`` numbers the kept terms from 0 in code point order of the term.
    """
    top = stats.orderBy(F.col("tf").desc(), F.col("term").asc()).limit(k)
    # At most k rows: a single ordered window is the cheapest way to number them.
    index = (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    return top.select("term", index.alias("index"), "tf", "df")


def smoothed_idf(df_col, n_docs) -> F.Column:
    n = F.lit(n_docs) if isinstance(n_docs, (int, float)) else n_docs
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def fit_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """(term, index, idf) for every vocabulary term; ``n_docs`` counts training rows."""
    return vocabulary.select("term", "index", smoothed_idf(F.col("df"), n_docs).alias("idf"))


def tfidf_long(docs: DataFrame, idf: DataFrame, key_cols: list[str], tokens_col: str = "tokens") -> DataFrame:
    """Long-form weights ``key_cols + (term, weight)`` for each document row.

    Every input row is one document, repeated rows included (a row id tells
    copies apart).  ``idf`` is bounded by the vocabulary size, so it is
    broadcast to the token stream instead of shuffling tokens by term.
    """
    with_id = docs.select(*key_cols, tokens_col).withColumn("_doc", F.monotonically_increasing_id())
    tokens = with_id.select("_doc", *key_cols, F.explode(tokens_col).alias("term"))
    counted = (tokens.join(F.broadcast(idf.select("term", "idf")), "term")
               .groupBy("_doc", *key_cols, "term", "idf")
               .agg(F.count(F.lit(1)).alias("c")))
    w = F.col("c") * F.col("idf")
    norm = F.sqrt(F.sum(w * w).over(Window.partitionBy("_doc")))
    return counted.select(*key_cols, "term", (w / norm).alias("weight"))


def out_of_vocabulary(docs: DataFrame, vocabulary: DataFrame, key_cols: list[str],
                      tokens_col: str = "tokens") -> DataFrame:
    """Document rows none of whose tokens is in the vocabulary, with their token count.

    Single pass: tokens are flagged against the broadcast vocabulary and the
    flags are OR-ed per document row (a document with no token keeps one NULL
    token through ``explode_outer``, so it is reported too).
    """
    vocab = vocabulary.select("term", F.lit(True).alias("_known"))
    exploded = (docs.select(*key_cols, F.size(tokens_col).cast("bigint").alias("n_tokens"), tokens_col)
                .withColumn("_doc", F.monotonically_increasing_id())
                .select("_doc", *key_cols, "n_tokens", F.explode_outer(tokens_col).alias("term")))
    flagged = exploded.join(F.broadcast(vocab), "term", "left")
    per_doc = flagged.groupBy("_doc", *key_cols, "n_tokens").agg(
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_any_known"))
    return per_doc.filter(~F.col("_any_known")).select(*key_cols, "n_tokens")


def feature_shape(clean_docs: DataFrame, k: int = VOCAB_SIZE, tokens_col: str = "tokens") -> DataFrame:
    """(n_docs, n_terms) of the matrix fitted on the whole cleaned corpus.

    One aggregation over ``posexplode_outer``: a document with no token still
    yields one row (position NULL), so documents and distinct terms are
    counted in the same pass without a join.
    """
    exploded = clean_docs.select(F.posexplode_outer(tokens_col).alias("pos", "term"))
    first_of_doc = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.agg(
        F.count_if(first_of_doc).cast("bigint").alias("n_docs"),
        F.least(F.count_distinct("term"), F.lit(k)).cast("bigint").alias("n_terms"),
    )


def approx_distinct_terms(clean_docs: DataFrame, group_col: str, rsd: float = 0.01,
                          tokens_col: str = "tokens") -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per group (bounded memory per group).

    rsd 0.01 means 2^14 registers per group: a standard error of about 0.8%,
    so a 3% bound is almost four standard errors away.
    """
    return (clean_docs.select(group_col, F.explode_outer(tokens_col).alias("term"))
            .groupBy(group_col)
            .agg(F.approx_count_distinct("term", rsd).alias("n_terms")))


def frequent_terms(clean_docs: DataFrame, min_share: float = 0.001, candidate_share: float = 0.0008,
                   tokens_col: str = "tokens") -> DataFrame:
    """Terms holding at least ``min_share`` of all tokens, with their counts.

    Pass 1 runs the bounded-memory frequent-items sketch (``freqItems``), which
    returns a superset of the terms above ``candidate_share`` of the tokens, at
    most ``1 / candidate_share`` of them.  Pass 2 counts only those candidates
    and, in the same aggregation, all other tokens as one NULL group, so each
    task holds at most ``1 / candidate_share + 1`` counters and the total token
    count needs no extra pass.
    """
    tokens = clean_docs.select(F.explode(tokens_col).alias("term"))
    spark = clean_docs.sparkSession
    candidates = tokens.stat.freqItems(["term"], candidate_share).collect()[0][0]  # <= 1/candidate_share terms
    cand_df = spark.createDataFrame([(t, True) for t in candidates], "term string, _cand boolean")
    flagged = tokens.join(F.broadcast(cand_df), "term", "left")
    counts = flagged.groupBy(F.when(F.col("_cand"), F.col("term")).alias("term")).agg(
        F.count(F.lit(1)).cast("bigint").alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col("term").isNotNull() & (F.col("est_count") >= F.col("_total") * F.lit(min_share)))
            .select("term", "est_count"))


def characteristic_terms(train_docs: DataFrame, vocabulary: DataFrame, n: int = 20, tokens_col: str = "tokens") -> DataFrame:
    """(label, rank, term, in_share, out_share): the terms that most set each label's documents apart.

    A term's share is that of documents holding it.  Terms rank by the label's
    share minus that of all other documents.  For one label this difference
    grows with ``with_term * all_docs - all_with_term * docs``, a whole number,
    so rounding never decides a rank.
    """
    sizes = train_docs.groupBy("label").agg(F.count("*").alias("docs"))
    sizes = sizes.withColumn("all_docs", F.sum("docs").over(Window.partitionBy()))  # one row per label
    counts = (train_docs.select("label", F.explode(F.array_distinct(tokens_col)).alias("term"))
              .groupBy("label", "term").agg(F.count("*").alias("with_term")))
    shares = (counts.join(F.broadcast(vocabulary.select("term", F.col("df").alias("all_with_term"))), "term")
              .join(F.broadcast(sizes), "label"))
    others = F.col("all_docs") - F.col("docs")
    lead = F.when(others == 0, F.col("with_term")).otherwise(
        F.col("with_term") * F.col("all_docs") - F.col("all_with_term") * F.col("docs"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("lead").desc(), "term"))
    return (shares.withColumn("lead", lead).where("lead > 0").withColumn("rank", rank).where(F.col("rank") <= n)
            .select("label", "rank", "term", (F.col("with_term") / F.col("docs")).alias("in_share"),
                    F.when(others == 0, 0.0).otherwise((F.col("all_with_term") - F.col("with_term")) / others).alias("out_share")))
