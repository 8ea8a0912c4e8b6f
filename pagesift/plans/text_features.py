"""Feature-building jobs over the gold table: tokens, vocabulary, IDF and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.text import DEFAULT_STOP_WORDS
from pagesift.operators import cleaning, features, similarity
from pagesift.plans.gold import gold
from pagesift.plans.sqltext import blank, tokens, usable_where


def _train_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_tokens(cleaning.usable(gold(spark, tables_dir), "train"))


def _clean_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_tokens(cleaning.drop_blank_text(gold(spark, tables_dir)))


def tokenize_gold(spark: SparkSession, tables_dir: str, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Lower-case word tokens of every cleaned gold text, minus the stop list."""
    docs = cleaning.drop_blank_text(gold(spark, tables_dir))
    return features.with_tokens(docs, stop_words=stop_words).select("image_path", "tokens")


TOKENIZE_GOLD_SQL = f"""
SELECT image_path, {tokens()} AS tokens FROM gold_pages WHERE NOT {blank()}
"""


def fit_vocabulary(spark: SparkSession, tables_dir: str, k: int = features.VOCAB_SIZE) -> DataFrame:
    """The k most frequent training terms (ties by term), indexed alphabetically."""
    return features.fit_vocabulary(_train_docs(spark, tables_dir), k)


_TERM_STATS_SQL = f"""
d AS (SELECT {tokens()} AS toks FROM gold_pages WHERE {usable_where('train')}),
tf AS (SELECT t AS term, count(*) AS tf FROM (SELECT unnest(toks) AS t FROM d) GROUP BY t),
df AS (SELECT t AS term, count(*) AS df FROM (SELECT unnest(list_distinct(toks)) AS t FROM d) GROUP BY t),
top AS (SELECT tf.term, tf.tf, df.df FROM tf JOIN df USING (term) ORDER BY tf.tf DESC, tf.term LIMIT 5000)"""

FIT_VOCABULARY_SQL = f"""
WITH {_TERM_STATS_SQL}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS "index", tf, df FROM top
"""


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed IDF of every vocabulary term, from the training split only."""
    train = _train_docs(spark, tables_dir)
    vocab = features.fit_vocabulary(train, features.VOCAB_SIZE)
    return features.fit_idf(vocab, train.count()).select("term", "idf")


FIT_IDF_SQL = f"""
WITH {_TERM_STATS_SQL},
n AS (SELECT count(*) AS n FROM gold_pages WHERE {usable_where('train')})
SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM top, n
"""


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights of the held-out test documents, in long form."""
    train = _train_docs(spark, tables_dir)
    idf = features.fit_idf(features.fit_vocabulary(train, features.VOCAB_SIZE), train.count())
    test = features.with_tokens(cleaning.usable(gold(spark, tables_dir), "test"))
    return features.tfidf_long(test, idf, ["image_path"])


TFIDF_FEATURES_SQL = f"""
WITH {_TERM_STATS_SQL},
n AS (SELECT count(*) AS n FROM gold_pages WHERE {usable_where('train')}),
idf AS (SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM top, n),
docs AS (SELECT row_number() OVER () AS doc, image_path, {tokens()} AS toks
         FROM gold_pages WHERE {usable_where('test')}),
c AS (SELECT doc, image_path, t AS term, count(*) AS c
      FROM (SELECT doc, image_path, unnest(toks) AS t FROM docs) GROUP BY doc, image_path, t),
w AS (SELECT doc, image_path, term, c * idf AS w FROM c JOIN idf USING (term))
SELECT image_path, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc)) AS weight FROM w
"""


def feature_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents x terms of the TF-IDF matrix fitted on the whole cleaned corpus."""
    return features.feature_shape(_clean_docs(spark, tables_dir), features.VOCAB_SIZE)


FEATURE_SHAPE_SQL = f"""
WITH d AS (SELECT {tokens()} AS toks FROM gold_pages WHERE NOT {blank()})
SELECT (SELECT count(*) FROM d) AS n_docs,
       least(5000, (SELECT count(DISTINCT t) FROM (SELECT unnest(toks) AS t FROM d))) AS n_terms
"""


def out_of_vocabulary_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents sharing no term with the training vocabulary (all-zero features)."""
    vocab = features.fit_vocabulary(_train_docs(spark, tables_dir), features.VOCAB_SIZE)
    test = features.with_tokens(cleaning.usable(gold(spark, tables_dir), "test"))
    return features.out_of_vocabulary(test, vocab, ["image_path"])


OUT_OF_VOCABULARY_DOCS_SQL = f"""
WITH {_TERM_STATS_SQL},
docs AS (SELECT image_path, {tokens()} AS toks FROM gold_pages WHERE {usable_where('test')})
SELECT image_path, len(toks) AS n_tokens FROM docs
WHERE NOT list_has_any(toks, (SELECT list(term) FROM top))
"""


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per split of the cleaned corpus."""
    return features.approx_distinct_terms(_clean_docs(spark, tables_dir), "split").select(
        "split", F.col("n_terms").cast("bigint").alias("n_terms"))


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter terms (at least 0.1% of all tokens) found with a bounded-memory sketch."""
    return features.frequent_terms(_clean_docs(spark, tables_dir))


def characteristic_terms_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vocabulary terms that most set each class apart in the training text."""
    train = _train_docs(spark, tables_dir)
    return features.characteristic_terms(train, features.fit_vocabulary(train, features.VOCAB_SIZE))


CHARACTERISTIC_TERMS_BY_CLASS_SQL = f"""
WITH {_TERM_STATS_SQL},
l AS (SELECT label, {tokens()} AS toks FROM gold_pages WHERE {usable_where('train')}),
size AS (SELECT label, count(*)::HUGEINT AS n, (SELECT count(*) FROM l)::HUGEINT AS total FROM l GROUP BY label),
hit AS (SELECT label, term, count(*)::HUGEINT AS a FROM (SELECT label, unnest(list_distinct(toks)) AS term FROM l) GROUP BY ALL),
s AS (SELECT label, term, a, n, total, top.df, CASE WHEN n = total THEN a ELSE a * (total - n) - (top.df - a) * n END AS lead
      FROM hit JOIN top USING (term) JOIN size USING (label))
SELECT label, rank::INTEGER AS rank, term, a / n AS in_share, CASE WHEN n = total THEN 0 ELSE (df - a) / (total - n) END AS out_share
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY lead DESC, term) AS rank FROM s WHERE lead > 0)
WHERE rank <= 20
"""


def similar_training_pages(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The training pages most similar in text to each test page."""
    train, test = _train_docs(spark, tables_dir), features.with_tokens(cleaning.usable(gold(spark, tables_dir), "test"))
    idf = features.fit_idf(features.fit_vocabulary(train), train.count())
    return similarity.most_similar(similarity.sparse_weights(test, idf), similarity.sparse_weights(train, idf), n)
