"""Term counts that follow the gold table by signed changes, without recounting unchanged pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators import cleaning, features
from pagesift.sources.versions import new_version

COUNTS = "term string, tf long, df long"


def signed_counts(rows: DataFrame) -> DataFrame:
    """(term, tf, df) of rows with a ``sign``: 1 adds a text's terms, -1 takes them away.

    The row whose term is NULL counts the texts themselves.
    """
    docs = features.with_tokens(rows)
    entry = lambda tf, df: lambda term: F.struct(term.alias("term"), tf.alias("tf"), df.alias("df"))
    none, sign = F.lit(0), F.col("sign")
    entries = F.concat(F.transform("tokens", entry(sign, none)), F.transform(F.array_distinct("tokens"), entry(none, sign)),
                       F.array(entry(none, sign)(F.lit(None).cast("string"))))
    return docs.select(F.inline(entries)).groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))


def count_terms(gold: DataFrame) -> DataFrame:
    """The counts of a gold table's usable training rows, from scratch."""
    return signed_counts(cleaning.usable(gold, "train").withColumn("sign", F.lit(1)))


def refresh_counts(counts: DataFrame, previous: DataFrame, refreshed: DataFrame, counts_dir: str) -> DataFrame:
    """Bring ``counts`` of the ``previous`` gold table in line with the ``refreshed`` one.

    ``refreshed`` says by ``action`` which pages kept their row.  All others are
    taken away as they were and added as they are, so only their texts are split.
    The result becomes the newest version under ``counts_dir``.
    """
    kept = refreshed.where("action = 'kept'").select(F.col("image_path").alias("kept_path"))
    gone = previous.join(kept, F.col("image_path") == F.col("kept_path"), "left_anti").withColumn("sign", F.lit(-1))
    come = refreshed.where("action <> 'kept'").withColumn("sign", F.lit(1))
    columns = ["ocr_text", "label", "split", "sign"]
    changed = cleaning.usable(gone.select(*columns).unionByName(come.select(*columns)), "train")
    merged = (counts.select("term", "tf", "df").unionByName(signed_counts(changed)).groupBy("term")
              .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df")).where("df <> 0"))
    out = new_version(counts_dir)
    merged.write.parquet(out)
    return counts.sparkSession.read.schema(COUNTS).parquet(out)


def vocabulary(counts: DataFrame, k: int = features.VOCAB_SIZE) -> DataFrame:
    """(term, index, tf, df, idf) of the ``k`` most frequent terms."""
    texts = counts.where("term IS NULL").first()
    top = features.top_terms(counts.where("term IS NOT NULL"), k)
    return top.withColumn("idf", features.smoothed_idf(F.col("df"), texts["df"] if texts else 0))
