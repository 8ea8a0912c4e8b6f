"""One agreed text for pages that were extracted more than once."""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators.cleaning import drop_blank_text
from pagesift.operators.ranking import stored

BLOCK_TEXTS = 32


def word_distance(a: list[str], b: list[str]) -> int:
    """Words to insert, delete or replace to turn one list into the other.

    A column of the distance table is held as bits, one for each word of ``a``,
    that say where it rises and falls, so a word of ``b`` costs a few operations
    on long integers.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    everywhere, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = everywhere, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        steady = equal | falls
        level = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(level | rises), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~(steady | up)) & everywhere, up & steady & everywhere
    return distance


def _compared(texts: DataFrame) -> DataFrame:
    """(image_path, text, words, apart, longest): each text's summed distance to the others of its page.

    Texts of a page meet in pairs of blocks, so a page may have any number of them.
    """
    sizes = texts.groupBy(F.col("image_path").alias("page")).agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int")
    placed = (texts.join(sizes, F.col("image_path") == F.col("page")).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("image_path", "text", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        words, own = [t.split() for t in rows["text"]], rows["own"].tolist()
        apart, longest = [0] * len(words), [0] * len(words)
        for i, j in product(range(len(words)), repeat=2):
            if i < j and (own[i] != own[j] or rows["low"].iloc[0] == rows["high"].iloc[0]):
                distance = word_distance(words[i], words[j])
                for k in (i, j):
                    apart[k] += distance
                    longest[k] += max(len(words[i]), len(words[j]))
        return pd.DataFrame({"image_path": rows["image_path"], "text": rows["text"], "words": [len(w) for w in words],
                             "apart": apart, "longest": longest})

    return (placed.groupBy("image_path", "low", "high")
            .applyInPandas(compare, "image_path string, text string, words long, apart long, longest long")
            .groupBy("image_path", "text", "words").agg(F.sum("apart").alias("apart"), F.sum("longest").alias("longest")))


def settle_texts(gold: DataFrame) -> DataFrame:
    """One row per page: the text that is closest to all its others, unchanged.

    Closeness is the number of words to insert, delete or replace, summed over the
    page's other texts; ties go to more words, then to the smaller text.
    ``disagreement`` is that sum as a share of the most it could be.  A page
    without a usable text gets ``""``.

    Result: ``image_path, category, label, split, ocr_text, n_texts, disagreement``.
    """
    texts = stored(drop_blank_text(gold).select("image_path", F.col("ocr_text").alias("text")).distinct(), "texts")
    numbers = texts.groupBy(F.col("image_path").alias("page")).agg(F.count("*").alias("n_texts"))
    counted = texts.join(numbers, F.col("image_path") == F.col("page")).drop("page")
    several = stored(counted.where("n_texts > 1"), "several")
    order = F.struct("apart", -F.col("words"), "text")
    settled = (_compared(several.drop("n_texts")).groupBy("image_path")
               .agg(F.min_by(F.struct("text", "apart", "longest"), order).alias("best"), F.count("*").alias("n_texts"))
               .select("image_path", "best.text", "n_texts", (F.col("best.apart") / F.col("best.longest")).alias("disagreement")))
    agreed = counted.where("n_texts = 1").withColumn("disagreement", F.lit(0.0)).unionByName(settled)
    pages = gold.groupBy(F.col("image_path").alias("page")).agg(*[F.min(c).alias(c) for c in ("category", "label", "split")])
    return pages.join(agreed, F.col("page") == F.col("image_path"), "left").select(
        F.col("page").alias("image_path"), "category", "label", "split", F.coalesce("text", F.lit("")).alias("ocr_text"),
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"), F.coalesce("disagreement", F.lit(0.0)).alias("disagreement"))
