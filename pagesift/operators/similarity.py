"""The most similar pages by TF-IDF, found through an inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.operators.ranking import stored

# Pages in a block.  A block of queries is a fifth of that: the more pages a query meets at once the better,
# while more blocks of queries keep more tasks busy.
BLOCK_ROWS = 25_000
# Similarities are compared after rounding to so many decimals.
DECIMALS = 6

WEIGHTED = "path string, terms array<int>, weights array<double>"


def sparse_weights(docs: DataFrame, idf: DataFrame) -> DataFrame:
    """``path, terms, weights``: each text's L2-normalised TF-IDF over the vocabulary, by term index.

    Texts without a vocabulary term are left out.  ``idf (term, index, idf)`` is
    a vocabulary, so it is small enough to go to every task.
    """
    known = {r["term"]: (r["index"], r["idf"]) for r in idf.select("term", "index", "idf").collect()}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, tokens in zip(batch["image_path"], batch["tokens"], strict=True):
                if found := [known[t] for t in tokens if t in known]:
                    terms, first, n = np.unique([i for i, _ in found], return_index=True, return_counts=True)
                    weights = n * np.array([w for _, w in found])[first]
                    rows.append((path, terms, weights / np.linalg.norm(weights)))
            yield pd.DataFrame(rows, columns=["path", "terms", "weights"])

    return docs.select("image_path", "tokens").mapInPandas(weigh, WEIGHTED)


class InvertedIndex:
    """Postings of a block of pages: for each term its rows and weights."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray]):
        flat, rows = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        order = np.argsort(flat, kind="stable")
        self.rows, self.impact = rows[order], np.concatenate(weights)[order]
        self.n_rows, self.size = len(terms), int(flat.max()) + 1
        self.start = np.searchsorted(flat[order], np.arange(self.size + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and rounded similarities of the ``n`` best matches, the best first and ties by row.

        Two texts share few terms, so adding up the postings of all terms of the
        query takes a fraction of the time of comparing it with every row.
        """
        scores = np.zeros(self.n_rows)
        known = terms < self.size
        for term, weight in zip(terms[known], weights[known], strict=True):
            part = slice(self.start[term], self.start[term + 1])
            scores[self.rows[part]] += weight * self.impact[part]
        least = np.partition(scores, -n)[-n] if self.n_rows > n else 0.0
        step = 10.0 ** -DECIMALS  # what is less than a step below the n-th best may equal it when rounded
        rows = np.flatnonzero(scores >= max(least - step, step / 4))
        rounded = scores[rows].round(DECIMALS)
        best = np.argsort(-rounded, kind="stable")[:n]
        best = best[rounded[best] > 0]
        return rows[best], rounded[best]


def most_similar(queries: DataFrame, pages: DataFrame, n: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(image_path, rank, similar_path, similarity): the ``n`` pages most like each query.

    Both sides come from `sparse_weights`.  They meet in blocks, and a block gives
    at most ``n`` pages a query, so no list of all pairs exists anywhere.  Where a
    path has several texts the closest ones count.  Ties go to the smaller path;
    pages without a common term are never listed.
    """
    queries, pages = stored(queries.distinct(), "queries"), stored(pages.distinct(), "pages")
    n_query_blocks, n_page_blocks = (max(1, -(-side.count() // rows)) for side, rows in
                                     ((queries, max(1, block_rows // 5)), (pages, block_rows)))
    own_block = lambda blocks: F.pmod(F.xxhash64("path", "terms"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("*", own_block(n_query_blocks).alias("q")).select("*", each(n_page_blocks).alias("p"))
    right = pages.select("*", own_block(n_page_blocks).alias("p")).select("*", each(n_query_blocks).alias("q"))

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            block = block.sort_values("path")  # so that ties by row are ties by path
            index, paths = InvertedIndex(list(block["terms"]), list(block["weights"])), block["path"].to_numpy()
            page, names = pd.factorize(paths)
            texts = int(np.bincount(page).max())  # so many rows may stand for one path
            for path, terms, weights in zip(asked["path"], asked["terms"], asked["weights"], strict=True):
                rows, scores = index.nearest(terms, weights, n * texts)
                first = np.sort(np.unique(page[rows], return_index=True)[1])[:n]
                found += [(path, names[page[rows[i]]], scores[i]) for i in first]
        return pd.DataFrame(found, columns=["image_path", "similar_path", "similarity"])

    near = (left.groupBy("q", "p").cogroup(right.groupBy("q", "p"))
            .applyInPandas(compare, "image_path string, similar_path string, similarity double")
            .groupBy("image_path", "similar_path").agg(F.max("similarity").alias("similarity")))
    place = F.row_number().over(Window.partitionBy("image_path").orderBy(F.desc("similarity"), "similar_path"))
    return near.withColumn("rank", place).where(F.col("rank") <= n).select("image_path", "rank", "similar_path", "similarity")
