"""Similar pages equal comparing every test page with every training page."""

from collections import defaultdict

import numpy as np
import pytest

from pagesift.operators import cleaning, features, similarity
from pagesift.plans import text_features
from pagesift.plans.gold import gold


def _expected(spark, tables_dir, n=5):
    train = features.with_tokens(cleaning.usable(gold(spark, tables_dir), "train"))
    idf = {r.term: (r["index"], r.idf) for r in features.fit_idf(features.fit_vocabulary(train), train.count()).collect()}

    def matrix(docs):
        rows = docs.select("image_path", "tokens").collect()
        dense = np.zeros((len(rows), len(idf)))
        for i, r in enumerate(rows):
            for token in r.tokens:
                if token in idf:
                    dense[i, idf[token][0]] += idf[token][1]
        norms = np.linalg.norm(dense, axis=1, keepdims=True)
        return [r.image_path for r in rows], dense / np.where(norms, norms, 1)

    (asked, a), (pages, b) = matrix(features.with_tokens(cleaning.usable(gold(spark, tables_dir), "test"))), matrix(train)
    best = defaultdict(lambda: defaultdict(float))
    for path, scores in zip(asked, a @ b.T):
        for page, score in zip(pages, scores):
            if round(score, 6) > 0:
                best[path][page] = max(best[path][page], round(score, 6))
    return {path: sorted(found.items(), key=lambda x: (-x[1], x[0]))[:n] for path, found in best.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_five_most_similar_pages(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = defaultdict(list)
    for r in text_features.similar_training_pages(spark, tables_dir).orderBy("image_path", "rank").collect():
        found[r.image_path].append((r.similar_path, r.similarity))
        assert r.rank == len(found[r.image_path])
    expected = _expected(spark, tables_dir)
    assert found.keys() == expected.keys()
    for path, pairs in expected.items():
        np.testing.assert_allclose([s for _, s in found[path]], [s for _, s in pairs], atol=1.1e-6)
        assert [p for p, _ in found[path]] == [p for p, _ in pairs]


def test_blocks_and_ties(spark):
    rows = [("q", [1, 2], [0.6, 0.8]), ("r", [9], [1.0])]
    pages = [(f"p{i:02d}", [1, 2, 3 + i % 2], [0.6, 0.64, 0.48]) for i in range(30)]
    pages += [("p00", [1, 2], [0.6, 0.8]), ("p00", [2], [1.0]), ("z", [7], [1.0])]
    make = lambda made: spark.createDataFrame(made, similarity.WEIGHTED)
    for block_rows in (4, 1000):
        got = similarity.most_similar(make(rows * 2), make(pages), 3, block_rows).orderBy("rank").collect()
        assert [tuple(r) for r in got] == [("q", 1, "p00", 1.0), ("q", 2, "p01", 0.872), ("q", 3, "p02", 0.872)]
    assert similarity.most_similar(make([]), make(pages)).collect() == []
    assert similarity.most_similar(make(rows), make([])).collect() == []


def test_large_block_equals_comparing_all(spark):
    """Many pages in one block: the same pages and order as from the whole matrix of similarities."""
    random = np.random.default_rng(3)
    dense = random.random((3000, 60)) * (random.random((3000, 60)) < 0.1)
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense[500:900] = dense[499]  # copies tie, so the row decides
    index = similarity.InvertedIndex([np.flatnonzero(r) for r in dense], [r[r > 0] for r in dense])
    for asked in (*range(0, 3000, 50), 700):
        scores = (dense @ dense[asked]).round(6)
        rows, found = index.nearest(np.flatnonzero(dense[asked]), dense[asked][dense[asked] > 0], 5)
        expected = np.argsort(-scores, kind="stable")[:5]
        np.testing.assert_allclose(found, scores[expected], atol=1.1e-6)
        assert list(rows) == list(expected)
