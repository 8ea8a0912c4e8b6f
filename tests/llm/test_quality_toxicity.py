import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import boosted_trees, quality, toxicity
from tests.llm.tables import documents, rows

LABELS = "doc_id long, quality int, toxic int"


def labelled(spark, n=900):
    """Made-up texts: good prose, prose full of signs, and prose with made-up insults that share a stem."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abdeginorstu", k=rng.randint(2, 8)))
    made, labels = [], []
    for i in range(n):
        bad, toxic = i % 5 == 0, i % 6 == 0
        words = [word() + rng.choice(["$$$", "###"]) if bad else word() for _ in range(rng.randint(30, 90))]
        if toxic:
            words[rng.randrange(len(words))] = "zwolk" + word()
        made.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(not bad), int(toxic)))
    return documents(spark, made), spark.createDataFrame([*labels, (None, None, None), (5, None, None)], LABELS)


def plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_match_plain_counting(spark):
    made = [r for r in rows(80) if len(r[1] or "") < 9000] + [(2000, "a b c d e f g h " * 3 + "#|é\n\na b\na b", None, None, 1)]
    got = quality.quality_verdicts(documents(spark, made, True), spark.createDataFrame([], LABELS)).collect()
    want = {r[0]: plain_counts(r[1]) for r in made}
    for r in got:
        n, *_, repeated = want[r["doc_id"]]
        assert tuple(r[c] for c in quality.COUNTS[:5]) == want[r["doc_id"]]
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n) and r["kept"] == (not r["base_failed"])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_repeated_words(words):
    assert quality.repeated_words(words) == plain_counts(b" ".join(words).decode())[4]


def test_quality_on_unseen_documents(spark):
    docs, labels = labelled(spark)
    truth = {r["doc_id"]: r["quality"] for r in labels.where("quality IS NOT NULL").collect()}
    got = quality.quality_verdicts(docs, labels.where("doc_id < 450")).where("doc_id >= 450").collect()
    assert np.mean([r["kept"] == truth[r["doc_id"]] for r in got]) > 0.98
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and 0.75 * 900 < kept.count() < 0.85 * 900


def test_trees_keep_their_direction():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 3))
    y = (rng.random(3000) < 1 / (1 + np.exp(-(2 * x[:, 0] - np.sin(3 * x[:, 1]) * 2)))).astype(float)
    model = boosted_trees.fit(x, y, [1, 0, -1])
    grid = np.linspace(-3, 3, 80)
    for row in x[:60]:
        for f, sign in ((0, 1), (2, -1)):
            line = np.tile(row, (80, 1))
            line[:, f] = grid
            assert (np.diff(model.score(line)) * sign >= -1e-12).all()
    assert ((model.score(x) > 0.5) == y).mean() > 0.78


def test_tree_scores_match_walking_each_tree():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 4))
    model = boosted_trees.fit(x, (x[:, 0] + x[:, 2] > 0).astype(float), [0] * 4, n_trees=12)
    for row, score in zip(x[:80], model.score(x[:80]), strict=True):
        total = model.start
        for tree in range(12):
            node = 0
            while 2 * node + 1 < len(model.feature[tree]):
                node = 2 * node + (2 if row[model.feature[tree][node]] > model.threshold[tree][node] else 1)
            total += model.value[tree][node]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_ratios_match_counting_each_text(spark):
    texts = [("you are mean and bad", 1), ("so bad and mean", 1), ("mean and bad people", 1), ("a kind and good day", 0),
             ("good and kind people", 0), ("kind and good", 0), ("and", 0), ("bad and mean and bad", 1)]
    ratios, seen = toxicity.log_count_ratios(spark.createDataFrame(texts, "text string, toxic int").repartition(3))
    counts = [np.ones(1 << toxicity.HASH_BITS) for _ in range(2)]
    for text, toxic in texts:
        for ngram in set(toxicity.ngram_hashes(text).tolist()):
            counts[toxic][ngram] += 1
    total = counts[0] + counts[1] - 2
    for side in counts:
        side[total < toxicity.MIN_DOCS] = 1
    np.testing.assert_allclose(ratios, np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()))
    np.testing.assert_array_equal(seen, np.where(total < toxicity.MIN_DOCS, 0, total))
    assert (seen > 0).any()


def test_strongest_ngrams_are_chosen_first():
    ratios, seen = np.array([2.0, -3, 0.1, 1.6, 5, -2]), np.array([9.0, 9, 99, 100, 1, 4])
    assert toxicity.telling_ngrams(ratios, seen).tolist() == [0, 1, 3, 5]
    assert toxicity.telling_ngrams(ratios, seen, 2).tolist() == [1, 3]


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    truth = {r["doc_id"]: r["toxic"] for r in labels.where("toxic IS NOT NULL").collect()}
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    unseen = [r for r in got if r["held_out"]]
    assert len(unseen) > 150 and np.mean([r["predicted"] == truth[r["doc_id"]] for r in unseen]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)


def test_held_out_labels_change_nothing(spark):
    docs, labels = labelled(spark, 300)
    turned = labels.selectExpr("doc_id", "quality", "IF(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2, 1 - toxic, toxic) AS toxic")
    assert sorted(toxicity.toxicity_scores(docs, labels).collect()) == sorted(toxicity.toxicity_scores(docs, turned).collect())


@pytest.mark.parametrize("made", [[], [(None, None, None, None, None), (1, "", "x", None, 0)]])
def test_odd_tables(spark, made):
    labels = spark.createDataFrame([(1, 1, 0)], LABELS)
    assert toxicity.toxicity_scores(documents(spark, made, True), labels).count() == len(made)
    assert quality.quality_verdicts(documents(spark, made, True), labels).count() == len(made)
