"""Pages with several texts get the one closest to the others."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.operators import settling
from pagesift.plans import gold
from pagesift.sources.tables import GOLD


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=12), st.lists(st.sampled_from("abcd"), max_size=12))
def test_word_distance(a, b):
    assert settling.word_distance(a, b) == _distance(a, b)


def _expected(rows):
    texts = defaultdict(set)
    for path, text in rows:
        texts[path] |= {text} if text and text.strip() else set()
    for path, found in texts.items():
        if not found:
            yield path, "", 0, 0.0
            continue
        sums = {t: (sum(_distance(t.split(), o.split()) for o in found), sum(max(len(t.split()), len(o.split())) for o in found - {t}))
                for t in found}
        best = min(found, key=lambda t: (sums[t][0], -len(t.split()), t))
        yield path, best, len(found), sums[best][0] / sums[best][1] if len(found) > 1 else 0.0


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_settled_tables(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [tuple(r) for r in gold.gold(spark, tables_dir).select("image_path", "ocr_text").collect()]
    assert sorted(map(tuple, gold.settle_repeated_extractions(spark, tables_dir).collect())) == sorted(_expected(rows))


def test_pages_with_many_texts(spark, monkeypatch):
    monkeypatch.setattr(settling, "BLOCK_TEXTS", 4)
    rows = [("a", " ".join(f"w{(i * j) % 7}" for j in range(2 + i % 9)) + f" {i}") for i in range(30)]
    rows += [("b", "one two"), ("b", "one two"), ("b", "one  two three"), ("c", None), ("c", " "), ("d", "x")]
    made = spark.createDataFrame([(p, "memo", 15, "train", t) for p, t in rows], GOLD)
    got = settling.settle_texts(made).select("image_path", "ocr_text", "n_texts", "disagreement").collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows))
