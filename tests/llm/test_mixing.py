from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.mixing import fit_counts, mix_sources, mixed_documents, source_targets
from tests.llm.tables import documents, rows


def plain_targets(sizes):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, budget, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        share = {s: budget * weight[s] / total for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2 * sizes[s]
            budget -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {f"site{i}": 3 ** (i % 11) for i in range(400)} | {None: 50_000}, {"a": 10, "b": 10}, {"a": 0, None: 0}, {"é": 7}])
def test_targets_of_many_sources(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(7)
    got = {r["source"]: r["target"] for r in source_targets(totals, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("extra", [False, True])
def test_targets_are_met(spark, extra):
    made = rows(300)
    words = {r[0]: len((r[1] or "").encode().split()) for r in made}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in made:
        sizes[r[3]] += words[r[0]]
    want = plain_targets(sizes)
    first = mix_sources(documents(spark, made, extra)).collect()
    assert len(first) == len(made)
    for r in first:
        assert r["size"] == words[r["doc_id"]] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]]) and r["taken"] == r["size"] * r["copies"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for source, words_taken in taken.items():
        assert abs(words_taken - want[source]) <= 1, source
    again = mix_sources(documents(spark, made[::-1])).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in first)


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark)
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    got = defaultdict(int)
    for r in mixed.collect():
        got[r["doc_id"]] += 1
    assert mixed.columns == docs.columns and dict(got) == {i: n for i, n in copies.items() if n}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_meets_targets_without_usable_ids(spark, doc_id):
    made = [(doc_id, r[1], r[2], r[3], i) for i, r in enumerate(rows(150))]
    made += [(doc_id, "the same three", "en", "b", 1000 + i) for i in range(9)]
    sizes, taken, times = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in made:
        sizes[r[3]] += len((r[1] or "").encode().split())
    for r in mixed_documents(documents(spark, made)).collect():
        taken[r["source"]] += len(r["text"].encode().split())
        times[r["n_chars"]] += 1
    assert max(times.values()) <= 2
    for source, want in plain_targets(sizes).items():
        assert abs(taken[source] - want) <= 1, source


def test_empty_and_wordless(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, [(1, None, None, None, None), (2, " ", "x", "s", 1)])).collect()] == [0, 0]


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=6), st.floats(0, 1))
def test_fit_is_the_best_subset_sum(histogram, share):
    lengths, counts = np.array(list(histogram), np.int64), np.array(list(histogram.values()), np.int64)
    budget = int(share * (lengths * counts).sum())
    take = fit_counts(lengths, counts, budget)
    assert (take >= 0).all() and (take <= counts).all()
    reachable = {0}
    fixed = np.floor(counts * (budget / (lengths * counts).sum())).astype(int)
    for length, free in zip(lengths, counts - fixed):
        reachable |= {t + int(length) * k for t in reachable for k in range(free + 1)}
    base = int((lengths * fixed).sum())
    assert int((lengths * take).sum()) == max(base + t for t in reachable if base + t <= budget)
