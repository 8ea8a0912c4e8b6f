"""Approximate queries checked against exact answers within their allowed error."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagesift.operators import cleaning, features
from pagesift.operators import topic as topic_ops
from pagesift.plans import gold, text_features, topic
from pagesift.sources.tables import read_table


def rank_ok(value, values, q):
    """An actual value whose rank lies within 0.01 n of q n."""
    values = sorted(values)
    n = len(values)
    if value not in values:
        return False
    lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_vocabulary_size_within_3_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    toks = text_features._clean_docs(spark, tables_dir).select("split", F.explode("tokens").alias("t"))
    exact = {r.split: r.n for r in toks.groupBy("split").agg(F.count_distinct("t").alias("n")).collect()}
    got = {r.split: r.n_terms for r in text_features.approx_vocabulary_size(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.03 * exact[s] for s in exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_paths_within_5_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    valid = topic_ops.valid_records(topic_ops.decode_image_messages(read_table(spark, tables_dir, "image_topic")))
    exact = {r.split: r.n for r in valid.groupBy("split").agg(F.count_distinct("path").alias("n")).collect()}
    for r in topic.approx_distinct_landed_paths(spark, tables_dir).collect():
        assert abs(r.n_paths - exact.get(r.split, 0)) <= 0.05 * exact.get(r.split, 0)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quantiles_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lengths = defaultdict(list)
    for r in cleaning.drop_blank_text(gold.gold(spark, tables_dir)).filter("label IS NOT NULL").select(
            "label", F.length("ocr_text").alias("n")).collect():
        lengths[r.label].append(r.n)
    for r in gold.text_length_quantiles(spark, tables_dir).collect():
        assert rank_ok(r.p50, lengths[r.label], 0.5) and rank_ok(r.p90, lengths[r.label], 0.9)
    sizes = defaultdict(list)
    valid = topic_ops.valid_records(topic_ops.decode_image_messages(read_table(spark, tables_dir, "image_topic")))
    for r in valid.select("split", "n_bytes").collect():
        sizes[r.split].append(r.n_bytes)
    for r in topic.topic_payload_size_quantiles(spark, tables_dir).collect():
        assert all(rank_ok(v, sizes[r.split], q) for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_frequent_terms_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    toks = text_features.tokenize_gold(spark, tables_dir).select(F.explode("tokens").alias("t")).collect()
    exact = Counter(r.t for r in toks)
    n = sum(exact.values())
    got = {r.term: r.est_count for r in text_features.approx_frequent_terms(spark, tables_dir).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[t] >= 0.0008 * n and abs(c - exact[t]) <= 0.0002 * n for t, c in got.items())


def test_a_split_without_tokens_is_reported(spark):
    docs = spark.createDataFrame([("train", ["a", "b", "a"]), ("test", []), ("validation", None)], "split string, tokens array<string>")
    got = {r.split: r.n_terms for r in features.approx_distinct_terms(docs, "split").collect()}
    assert got == {"train": 2, "test": 0, "validation": 0}
