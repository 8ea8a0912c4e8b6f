"""Property tests: random inputs checked against plain-Python statements of each rule."""

import hashlib
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagesift.functions import paths, text, wire
from pagesift.operators import catalogue, cleaning, features

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

SAFE_CHARS = st.sampled_from(list("abcXYZ éÉßΣσ_-.,;:!?0123²１\n\t 　\x0b\x1c"))


@SETTINGS
@given(st.lists(st.binary(max_size=64), min_size=1, max_size=8))
def test_bytes_survive_the_wire(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "id long, image binary")
    msg = wire.encode_image_message("id", F.lit("train"), F.lit(3), F.lit("news article"), F.lit(10), F.lit(20), "image")
    decoded = wire.image_message_fields("msg")
    rows = wire.with_parsed_json(df.withColumn("msg", msg), "msg").select("id", decoded["content"].alias("c"), decoded["valid"].alias("v")).collect()
    assert all(bytes(r.c) == blobs[r.id] and r.v for r in rows)


@SETTINGS
@given(st.lists(st.tuples(
    st.sampled_from(["train", "test", "validation"]),
    st.text(alphabet=st.sampled_from(list("abcXYZé _")), min_size=1, max_size=12),
    st.integers(min_value=0, max_value=2**31 - 1),
    st.integers(min_value=0, max_value=2**40)), min_size=1, max_size=6))
def test_paths_parse_back(spark, records):
    df = spark.createDataFrame(records, "split string, category string, label int, id long")
    built = df.select("split", "category", "label", paths.storage_path("split", "category", "label", "id", "/r").alias("path"))
    parsed = catalogue.build_manifest(built, "/r").collect()
    for (split, cat, label, _), r in zip(records, parsed):
        assert (r.split, r.category, r.label) == (split, cat.lower().replace(" ", "_"), label)


@SETTINGS
@given(st.lists(st.text(alphabet=SAFE_CHARS, max_size=40), min_size=1, max_size=6))
def test_text_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", text.normalize_text("t").alias("n"), text.snippet(text.strip_ws("t"), 5).alias("s"),
                     text.is_blank("t").alias("b")).collect()
    for r in rows:
        t = texts[r.i]
        stripped = t.strip()
        assert r.n == stripped.replace("\n", " ")
        assert r.s == (stripped if len(stripped) <= 5 else stripped[:5] + "...")
        assert r.b == (stripped == "")


@SETTINGS
@given(st.lists(st.text(max_size=20), min_size=1, max_size=10))
def test_folds_are_seeded_md5_buckets(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "image_path string")
    got = [r.fold for r in cleaning.assign_folds(df).collect()]
    want = [1 + int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 5 for k in keys]
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab cd ef\n")), max_size=30), min_size=2, max_size=6))
def test_tfidf_rows_have_unit_norm(spark, docs):
    df = features.with_tokens(spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)],
                                                    "image_path string, ocr_text string"))
    idf = features.fit_idf(features.fit_vocabulary(df, 3), len(docs))
    norms = Counter()
    for r in features.tfidf_long(df, idf, ["image_path"]).collect():
        norms[r.image_path] += r.weight ** 2
    assert all(math.isclose(v, 1.0) for v in norms.values())
