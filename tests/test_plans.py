"""Physical plans: pruning, pushdown, JVM-only column functions and no cartesian products."""

import pytest

from pagesift.functions import paths, text, wire
from pagesift.functions.images import fit_within
from pagesift.operators import catalogue, cleaning
from pagesift.plans import gold, scans, text_features, topic, uploads
from pagesift.sources.tables import read_table


def plan(df) -> str:
    """The physical plan as printed by ``explain()``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_catalogue_reads_no_content(spark, sf001):
    listing = read_table(spark, sf001, "raw_files").select("path")
    p = plan(catalogue.build_manifest(listing, "hdfs://namenode-a:9000/data/raw/scans"))
    assert "ReadSchema: struct<path:string>" in p


def test_split_filter_reaches_scan(spark, sf001):
    p = plan(cleaning.usable(gold.gold(spark, sf001), "train").select("image_path"))
    assert "EqualTo(split,train)" in p


def test_column_functions_stay_in_jvm(spark, sf001):
    df = wire.with_parsed_json(read_table(spark, sf001, "raw_files"), "content")
    cat, label = paths.class_from_path("path")
    fields = wire.image_message_fields("content")
    w, h = fit_within("length", "length")
    out = df.select(
        paths.split_from_path("path", "/r"), cat, label, paths.category_slug("path"), paths.file_name("path"),
        paths.resolve_local_path("path", "/srv"), paths.storage_path("path", "path", "length", "length"),
        text.normalize_text(text.decode_utf8("content")), text.snippet("path"), text.tokenize("path"), w, h,
        wire.to_wire("content"), fields["valid"],
    )
    p = plan(out)
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


@pytest.mark.parametrize("job", [
    gold.majority_class_baseline, gold.class_balance_by_split, text_features.tfidf_features,
    text_features.out_of_vocabulary_docs, topic.landed_folder_counts, scans.class_folder_layout,
    uploads.resolve_inbound_paths, scans.number_within_split,
], ids=lambda f: f.__name__)
def test_no_cartesian_products(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_capped_ids_limit_before_shuffle(spark, sf001):
    p = plan(scans.cap_per_split(spark, sf001, 2))
    assert p.count("WindowGroupLimit") == 2  # partial (before the exchange) and final
