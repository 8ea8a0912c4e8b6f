"""Jobs over the labelled scans against their expected-result SQL, and exact ids over many rows."""

import pytest
from pyspark.sql import functions as F

from pagesift.operators import ingest
from pagesift.plans import scans
from tests.compare import assert_same

CASES = [
    (scans.number_within_split, scans.NUMBER_WITHIN_SPLIT_SQL),
    (scans.cap_per_split, scans.CAP_PER_SPLIT_SQL),
    (scans.cap_per_split_100, scans.CAP_PER_SPLIT_100_SQL),
    (scans.fit_image_sizes, scans.FIT_IMAGE_SIZES_SQL),
    (scans.storage_paths, scans.STORAGE_PATHS_SQL),
    (scans.inspect_dataset_splits, scans.INSPECT_DATASET_SPLITS_SQL),
    (scans.payload_gate, scans.PAYLOAD_GATE_SQL),
    (scans.payload_gate_4000, scans.PAYLOAD_GATE_4000_SQL),
    (scans.class_folder_layout, scans.CLASS_FOLDER_LAYOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_are_gapless_whether_or_not_exchanges_are_reused(spark, reuse):
    rows = spark.range(2_000_000).select(
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), F.xxhash64("id").alias("row_pos"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = ingest.record_ids(rows).groupBy("split").agg(
            F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(map(tuple, got)) == [("test", 400_000, 400_000, 0, 399_999), ("train", 1_600_000, 1_600_000, 0, 1_599_999)]
