"""Gold-table reports and text features against their expected-result SQL."""

import pytest

from pagesift.plans import gold, text_features, uploads
from tests.compare import assert_same

CASES = [
    (gold.cleaning_audit, gold.CLEANING_AUDIT_SQL),
    (gold.label_dictionary, gold.LABEL_DICTIONARY_SQL),
    (gold.class_balance_by_split, gold.CLASS_BALANCE_BY_SPLIT_SQL),
    (gold.extraction_failure_rate_by_class, gold.EXTRACTION_FAILURE_RATE_BY_CLASS_SQL),
    (gold.preview_gold, gold.PREVIEW_GOLD_SQL),
    (gold.sample_gold, gold.SAMPLE_GOLD_SQL),
    (gold.assign_folds, gold.ASSIGN_FOLDS_SQL),
    (gold.majority_class_baseline, gold.MAJORITY_CLASS_BASELINE_SQL),
    (gold.gold_path_conflicts, gold.GOLD_PATH_CONFLICTS_SQL),
    (gold.split_leakage_audit, gold.SPLIT_LEAKAGE_AUDIT_SQL),
    (text_features.tokenize_gold, text_features.TOKENIZE_GOLD_SQL),
    (text_features.fit_vocabulary, text_features.FIT_VOCABULARY_SQL),
    (text_features.fit_idf, text_features.FIT_IDF_SQL),
    (text_features.tfidf_features, text_features.TFIDF_FEATURES_SQL),
    (text_features.feature_shape, text_features.FEATURE_SHAPE_SQL),
    (text_features.out_of_vocabulary_docs, text_features.OUT_OF_VOCABULARY_DOCS_SQL),
    (text_features.characteristic_terms_by_class, text_features.CHARACTERISTIC_TERMS_BY_CLASS_SQL),
    (uploads.recover_missed_uploads, uploads.RECOVER_MISSED_UPLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
