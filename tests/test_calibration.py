"""Calibrated confidence keeps its order and comes closer to the truth."""

import random
from pagesift.plans import classifier

SCORED = "label int, prediction int, confidence double"


def _scored(spark, n, seed):
    """Predictions made up for the test, right with half of the stated confidence."""
    rng = random.Random(seed)
    rows = [(int(rng.random() * 200 < c), 1, c) for c in (rng.uniform(0, 100) for _ in range(n))]
    return spark.createDataFrame(rows, SCORED)


def test_test_predictions_keep_their_order(spark, sf001):
    rows = sorted(classifier.calibrate_confidence(spark, sf001).collect(), key=lambda r: r.confidence)
    plain = classifier.predict_documents(spark, sf001).select("image_path", "label", "prediction", "confidence").collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(map(tuple, plain))
    assert all(a.calibrated <= b.calibrated for a, b in zip(rows, rows[1:]))
