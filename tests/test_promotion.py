"""A retrained model replaces the one in use only if it is better."""

import random

import pytest

from pagesift.operators import model as clf
from pagesift.plans import promotion

PAGES = "label int, category string, ocr_text string"


def _pages(spark, swapped=0):
    """Pages made up for the test; the first ``swapped`` have the wrong class."""
    rows = [(i % 2, "ab"[i % 2], f"{'letter dear' if i % 2 else 'budget total'} word{i % 7}") for i in range(40)]
    return spark.createDataFrame([(1 - c if i < swapped else c, n, t) for i, (c, n, t) in enumerate(rows)], PAGES)


def test_only_a_better_model_goes_into_use(spark, tmp_path):
    store, quick = str(tmp_path / "in_use"), clf.ClassifierSettings(num_trees=3, num_classes=2)
    names = _pages(spark).select("label", "category").distinct()

    def promote(train):
        return {r.model: r for r in promotion.promote_if_better(train, _pages(spark), names, store, quick).collect()}

    first = promote(_pages(spark, 40))  # nothing is in use yet, so even a bad model is taken
    assert first.keys() == {"candidate"} and first["candidate"].in_use and first["candidate"].n_correct == 0
    better = promote(_pages(spark))
    assert (better["current"].in_use, better["candidate"].in_use, better["candidate"].accuracy) == (False, True, 1.0)
    tie = promote(_pages(spark).limit(39))
    assert tie["current"].in_use and not tie["candidate"].in_use
    assert promotion.model_in_use(spark, store)[2] == 40
