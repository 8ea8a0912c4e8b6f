"""Stages that pass documents on keep every column, whatever its name."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagesift.llm import line_dedup, mixing, near_dedup, quality
from tests.llm.tables import documents, rows


def _inner_names():
    """Every name that the modules of the stages put in quotes."""
    names = set()
    for module in (line_dedup, mixing, near_dedup, quality):
        names |= set(re.findall(r"[\"' .,(]([a-z_][a-z_0-9]*)[\"',]", Path(module.__file__).read_text()))
    return sorted(names - {"doc_id", "text", "lang", "source", "n_chars"})[:400]


@pytest.mark.parametrize("stage", ["good_documents", "without_repeated_lines", "one_of_each_group", "mixed_documents"])
def test_other_columns_come_through_unchanged(spark, stage):
    docs, names = documents(spark, rows(40)), [*_inner_names(), "with.dot", "other_columns"]
    assert {"labelled_id", "kept", "measured", "repeat_runs", "near_dedup_key", "mixed_copies", "mixed_text"} <= set(names)
    wide = docs.select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in names])
    labels = spark.createDataFrame([(r[0], i % 2, 0) for i, r in enumerate(rows(40))], "doc_id long, quality int, toxic int")
    run = {"good_documents": lambda d: quality.good_documents(d, labels), "mixed_documents": mixing.mixed_documents,
           "without_repeated_lines": line_dedup.without_repeated_lines, "one_of_each_group": near_dedup.one_of_each_group}[stage]
    plain, result = run(docs), run(wide)
    assert result.columns == wide.columns
    found = result.collect()
    assert sorted(tuple(r)[:5] for r in found if r[1]) == sorted(tuple(r) for r in plain.collect() if r[1])
    assert all(r[n] == f"{n} {r['doc_id']}" for r in found for n in names)
