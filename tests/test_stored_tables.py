import os

import pytest
from pyspark.sql import functions as F

from pagesift.operators.ranking import ranked, stored, temporary_tables


def folder(df):
    return os.path.dirname(os.path.dirname(df.inputFiles()[0].removeprefix("file://")))


def test_only_tables_stored_inside_the_block_and_not_kept_are_removed(spark):
    before = stored(spark.range(5), "before")
    with temporary_tables(spark):
        passing = stored(spark.range(50).withColumn("k", F.col("id") % 3), "passing")
        gone = folder(passing)
        with temporary_tables(spark):
            inner = folder(stored(spark.range(2), "inner"))
        assert not os.path.exists(inner) and os.path.exists(gone)
        result = stored(ranked(passing, ["k"], ["id"]), "result", keep=True)
    assert not os.path.exists(gone) and os.path.exists(folder(before))
    assert sorted(map(tuple, result.collect())) == [(i, i % 3, i // 3) for i in range(50)]
    assert os.path.exists(folder(stored(before, "after")))


def test_an_error_inside_the_block_still_removes_them(spark):
    with pytest.raises(RuntimeError, match="stop"):
        with temporary_tables(spark):
            gone = folder(stored(spark.range(5), "passing"))
            raise RuntimeError("stop")
    assert not os.path.exists(gone)
