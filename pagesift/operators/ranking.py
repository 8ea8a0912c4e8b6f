"""Stored intermediate tables and exact ranks that no single key can slow down."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.session import new_run_dir


_PASSING: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what `stored` writes inside the block when the block ends, also after an error.

    Write the result before that, as its frame may still read those tables; one
    stored with ``keep`` stays.  Without such a block stored tables are left in
    place, because nobody knows who reads them.
    """
    folders: list[str] = []
    token = _PASSING.set(folders)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write a frame as Parquet in the shared work folder and read it back.

    This cuts the lineage at a table that every executor sees, so a lost
    executor costs its own tasks only, and later uses don't compute it again.
    ``keep`` it beyond the end of `temporary_tables`.
    """
    folder, passing = new_run_dir(df.sparkSession, "stored"), _PASSING.get()
    if passing is not None and not keep:
        passing.append(folder)
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Join condition: equal column by column, NULL matching NULL."""
    condition = F.lit(True)
    for a, b in zip(left, right, strict=True):
        condition &= a.eqNullSafe(b)
    return condition


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add each row's position, from 0, among the rows with its ``keys`` by ``order``.

    The rows are range-partitioned by keys *and* order, so a key that holds most
    of the rows is spread over many tasks.  A row's rank is its place in its own
    slice plus what earlier slices hold of its key.  The slices are stored before
    they are counted, so places and counts always come from the same cut.
    ``df`` should be cheap to read: range partitioning reads its input twice.
    """
    by = [*keys, *order]
    slices = stored(
        df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_place", 33)), "sorted")
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        slices.groupBy("_slice", *keys).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(*[F.col(c).alias(f"_block_{i}") for i, c in enumerate(["_slice", *keys])], "_first", "_before"))
    on = same([slices[c] for c in ["_slice", *keys]], [blocks[f"_block_{i}"] for i in range(len(keys) + 1)])
    return (slices.join(blocks, on)
            .select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias(name)))
