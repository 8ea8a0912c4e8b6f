"""Partition sizing helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame with fewer partitions than the cluster has cores.

    A small Parquet file is one row group and so one scan task; CPU-heavy work
    (tree fitting, image codecs, text extraction) on it would use one core.
    Inputs that already have enough partitions are left alone, so at scale this
    adds no shuffle.
    """
    if df.isStreaming:
        return df  # micro-batches are sized by the source's trigger limits
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df._jdf.inputFiles()) >= target:
        return df
    return df.repartition(target)


def split_rows(df: DataFrame, partitions: int) -> DataFrame:
    """Deal the rows evenly over at least so many partitions; a frame that has them is left alone."""
    return df if df.rdd.getNumPartitions() >= partitions else df.repartition(partitions)
