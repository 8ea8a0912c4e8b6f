"""Sharding along a Hilbert curve through several metadata dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pagesift.operators.ranking import ranked, same, stored

N_SHARDS = 40
BITS = 4
DIMENSIONS = ("lang", "source", "size")
ROW_BYTES = 16


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers (rows x dimensions, ``bits`` bits each)."""
    cells = axes.astype(np.int64).T.copy()
    # From the highest bit down, undo the turns and reflections of the sub-cubes.
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(cells)):
            inside = (cells[i] & bit) != 0
            swap = np.where(inside, 0, (cells[0] ^ cells[i]) & low)
            cells[0] ^= np.where(inside, low, swap)
            cells[i] ^= swap
        bit >>= 1
    # Gray-code the cells, then weave their bits together.
    for i in range(1, len(cells)):
        cells[i] ^= cells[i - 1]
    turn, bit = np.zeros_like(cells[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(cells[-1] & bit, bit - 1, 0)
        bit >>= 1
    cells ^= turn
    index = np.zeros_like(cells[0])
    for b in reversed(range(bits)):
        for axis in cells:
            index = index << 1 | (axis >> b & 1)
    return index


def _numeric_cell(df: DataFrame, name: str, cells: int) -> Column:
    """Cell by approximate quantiles of all rows, so that each holds about as many."""
    cuts = df.select(F.percentile_approx(name, [i / cells for i in range(1, cells)], 10_000)).first()[0] or []
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < F.col(name)))
                      if cuts else F.lit(0), F.lit(0))


def with_cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> DataFrame:
    """Add ``cell_0 ..``: each dimension cut into ``2 ** bits`` cells that keep its order.

    Numbers are cut at quantiles, other values at equal steps of their sorted
    distinct values.  NULL falls into the first cell.
    """
    cells = 1 << bits
    for i, name in enumerate(dimensions):
        if isinstance(df.schema[name].dataType, NumericType):
            df = df.withColumn(f"cell_{i}", _numeric_cell(df, name, cells).cast("int"))
            continue
        values = stored(df.select(F.col(name).alias("value")).distinct(), "values")
        step = F.floor(F.col("position") * cells / F.lit(max(1, values.count())))
        steps = ranked(values, [], ["value"], "position").select("value", step.cast("int").alias(f"cell_{i}"))
        df = df.join(steps, same([df[name]], [steps["value"]])).drop("value")
    return df


def hilbert_shards(docs: DataFrame, n_shards: int = N_SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                   bits: int = BITS) -> DataFrame:
    """Cut the documents, in Hilbert order of their metadata, into shards of equal row counts.

    Neighbours on the curve are near in every dimension, so each shard covers a
    small range of all of them, and a reader that filters on any one can skip
    most shards by their minimum and maximum.  ``dimensions`` are columns of
    ``docs`` or "size", the bytes a row takes: its text in UTF-8 and 16 more.
    Texts are read once and never shuffled.

    Result: ``doc_id, size, text_crc32, curve, shard, slot``; row counts of
    shards differ by one at most and ``slot`` is the place in the shard, from 0.
    A NULL text is empty.  Rows that repeat a ``doc_id`` are placed one by one.
    With fewer rows than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    own = [c for c in dimensions if c != "size"]
    rows = stored(docs.select("doc_id", *own, (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")), "metadata")

    @F.pandas_udf("long")
    def curve(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(axes), bits))

    cells = [f"cell_{i}" for i in range(len(dimensions))]
    placed = stored(with_cells(rows, dimensions, bits).select("doc_id", "size", "text_crc32",
                                                             curve(*cells).alias("curve")), "curve")
    total = max(1, placed.count())
    shard = F.floor(F.col("rank") * n_shards / F.lit(total))
    first = F.ceil(F.col("shard") * F.lit(total) / n_shards)
    return (ranked(placed, [], ["curve", "doc_id", "text_crc32"]).withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("rank") - first).cast("long")).drop("rank"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, rows in curve order; ``doc_id`` must not repeat."""
    places = shards.select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    n = shards.agg(F.max("shard")).first()[0]
    (docs.join(places, docs["doc_id"].eqNullSafe(places["placed_id"])).drop("placed_id")
     .repartition((n or 0) + 1, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
