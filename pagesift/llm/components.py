"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators.ranking import stored


def _attached(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``low``, the smallest of a and its neighbours."""
    lowest = edges.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    return edges.join(lowest, edges["a"] == lowest["centre"]).withColumn("low", F.least("a", "low")).drop("centre")


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``edges (a, b)`` but the smallest of each component.

    ``component`` is the smallest vertex reachable.  Two steps alternate until
    nothing moves.  First every vertex ties its larger neighbours to the
    smallest vertex it knows, then itself and its smaller ones.  Both keep
    the components and make their paths shorter, so few passes suffice, and no
    vertex's neighbours are ever gathered.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    seen = None
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _attached(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _attached(larger)
        edges = stored(smaller.select("a", F.col("low").alias("b"))
                       .unionByName(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "edges")
