"""How the filters of a corpus overlap: what each removes, in any order and beside any others."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from pagesift.operators.ranking import stored

# A: short, B: repetitive, C: many capitals, D: signs of markup, E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes of UTF-8 that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits in the order of FILTERS."""
    words = text.split()
    characters = len(text.translate(None, CONTINUING))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
            | (len(text.translate(None, SIGNS)) < len(text)) << 3)


MEASURED = StructType([StructField("failed", IntegerType()), StructField("digest", BinaryType())])


@F.pandas_udf(MEASURED)
def _measured(texts: pd.Series) -> pd.DataFrame:
    texts = [bytes(t or b"") for t in texts]
    return pd.DataFrame({"failed": [failed_filters(t) for t in texts],
                         "digest": [hashlib.sha256(t).digest() for t in texts]}, columns=["failed", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents, good ones and toxic ones for each set of failed filters.

    Texts are read once and only their digests shuffled.  Equal texts are counted
    by language and label before they meet, so a text that a third of all
    documents share is a few rows by then.
    """
    measured = stored(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _measured(F.col("text").cast("binary")).alias("m"))
        .select("doc_id", "part", "m.*"), "failed_filters")
    marks = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled_id"))
             .agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name)
                    for c, name in (("quality", "good"), ("toxic", "toxic"))]))
    known = measured.where("doc_id IS NOT NULL").join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
    rows = known.drop("labelled_id").unionByName(measured.where("doc_id IS NULL"), allowMissingColumns=True).fillna(0, ["good", "toxic"])
    keys = ["digest", "part", "failed", "good", "toxic"]
    groups = (rows.groupBy(*keys, "doc_id").agg(F.count("*").alias("n")).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnumbered"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))  # one row per language and label
    original = F.col("unnumbered") + F.when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("failed"), original.alias("n")),
                    F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - original).alias("n")))
    return (groups.select("part", "good", "toxic", split.alias("split")).select("part", "good", "toxic", F.inline("split"))
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                           F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def surviving(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` under every set of filters.

    Row ``s`` of ``cells`` counts what fails exactly the filters in the bits of
    ``s``; row ``s`` of the result what passes all of them.  The walk visits the
    sets in Gray-code order, so each step turns one filter on or off.  A cell
    leaves when the first of its filters goes on and returns when the last goes off.
    """
    active, left, on = [0] * len(cells), cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for step in range(1, len(cells)):
        switch = step & -step
        on ^= switch
        for cell in range(len(cells)):
            if cell & switch:
                was_active = active[cell] > 0
                active[cell] += 1 if on & switch else -1
                if was_active != (active[cell] > 0):
                    left = left + cells[cell] if was_active else left - cells[cell]
        states[on] = left
    return states


def interactions(cells: np.ndarray, filters: Sequence[str] = FILTERS) -> list[tuple]:
    """``filter_order, step`` and COUNTS for every order of ``filters``.

    ``cells`` has the columns all, good and toxic; see `surviving`.
    """
    states = surviving(cells)
    bit = {name: 1 << i for i, name in enumerate(filters)}
    fails = {name: int(sum(cells[s][0] for s in range(len(cells)) if s & bit[name])) for name in filters}
    steps, shares = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        on = 0
        for step, name in enumerate(order, 1):
            lost = (states[on] - states[on | bit[name]]).tolist()
            on |= bit[name]
            shares[name] += lost[0]
            steps.append(("".join(order), step, name, int(states[on][0]), lost))
    return [(order, step, kept, lost[0], fails[name] - lost[0], int(cells[bit[name]][0]), lost[1], lost[2], shares[name])
            for order, step, name, kept, lost in steps]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language and order of the five filters, what every step keeps, removes and loses.

    ``removed`` counts the documents that a step takes away, ``redundant`` those
    that fail its filter but were gone, ``unique_fails`` those that fail nothing
    else.  ``good_lost`` and ``toxic_lost`` are the removed ones labelled so, and
    ``shapley`` sums the filter's ``removed`` over all orders.

    NULL texts are empty.  Documents without a language form the part ``""``.  A
    document is a copy if a smaller ``doc_id`` has its text; one without a
    ``doc_id`` never is and has no labels.  Rows that repeat a ``doc_id`` count
    one by one, and repeated labels hold if any of them does.  An empty table
    gives no rows.
    """
    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(FILTERS), 3), np.int64)
        table[cells["failed"]] = cells[["n", "good", "toxic"]]
        rows = pd.DataFrame(interactions(table), columns=["filter_order", "step", *COUNTS])
        rows.insert(0, "part", cells["part"].iloc[0])
        return rows

    return failure_cells(docs, labels).groupBy("part").applyInPandas(audit, AUDIT)  # at most 32 cells a part
