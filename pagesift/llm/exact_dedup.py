"""Exact de-duplication by a tree merge of sorted digest runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators.ranking import stored

FAN_IN = 16
MERGE_ROWS = 1 << 18

PIECES = "run long, digest_range long, digests binary, ranks binary, places binary, sizes binary"
SHARED = "shared_sha256 binary, keep_id long, keep_place long, group_size long"
NO_ID = np.iinfo(np.int64).min


class Entries(NamedTuple):
    """One entry per text, in the order of the digests.

    ``ranks`` holds the kept ``doc_id``, turned so that the greatest stays;
    ``places`` its row, as a negative number where the ``doc_id`` is NULL.
    """

    digests: np.ndarray
    ranks: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the text, in UTF-8 with only A-Z lower-cased; NULL counts as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes the ASCII letters alone
            hashes = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())],
                                             names=["doc_id", "sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(digest, "doc_id long, sha256 binary"))


def merge_entries(pieces: list[Entries]) -> Entries:
    """Merge sorted pieces into one; entries become one only if all 256 bits agree."""
    digests, ranks, places, sizes = (np.concatenate(column) for column in zip(*pieces, strict=True))
    order = np.argsort(digests, kind="stable")  # timsort: finds the sorted pieces and merges them
    digests, ranks, places, sizes = digests[order], ranks[order], places[order], sizes[order]
    first = np.flatnonzero(np.concatenate([[True], digests[1:] != digests[:-1]]))
    best = np.maximum.reduceat(ranks, first)
    wins = ranks == np.repeat(best, np.diff(np.append(first, len(ranks))))
    return Entries(digests[first], best, np.maximum.reduceat(np.where(wins, places, NO_ID), first),
                   np.add.reduceat(sizes, first))


def cut(run: int, entries: Entries, n_ranges: int) -> pa.RecordBatch:
    """A sorted run as one row for each of ``n_ranges`` equal ranges of digests that it reaches."""
    leading = entries.digests.view(">u4")[::8].astype(np.uint64)
    ranges = (leading * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))
    parts = [[part.tobytes() for part in np.split(column, first[1:])] for column in entries]
    return pa.RecordBatch.from_arrays(
        [pa.array([run] * len(first), pa.int64()), pa.array(ranges[first]), *[pa.array(p, pa.binary()) for p in parts]],
        names=["run", "digest_range", "digests", "ranks", "places", "sizes"])


def sorted_runs(digests: DataFrame, largest: bool, fan_in: int, n_ranges: int) -> DataFrame:
    """The first runs: each batch of a partition gives one sorted piece of that partition's run."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, no_id = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            places = batch.column(2).to_numpy()
            entries = Entries(np.frombuffer(b"".join(batch.column(1).to_pylist()), "S32"),
                              np.where(no_id, NO_ID, ids if largest else ~ids), np.where(no_id, ~places, places),
                              np.ones(len(ids), np.int64))
            yield cut(int(places[0] >> 33) // fan_in, merge_entries([entries]), n_ranges)

    return digests.select("doc_id", "sha256", "place").mapInArrow(sort, PIECES)


def merging(largest: bool, fan_in: int, n_ranges: int | None) -> Callable[[pa.Table], pa.Table]:
    """Merge the pieces of neighbouring runs in one range of digests.

    The result is cut into ``n_ranges`` for the next round.  After the last
    round, ``None``, it is a table of the texts that several documents share.
    """
    def merge(pieces: pa.Table) -> pa.Table:
        columns = [pieces.column(name).to_pylist() for name in ("digests", "ranks", "places", "sizes")]
        merged = merge_entries([Entries(np.frombuffer(d, "S32"), *(np.frombuffer(n, np.int64) for n in numbers))
                                for d, *numbers in zip(*columns, strict=True)])
        if n_ranges is not None:
            return pa.Table.from_batches([cut(pieces.column("run")[0].as_py() // fan_in, merged, n_ranges)])
        digests, ranks, places, sizes = (column[merged.sizes > 1] for column in merged)
        whole = digests.tobytes()
        return pa.table({
            "shared_sha256": pa.array([whole[i:i + 32] for i in range(0, len(whole), 32)], pa.binary()),
            "keep_id": pa.array(ranks if largest else ~ranks, mask=places < 0),
            "keep_place": pa.array(np.where(places < 0, ~places, places)), "group_size": pa.array(sizes)})

    return merge


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = FAN_IN,
                     merge_rows: int = MERGE_ROWS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Every partition sorts its digests into a run with one entry per text: how
    many documents share it, and the identifier to keep.  Runs then meet in
    rounds.  In each round ``fan_in`` neighbouring runs merge into one; entries
    merge only when all 256 bits agree, and the kept identifier is carried on.

    Runs travel in pieces, one for each range of digests.  Each round makes runs
    ``fan_in`` times as long and ranges ``fan_in`` times as narrow, so a task
    merges about ``merge_rows`` entries in the last round as in the first.  A
    text copied into a third of all documents is one entry per piece.

    Result: ``doc_id, keep_id, group_size, kept, text_sha256``.  ``keep`` is
    "largest" or "smallest" (``doc_id``).  NULL and empty texts are equal.  Rows
    that repeat a ``doc_id`` count as rows of their own, and exactly one row of
    a group is kept.  A NULL ``doc_id`` stays only if its group has no other.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    largest = keep == "largest"
    digests = stored(text_digests(docs).withColumn("place", F.monotonically_increasing_id()), "digests")
    last_run, longest = (digests.groupBy(F.shiftright("place", 33).alias("run")).count()
                         .agg(F.max("run"), F.max("count")).first())
    n_runs, n_ranges = (last_run or 0) + 1, -(-fan_in * (longest or 1) // merge_rows)
    runs = sorted_runs(digests, largest, fan_in, n_ranges)
    while n_runs > fan_in:
        n_runs, n_ranges = -(-n_runs // fan_in), n_ranges * fan_in
        runs = runs.groupBy("run", "digest_range").applyInArrow(merging(largest, fan_in, n_ranges), PIECES)
    # a text with one document needs no look-up
    shared = stored(runs.groupBy("run", "digest_range").applyInArrow(merging(largest, fan_in, None), SHARED), "merged")
    return (digests.join(shared, digests["sha256"] == shared["shared_sha256"], "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_place", "place") == F.col("place")).alias("kept"),
                    F.lower(F.hex("sha256")).alias("text_sha256")))
