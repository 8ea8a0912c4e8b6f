"""Near-duplicate detection with SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.llm.components import connected_components
from pagesift.llm.words import carrying_others, text_key
from pagesift.operators.ranking import same, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_ROWS = 20_000
_LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' hashes have it.

    Only A-Z are lower-cased.  A text with fewer words than a shingle has one
    shingle, all its words; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], np.uint64)
    # Bit k of all eight bytes is counted at once: 255 rows fit into eight one-byte counters.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    fingerprint = 0
    for k in range(8):
        lanes = ((padded >> np.uint64(k)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            fingerprint |= 1 << (8 * int(byte) + k)
    return fingerprint


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, with_key: bool = False) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit number; NULL counts as a text without words.

    ``with_key`` adds the text's ``text_key``.
    """
    key = [text_key("text")] if with_key else []
    names = ["doc_id", "fingerprint", "text_key"][:2 + len(key)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t or b"", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]], names=names)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *key)
            .mapInArrow(mark, "doc_id long, fingerprint long" + (", text_key string" if with_key else "")))


class Trees:
    """One BK-tree for each shard of distinct fingerprints, held in flat arrays.

    The first row of a shard is its root.  A node has at most one child at each
    Hamming distance; the rows at that distance from the node all lie below that
    child.  ``edges`` sorts ``node * 65 + distance`` and ``child`` has the nodes.
    """

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        self.values = values
        _, first, which = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = first[which]
        rows = np.setdiff1d(np.arange(len(values)), first)
        above, edges, child = self.roots[rows], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(rows):
            edge = above * 65 + np.bitwise_count(values[rows] ^ values[above])
            keys, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            child.append(rows[first])
            below = np.ones(len(rows), bool)
            below[first] = False
            above, rows = rows[first][which][below], rows[below]
        order = np.argsort(np.concatenate(edges), kind="stable")
        self.edges, self.child = np.concatenate(edges)[order], np.concatenate(child)[order]

    def within(self, radius: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of one shard at most ``radius`` bits apart, in batches.

        From a node at distance d, only edges from d - radius to d + radius can
        lead to a match.
        """
        waiting = [(np.arange(len(self.values)), self.roots)]
        while waiting:
            query, node = waiting.pop()
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 1), "left")
            width = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right") - low
            ends = np.cumsum(width)
            for start in range(0, int(ends[-1]) if len(ends) else 0, most):
                slots = np.arange(start, min(start + most, int(ends[-1])))
                pair = np.searchsorted(ends, slots, "right")
                waiting.append((query[pair], self.child[low[pair] + slots - (ends - width)[pair]]))


def linked(values: np.ndarray, shards: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the smallest row it is linked to through its shard."""
    lowest = np.arange(len(values))
    for a, b in Trees(values, shards).within(radius):
        while True:
            a, b = lowest[a], lowest[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
            while (up := lowest[lowest]).tobytes() != lowest.tobytes():
                lowest = up
    return lowest


def _block_masks(radius: int, levels: int) -> list[list[int]]:
    """Bits that make a shard's key, by level.

    Two fingerprints that differ in ``radius`` bits agree on one of radius + 1
    blocks.  The bits outside that block can be cut the same way for the next
    level, whose keys are finer.
    """
    masks, level = [], [0]
    for _ in range(levels):
        finer = []
        for fixed in level:
            free = [b for b in range(64) if not fixed >> b & 1]
            for part in np.array_split(free, radius + 1):
                finer.append(fixed | sum(1 << int(b) for b in part))
        masks.append(level := finer)
    return masks


def near_links(distinct: DataFrame, radius: int = MAX_BITS, shard_rows: int = SHARD_ROWS, levels: int = 3) -> DataFrame:
    """Links ``a > b`` that connect all distinct fingerprints within ``radius`` bits of each other.

    Every fingerprint goes to one shard per block of bits; near ones meet in at
    least one.  A shard with over ``shard_rows`` rows is cut again by the bits
    that its key leaves open.  Each shard builds its BK-tree where its rows are
    and gives one link per connected row, not all pairs.
    """
    ready, rows = None, distinct.select("fingerprint", F.lit(0).alias("path"))
    for level, masks in enumerate(_block_masks(radius, levels)):
        table = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
        rows = rows.select("fingerprint", F.explode(F.sequence(
            F.col("path") * (radius + 1), F.col("path") * (radius + 1) + radius)).alias("path"))
        rows = stored(rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.get(table, F.col("path")))), "shards")
        large = (rows.groupBy("path", "part").count().where(F.col("count") > shard_rows)
                 .select(F.col("path").alias("large_path"), F.col("part").alias("large_part")))
        if level + 1 < levels:
            large = stored(large, "large")
            if not large.isEmpty():
                on = same([rows["path"], rows["part"]], [large["large_path"], large["large_part"]])
                small = rows.join(large, on, "left_anti").withColumn("level", F.lit(level))
                ready = small if ready is None else ready.unionByName(small)
                rows = rows.join(large, on, "left_semi").select("fingerprint", "path")
                continue
        rows = rows.withColumn("level", F.lit(level))
        ready = rows if ready is None else ready.unionByName(rows)
        break

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, shards in _whole_shards(batches, shard_rows):
            lowest = linked(values.view(np.uint64), shards, radius)
            moved = np.flatnonzero(lowest != np.arange(len(values)))
            a, b = values[moved], values[lowest[moved]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    keys = ["level", "path", "part"]
    return (ready.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").select(*keys, "fingerprint")
            .mapInArrow(link, "a long, b long").distinct())


def _whole_shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted batches joined into stretches of about ``rows`` rows that cut no shard; shards are numbered."""
    held: list[np.ndarray] = []

    def stretch(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.r_[False, (table[1:, :3] != table[:-1, :3]).any(axis=1)]
        return table[:, 3].copy(), np.cumsum(new)

    for batch in batches:
        held.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
        if sum(map(len, held)) >= rows:
            table = np.concatenate(held)
            last = int(np.argmax((table[:, :3] == table[-1, :3]).all(axis=1)))
            if last:
                yield stretch(table[:last])
            held = [table[last:]]
    if held and sum(map(len, held)):
        yield stretch(np.concatenate(held))


def _owned(distinct: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """Add ``owner``, the smallest fingerprint of the group, to a table of distinct fingerprints."""
    groups = connected_components(near_links(distinct, max_bits, shard_rows))
    return (distinct.join(groups, distinct["fingerprint"] == groups["vertex"], "left")
            .select(*distinct.columns, F.coalesce("component", "fingerprint").alias("owner")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Two documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; a group is everything reachable over links.  Copies share a
    fingerprint and enter the search as one.

    Result: ``doc_id, fingerprint`` (16 hex digits), ``component_id`` (the
    smallest ``doc_id`` of the group).  NULL, empty and blank texts have
    fingerprint zero and are linked like any other.  Rows that repeat a
    ``doc_id`` are kept.  Groups in which every ``doc_id`` is NULL have no
    ``component_id``.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    owned = _owned(distinct, max_bits, shard_rows)
    heads = owned.groupBy(F.col("owner").alias("head")).agg(F.min("smallest").alias("component_id"))
    labels = owned.join(heads, owned["owner"] == heads["head"]).select(F.col("fingerprint").alias("label"), "component_id")
    return (marked.join(labels, marked["fingerprint"] == labels["label"])
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


@carrying_others
def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The documents without near-duplicates: the smallest ``doc_id`` of each group stays, with one row.

    NULL comes after all others, and the text's hash decides between rows with
    the same ``doc_id``.  So texts of different groups all stay, whether their
    ``doc_id`` is missing, repeated or their own.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    distinct = stored(fingerprints(docs, shingle_words, with_key=True).groupBy("fingerprint").agg(first), "distinct")
    kept = (_owned(distinct, max_bits, shard_rows).groupBy("owner").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")))
    keyed = docs.withColumn("near_dedup_key", text_key("text"))
    return (keyed.join(kept, same([keyed["doc_id"], keyed["near_dedup_key"]], [kept["kept_id"], kept["kept_key"]]), "left_semi")
            .dropDuplicates(["doc_id", "near_dedup_key"]).drop("near_dedup_key"))
