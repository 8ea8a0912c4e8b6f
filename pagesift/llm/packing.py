"""Best-fit packing of documents into fixed-length token sequences, planned on a histogram of lengths."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagesift.operators.ranking import ranked, same, stored

CAPACITY = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# Texts whose distinct words are encoded together; memory in a task is some ten times as much.
GROUP_BYTES = 8 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def words_of(texts: pa.StringArray) -> pa.ListArray:
    """Texts cut at their spaces, and before their line ends where these are plain ones."""
    cut = texts
    for old, new in (("\n", " \n"), ("\n \n", "\n\n"), ("\n \n", "\n\n")):
        cut = pc.replace_substring(cut, old, new)
    return pc.split_pattern(pc.if_else(pc.match_substring(texts, "\r"), texts, cut), " ")


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word of many texts once.

    Such a tokenizer never joins a word to the space or line ends before it, so
    the ids of a text are those of its words, each with what is before it.  Texts
    with wider gaps are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
        self.tokenizer = Tokenizer.from_file(path)
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        found = [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(ids) for ids in found], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words without line ends, each with a space before it."""
        ids, _ = self.encode([" " + " ".join(words[i:i + 100]) for i in range(0, len(words), 100)])
        return ids, np.diff(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)))

    def ids(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Ids of each text."""
        split = words_of(texts)
        first = split.offsets.to_numpy()[:-1]
        coded = split.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        gap = np.array([not word or word[-1].isspace() for word in words], bool)
        led = np.array(["\n" in word for word in words], bool) & ~gap
        opening = [words[code] for code in codes[first]]
        gaps = gap[codes]
        gaps[first] = [word[-1:].isspace() for word in opening]
        whole = np.logical_or.reduceat(gaps, first)

        # A table of ids: of the words, of those led by line ends, and of each text's first word.
        tables = [self.encode_words([words[i] for i in np.flatnonzero(~gap & ~led)]),
                  self.encode([words[i] if words[i][0] == "\n" else " " + words[i] for i in np.flatnonzero(led)]), self.encode(opening)]
        lengths = np.zeros(len(words) + len(opening), np.int64)
        begins = np.zeros_like(lengths)
        places = np.concatenate([np.flatnonzero(~gap & ~led), np.flatnonzero(led), len(words) + np.arange(len(opening))])
        lengths[places] = counts = np.concatenate([n for _, n in tables])
        begins[places] = np.cumsum(counts) - counts
        codes[first] = len(words) + np.arange(len(opening))
        taken = lengths[codes]
        ends = np.cumsum(taken)
        ids = np.concatenate([ids for ids, _ in tables])[np.repeat(begins[codes] - ends + taken, taken) + np.arange(ends[-1])]
        stops = ends[np.append(first[1:], len(codes)) - 1]
        for i, (start, stop) in enumerate(zip((ends - taken)[first].tolist(), stops.tolist(), strict=True)):
            yield self.encode([texts[i].as_py()])[0] if whole[i] else ids[start:stop]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer, built once for each Python worker."""
    return WordTokenizer(path)


def token_ids(texts: pa.BinaryArray, path: str) -> Iterator[np.ndarray]:
    """Each text's ids and the closing id, as little-endian unsigned 32-bit integers; NULL is empty."""
    texts = texts.fill_null(b"")
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // GROUP_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts, len(texts)][1:], strict=True):
        part = texts.slice(start, end - start)
        try:
            part = part.cast(pa.string())
        except pa.ArrowInvalid:  # not all is UTF-8
            part = pa.array([t.decode("utf-8", "replace") for t in part.to_pylist()], pa.string())
        for ids in word_tokenizer(path).ids(part):
            yield np.append(ids, np.uint32(END_ID))


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece: all are ``capacity`` long but the first, which takes what is left over."""
    first = length % capacity or min(length, capacity)
    starts = [0, *range(first, length, capacity)]
    return list(zip(starts, [*starts[1:], length], strict=True))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every text, whole, and cut those longer than ``capacity``; a NULL text is empty."""
    path = vocabulary or vocabulary_path()
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), path), strict=True):
                for piece, (start, end) in enumerate(cuts(len(ids), capacity)):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()))
                                + ((part.astype(np.int32),) if with_ids else ()))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(types) - (not with_ids)]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut, schema)


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Sequences with the same content so far form one group, so the work depends on
    the number of lengths, not of documents.  From the longest length down, the
    pieces go where the least room is left that still holds them, and a new
    sequence opens only when none does.

    Returns ``(length, first_rank, end_rank, copies, first_sequence, offset)``:
    of the pieces with this length, those ranked from ``first_rank`` to before
    ``end_rank`` fill sequences from ``first_sequence`` on, ``copies`` in each,
    the first of them at ``offset``.
    """
    room: list[list[tuple[int, tuple]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for free in range(length, capacity):
            groups, room[free] = room[free], []
            for n, content in groups:
                each = free // length
                for copies, m in ((each, min(n, left // each)), (left % each, 1)):
                    if copies and m and n and left >= copies * m:
                        room[free - copies * length].append((m, (*content, (length, copies))))
                        n, left = n - m, left - copies * m
                if n:
                    room[free].append((n, content))
        each = capacity // length
        for copies, m in ((each, left // each), (left % each, 1)):
            if copies and m:
                room[capacity - copies * length].append((m, ((length, copies),)))
    plan, sequence, ranks = [], 0, dict.fromkeys(counts, 0)
    for n, content in (group for groups in room for group in groups):
        offset = 0
        for length, copies in content:
            plan.append((length, ranks[length], ranks[length] + n * copies, copies, sequence, offset))
            ranks[length] += n * copies
            offset += length * copies
        sequence += n
    return plan


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    The only thing gathered is the number of pieces of each length, at most
    ``capacity`` numbers.  The plan made from it is a table of slots for each
    length, and a piece takes the slot at its rank among the pieces of its
    length.  Ranks are exact and spread over tasks even if one length holds most
    pieces.

    Result, one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  NULL and empty texts give one piece with the closing
    id only.  Rows that repeat a ``doc_id`` are packed one by one.
    """
    pieces = stored(token_pieces(docs, capacity, vocabulary), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = F.broadcast(docs.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "slot_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"))
    placed = ranked(pieces, ["length"], ["doc_id", "piece", "ids_crc32"])
    nth = F.col("rank") - F.col("first_rank")
    return (placed.join(slots, (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("end_rank")))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset")))


def token_sequences(docs: DataFrame, packed: DataFrame, capacity: int = CAPACITY,
                    vocabulary: str | None = None) -> DataFrame:
    """The training rows: ``sequence_id``, its ``ids`` and the ``starts`` of its pieces.

    ``docs`` are the documents that were packed.  A ``doc_id`` may be missing or
    repeated: equal pieces share one row of ids, and different ones that look
    equal by number, length and checksum are told apart by their ids.  A sequence
    is a bounded group.
    """
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    earlier = Window.partitionBy(*keys).orderBy("ids").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    tokens = (token_pieces(docs, capacity, vocabulary, with_ids=True).groupBy(*keys, "ids").agg(F.count("*").alias("n"))
              .withColumn("first", first)
              .select(*[F.col(c).alias(f"token_{c}") for c in keys], "ids", "first", (F.col("first") + F.col("n")).alias("end")))
    placed = ranked(packed, keys, ["sequence_id", "offset"])
    on = same([placed[c] for c in keys], [tokens[f"token_{c}"] for c in keys])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.join(tokens, on & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
            .groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts")))
