"""Removing repeated runs of lines, found by winnowing line hashes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.llm.words import carrying_others
from pagesift.operators.ranking import same, stored

MIN_WORDS = 8

MARKS = ("doc_id long, text_key long, fingerprint long, line int, "
         "runs array<struct<run: long, first: int, last: int>>")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_marks(text: bytes, min_words: int) -> dict[int, tuple[int, list[tuple[int, int, int]]]]:
    """The fingerprints of a text: ``{line: (hash, runs)}``.

    A run is a shortest stretch of lines, from some line on or up to some line,
    that holds ``min_words`` words.  The line with the smallest hash in a run
    marks it.  Equal runs choose equal lines, so two texts that share
    ``min_words`` words of whole lines always share a fingerprint.  Lines are
    compared word by word; blank ones are passed over.
    """
    units = [(i, words) for i, line in enumerate(text.split(b"\n")) if (words := line.split())]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words)) for _, words in units]
    words_before = [0, *accumulate(len(words) for _, words in units)]
    spans = set()
    for i in range(len(units)):
        after = bisect_left(words_before, words_before[i] + min_words)
        if after < len(words_before):
            spans.add((i, after - 1))
        start = bisect_right(words_before, words_before[i + 1] - min_words) - 1
        if start >= 0:
            spans.add((start, i))
    marks: dict[int, tuple[int, list[tuple[int, int, int]]]] = {}
    for first, last in sorted(spans):
        chosen = min(range(first, last + 1), key=lambda i: (hashes[i], -i))
        run = xxhash.xxh64()
        for i in range(first, last + 1):
            run.update(hashes[i].to_bytes(8, "little"))
        marks.setdefault(units[chosen][0], (_signed(hashes[chosen]), []))[1].append(
            (_signed(run.intdigest()), units[first][0], units[last][0]))
    return marks


def fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """The marks of every text, one row each; ``text_key`` tells rows with one ``doc_id`` apart."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": doc_id, "text_key": key, "fingerprint": value, "line": line,
                     "runs": [{"run": run, "first": first, "last": last} for run, first, last in runs]}
                    for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) if text
                    for line, (value, runs) in line_marks(text, min_words).items()]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({
                "doc_id": pa.int64(), "text_key": pa.int64(), "fingerprint": pa.int64(), "line": pa.int32(),
                "runs": pa.list_(pa.struct({"run": pa.int64(), "first": pa.int32(), "last": pa.int32()}))}))

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"),
                       F.col("text").cast("binary")).mapInArrow(mark, MARKS)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id, text_key, runs`` with ``first`` and ``last`` line of each later repeat.

    Fingerprints that occur once are dropped first, so text that nobody repeats
    costs one small row per mark.  Around the others a match grows to both sides:
    every run through the mark is looked up, and the earliest place of a run, by
    ``doc_id`` and line, keeps it.  Each later place points to that one alone, so
    a line found in a third of all documents gives as many rows as documents.
    """
    marks = stored(fingerprints(docs, min_words), "marks")
    # looked up from stored tables, so that Spark can split the part of a very common line
    repeated = stored(marks.groupBy(F.col("fingerprint").alias("seen")).agg(F.count("*").alias("n"))
                      .where("n > 1").select("seen"), "repeated")
    runs = stored(marks.join(repeated, marks["fingerprint"] == repeated["seen"], "left_semi")
                  .select("doc_id", "text_key", F.inline("runs")), "runs")
    place = F.struct("doc_id", "text_key", "first")
    earliest = stored(runs.groupBy(F.col("run").alias("kept_run"))
                      .agg(F.min(place).alias("kept_at"), F.count("*").alias("n")).where("n > 1"), "earliest")
    return (runs.join(earliest, (runs["run"] == earliest["kept_run"]) & (place > F.col("kept_at")))
            .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def without_lines(text: str, runs: list[dict]) -> tuple[str, int]:
    """A text without the lines of ``runs``, and how many lines went."""
    lines = text.split("\n")
    keep, at = [], 0
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        keep += lines[at:first]
        at = max(at, last + 1)
    keep += lines[at:]
    return "\n".join(keep), len(lines) - len(keep)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without lines that an earlier place holds already.

    A line goes if it lies in a stretch of whole lines with ``min_words`` words
    or more that also occurs earlier: in a document with a smaller ``doc_id``,
    or further up in the same one.  The first place always keeps it.

    Result: all rows and columns of ``docs``, with the new ``text`` and
    ``lines_removed``.  A document that only repeats others keeps its row, with
    an empty text.  A NULL text stays NULL.  Rows equal in ``doc_id`` and text
    are one document and are treated alike.
    """
    runs = repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("repeat_id"), F.col("text_key").alias("repeat_key"), F.col("runs").alias("repeat_runs"))

    @F.pandas_udf("text string, removed int")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if r is None else without_lines(t, r) for t, r in zip(text, found, strict=True)],
                            columns=["text", "removed"])

    columns = [c for c in docs.columns if c != "lines_removed"]
    marked = docs.join(runs, same([docs["doc_id"], F.xxhash64(docs["text"])],
                                  [runs["repeat_id"], runs["repeat_key"]]), "left")
    done = marked.select(*[docs[c] for c in columns], cut(docs["text"], "repeat_runs").alias("_cut"))
    return done.select(*[F.col("_cut.text") if c == "text" else done[c] for c in columns],
                       F.col("_cut.removed").alias("lines_removed"))


@carrying_others
def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`drop_repeated_lines` with exactly the columns of ``docs``; ``n_chars``, if there, counts the new text."""
    cleaned = drop_repeated_lines(docs, min_words)
    changed = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cleaned.select(*[changed.get(c, cleaned[c]).alias(c) for c in docs.columns])
