"""What the operators mean by a word."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of characters other than the space and U+0009 to U+000D.
# ``bytes.split()`` cuts at the same six characters, so Python code that works on
# UTF-8 bytes agrees with this pattern.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(column: str) -> Column:
    """A hash that tells texts apart where a ``doc_id`` is missing or repeated."""
    return F.md5(F.col(column).cast("binary"))


DOCUMENT_COLUMNS = frozenset({"doc_id", "text", "lang", "source", "n_chars"})
OTHERS = "other_columns"


def carrying_others(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a stage that returns the columns of its documents: let them have any further columns.

    Those travel in one struct, so their names can't clash with the stage's own.
    """
    @wraps(stage)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return stage(docs, *args, **options)
        packed = docs.select(*[c for c in docs.columns if c in DOCUMENT_COLUMNS],
                             F.struct(*[F.col(f"`{c}`") for c in others]).alias(OTHERS))
        done = stage(packed, *args, **options)
        return done.select(*[F.col(f"{OTHERS}.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns])

    return run
