"""Text cleaning and tokenising as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space removed from both ends of extracted text: the characters that
# Python's str.strip() removes, i.e. U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.  Spark's trim()
# only removes spaces, hence an explicit set for btrim().
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a maximal run of at least two Unicode letters, numbers or '_'.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default stop list for tokenising extracted page text.
DEFAULT_STOP_WORDS = (
    "the", "and", "of", "to", "a", "in", "for", "is", "on", "with", "by", "at",
    "from", "this", "that", "be", "are", "as", "or", "an", "it", "not", "we",
    "our", "your", "has", "was", "will", "all", "per",
)

SNIPPET_CHARS = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove the WHITESPACE set from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def normalize_text(c: Column | str) -> Column:
    """Strip both ends, then turn every line feed into one space (runs are kept)."""
    return F.replace(strip_ws(c), F.lit("\n"), F.lit(" "))


def snippet(c: Column | str, n: int = SNIPPET_CHARS, always_ellipsis: bool = False) -> Column:
    """First ``n`` code points, with '...' appended when the text was cut."""
    c = _col(c)
    cut = F.concat(F.substring(c, 1, n), F.lit("..."))
    if always_ellipsis:
        return cut
    return F.when(F.length(c) > n, cut).otherwise(c)


def decode_utf8(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, or NULL when they are not valid UTF-8."""
    as_text = _col(c).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def tokenize(c: Column | str, stop_words: Iterable[str] | None = DEFAULT_STOP_WORDS) -> Column:
    """Lower-case word tokens in text order, minus the stop list.

    Lower-casing uses the JVM's full Unicode mapping (final sigma, dotted I);
    a combining mark is not a letter, so it splits a word.
    """
    text = F.coalesce(_col(c), F.lit(""))
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    stops = sorted(set(stop_words or ()))
    if not stops:
        return tokens
    stop_array = F.array(*[F.lit(w) for w in stops])
    return F.filter(tokens, lambda t: ~F.array_contains(stop_array, t))


def tokenize_sql(text_expr: str, stop_words: Iterable[str] | None = DEFAULT_STOP_WORDS) -> str:
    """The same tokenizer as a Spark SQL expression, for SQLTransformer stages."""
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    tokens = f"regexp_extract_all(lower(coalesce({text_expr}, '')), '{pattern}', 0)"
    stops = sorted(set(stop_words or ()))
    if not stops:
        return tokens
    quoted = ", ".join("'" + w.replace("'", "\\'") + "'" for w in stops)
    return f"filter({tokens}, t -> NOT array_contains(array({quoted}), t))"
