"""Personal data in texts: an automaton finds short anchors, small parsers expand each to a whole value."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
PATTERN_KINDS = KINDS[:4]

DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# user:password@host, after the scheme
CREDENTIALS = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@[A-Za-z0-9.-]++")

# Words that announce an account number or a secret, as they are, capitalised and in capitals.
CUES = ("account", "api_key", "compte", "cuenta", "iban", "konto", "passport", "password", "secret", "token")
AFTER_CUE = re.compile(r"""(?=[ \t:=#"'])(?:[ \t]?(?:number|no\.?|nr\.?)(?![a-z]))?[ \t]{0,2}[:=#]?[ \t]{0,2}["']?""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
IDENTIFIER = re.compile(r"[A-Za-z0-9_-]{8,}+")
MIN_IDENTIFIER_DIGITS = 4

# Start, end and whether the value passes its check.
Found = tuple[int, int, bool]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _begin(text: str, start: int, low: int, allowed: frozenset[str] | str) -> int:
    while start > low and text[start - 1] in allowed:
        start -= 1
    return start


def _email(text: str, at: int, low: int) -> Found | None:
    start, domain = _begin(text, at, low, LOCAL_PART), DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, low: int) -> Found | None:
    start = _begin(text, at, low, DIGITS)
    found = IP.match(text, start)
    parts = [p.lstrip("0") for p in found.groups()] if found else []
    return (start, found.end(), all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)) if found else None


def _card(text: str, at: int, low: int) -> Found | None:
    end = CARD.match(text, at).end()
    digits = re.sub("[ -]", "", text[at:end]) if end - at < 38 else ""
    return at, end, 14 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, low: int) -> Found | None:
    found = PHONE.match(text, at)
    return (at, found.end(), 10 <= sum(c in DIGITS for c in found[0]) <= 15) if found else None


def _login(text: str, at: int, low: int) -> Found | None:
    start, found = _begin(text, at, low, SCHEME), CREDENTIALS.match(text, at + 3)
    return (start, found.end(), True) if found and start < at else None


def _account(text: str, at: int, low: int) -> Found | None:
    gap = AFTER_CUE.match(text, at)
    if not gap:
        return None
    iban, word = IBAN.match(text, gap.end()), IDENTIFIER.match(text, gap.end())
    if iban and passes_mod_97(iban[0]):
        return *iban.span(), True
    return (*word.span(), sum(c in DIGITS for c in word[0]) >= MIN_IDENTIFIER_DIGITS) if word else None


PARSERS: dict[str, Callable[[str, int, int], Found | None]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "account": _account}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Each anchor with its kind and how far before the anchor's last character its parser starts."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 0))
    automaton.add_word("://", ("login", 2))
    for digit in DIGITS:
        automaton.add_word("+" + digit, ("phone", 1))
    for first, gap, second in product(DIGITS, ("", " ", "-", "."), DIGITS):
        automaton.add_word(first + gap + second, ("ip" if gap == "." else "card", 1 + len(gap)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("account", -1))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each value by start, in characters; ``end`` is the first one after it.

    Values of one kind don't overlap.  One that fails its check is passed over whole.
    """
    done, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, back) in anchors().iter(text):
        at = last - back
        value = PARSERS[kind](text, at, done[kind]) if at >= done[kind] else None
        if value:
            start, done[kind], valid = value
            if valid:
                found.append((start, KINDS.index(kind), done[kind]))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def masked(text: str) -> str:
    """The text with every value replaced by its kind, such as ``<EMAIL>``; of overlapping ones the first counts."""
    parts, done = [], 0
    for kind, start, end in personal_spans(text):
        if start >= done:
            parts += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join(parts) + text[done:]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    rows = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in personal_spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, to_arrow_type(SPANS))


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if t.as_py() is None else masked(t.as_py()) for t in texts], pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: where each document holds personal data.

    Found are e-mail and IP addresses, card and phone numbers, URLs with a
    password in them, and account numbers and secrets that a word such as
    "IBAN" or "token" announces.  A NULL or empty text has no spans.  Each row
    is read by itself, whatever its ``doc_id``.
    """
    return docs.select("doc_id", _spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with the values in ``text`` replaced by their kinds."""
    return docs.withColumn("text", _masked(F.col("text")))


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of some kinds as text: ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
