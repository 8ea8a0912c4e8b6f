"""All personal data in these tests is made up."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import personal_data
from tests.llm.tables import documents


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub("[ -]", "", s)) <= 19 and _luhn(re.sub("[ -]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def _expected(text):
    return [(kind, start, end) for start, _, kind, end in sorted(
        (m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(CHECKS.items())
        for m in re.finditer(pattern, text) if valid(m[0]))]


def _found(text):
    return [s for s in personal_data.personal_spans(text) if s[0] in CHECKS]


PIECES = ["a", "b.c", "@", "@", ".", "-", "+", "+1", " ", "(", ")", "7", "255", "256", "0001", "4111 1111 1111 1111", "12.3.4.5",
          "x@y.de", "é", "٣", "\n", "%", "+49 (0)30 1234-567", "5500-0000-0000-0004", "://", "1.2"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_anchored_parsers_equal_plain_patterns(text):
    assert _found(text) == _expected(text)


def test_random_runs_equal_plain_patterns():
    rng = random.Random(4)
    for alphabet in ("0123456789 -", "12.", "a@.", "+1 ()-", "1+2.@ -"):
        for _ in range(300):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            assert _found(text) == _expected(text), text


@pytest.mark.parametrize("text, kind, value", [
    ("see https://anna:s3cret@db.example.com/x now", "login", "https://anna:s3cret@db.example.com"),
    ("IBAN: DE89 3704 0044 0532 0130 00.", "account", "DE89 3704 0044 0532 0130 00"),
    ('token = "04dbebab91ab85687d33"', "account", "04dbebab91ab85687d33"),
    ("Account number 12345678901", "account", "12345678901")])
def test_values_that_anchors_announce(text, kind, value):
    assert [text[s:e] for k, s, e in personal_data.personal_spans(text) if k == kind] == [value]


@pytest.mark.parametrize("text", ["", "on account of rain", "https://example.com/a:b@c", "IBAN DE00 3704", "tokenisation 2024",
                                  "the secret gardeners of 1998", "version 1.2.3", "999.1.1.1", "+12", "12:30-14:45"])
def test_ordinary_text_is_left_alone(text):
    assert personal_data.personal_spans(text) == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 150_000, "1.2.3 " * 50_000, "+1" + "." * 300_000, "://a:" * 60_000):
        personal_data.personal_spans(text)


def test_documents(spark):
    made = [(1, "Mail anna@example.com or call +1 (202) 555-0143.", "en", "a", 1), (1, None, "en", "a", 1), (None, "", None, None, None),
            (3, "é 10.0.0.1 é", "fr", "b", 1)]
    df = documents(spark, made, extra=True).withColumn("spans", personal_data.F.lit("x"))
    found = sorted([(r.doc_id or 0, [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(df).collect()])
    assert found == [(0, []), (1, []), (1, [("email", 5, 21), ("phone", 30, 47)]), (3, [("ip", 2, 10)])]
    masked = personal_data.mask_personal_data(df)
    assert masked.columns == df.columns
    assert {r.text for r in masked.collect()} == {"Mail <EMAIL> or call <PHONE>.", None, "", "é <IP> é"}
