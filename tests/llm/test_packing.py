import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import packing
from pagesift.llm.packing import cuts, pack_documents, plan_sequences, token_ids, token_sequences, vocabulary_path
from tests.llm.tables import documents, rows


@pytest.fixture(scope="module")
def reference_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_those_of_the_whole_text(reference_ids):
    odd = ["a <|endoftext|> b", "<|endoftext|", "  \n\n  a\xa0b", "it's DON'T 'S", "a\r\n\r\nb  ", "٣٤ x²", "​‍𝄞",
           " " * 3000, "x" * 3000, "one two  two", " one two", "one two ", "one \ntwo", "one\n two", "one\ntwo one\ntwo", "a\n\nb", "a\n\n\nb c", "a\n" * 9, "\n\n\n\n\nb", "a \n\n b", "\n", "", " ",
           "a\x1c b", "one\u3000 two", "it 's Ġ Ġa", "\x00퟿"] + [r[1] for r in rows()]
    found = token_ids(pa.array([None if text is None else text.encode() for text in odd * 2], pa.binary()), vocabulary_path())
    for text, ids in zip(odd * 2, found, strict=True):
        assert ids.tolist() == reference_ids(text)


def test_texts_in_small_groups(reference_ids, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 500)
    texts = [r[1] for r in rows(40)]
    found = token_ids(pa.array([None if t is None else t.encode() for t in texts], pa.binary()), vocabulary_path())
    assert [ids.tolist() for ids in found] == [reference_ids(t) for t in texts]
    assert list(token_ids(pa.array([], pa.binary()), vocabulary_path())) == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab's1. \n\n\t\r\xa0\u3000é$Ġ") | st.characters(codec="utf-8"), max_size=40))
def test_ids_of_any_text(reference_ids, text):
    for ids in token_ids(pa.array([text.encode(), b"and", text.encode()], pa.binary()).take([0, 2]), vocabulary_path()):
        assert ids.tolist() == reference_ids(text)


@pytest.mark.parametrize("extra", [False, True])
def test_pieces_fill_sequences_without_gaps(spark, reference_ids, extra):
    made = rows()
    docs = documents(spark, made, extra)
    packed = pack_documents(docs)
    places, by_doc, total = defaultdict(list), defaultdict(list), 0
    for r in packed.collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["doc_id"]].append(r)
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 2048
    for doc_id, text, *_ in made:
        ids = np.array(reference_ids(text), "<u4")
        total += len(ids)
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["length"] for r in pieces[1:]] == [2048] * (len(pieces) - 1) and sum(r["length"] for r in pieces) == len(ids)
        assert len(pieces) == -(-len(ids) // 2048)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    assert len(places) <= -(-total // 2048) * 1.05 + 1
    joined = {r["sequence_id"]: r["ids"] for r in token_sequences(docs, packed).collect()}
    assert sum(map(len, joined.values())) == total
    r = packed.where("doc_id = 1007 AND piece = 1").first()
    assert joined[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == reference_ids(made[-1][1])[r["start"]:r["start"] + r["length"]]


def best_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(free) if room >= length]
        if fitting:
            free[min(fitting, key=lambda i: free[i])] -= length
        else:
            free.append(capacity - length)
    return len(free)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=12))
def test_plan_is_best_fit_decreasing(counts):
    slots, sequences = defaultdict(list), defaultdict(list)
    for length, first, end, copies, sequence, offset in plan_sequences(counts, 40):
        for i in range(end - first):
            slots[length].append(first + i)
            sequences[sequence + i // copies].append((offset + i % copies * length, length))
    assert {k: sorted(v) for k, v in slots.items()} == {k: list(range(n)) for k, n in counts.items()}
    for content in sequences.values():
        ends = [a + b for a, b in sorted(content)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(content)] and ends[-1] <= 40
    assert len(sequences) == best_fit_decreasing([k for k, n in counts.items() for _ in range(n)], 40)


def test_cuts_and_empty_table(spark):
    assert cuts(1, 4) == [(0, 1)] and cuts(4, 4) == [(0, 4)] and cuts(9, 4) == [(0, 1), (1, 5), (5, 9)] and cuts(8, 4) == [(0, 4), (4, 8)]
    assert pack_documents(documents(spark, [])).count() == 0


def test_sequences_of_repeated_and_unnamed_documents(spark, reference_ids):
    # The last two texts, made up for this, have equally many ids and the same checksum.
    made = [(1, "taken twice " * 900, None, None, None)] * 2 + [(2, "taken once", None, None, None), (1, "another text", None, None, None)]
    made += [(None, text, None, None, None) for text in ("a rotated search wizard", "a broke gib cran", "a broke gib cran")]
    docs = documents(spark, made)
    got = []
    for r in token_sequences(docs, pack_documents(docs)).collect():
        assert len(r["ids"]) <= 2048
        got += [r["ids"][a:b] for a, b in zip(r["starts"], [*r["starts"][1:], len(r["ids"])])]
    ids = [reference_ids(r[1]) for r in made]
    assert sorted(got) == sorted(i[a:b] for i in ids for a, b in cuts(len(i), 2048))
