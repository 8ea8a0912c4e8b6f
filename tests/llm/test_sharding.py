import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pagesift.llm.sharding import hilbert_index, hilbert_shards, write_shards
from tests.llm.tables import documents, rows


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("extra", [False, True])
def test_shards_are_equal_and_gapless(spark, extra):
    made = rows(200)
    text = {r[0]: (r[1] or "").encode() for r in made}
    got = hilbert_shards(documents(spark, made, extra).drop("size")).collect()
    slots = defaultdict(list)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 16, zlib.crc32(text[r["doc_id"]]))
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(40)) and len(got) == len(made)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_written_shards_can_be_skipped(spark, tmp_path):
    made = [(i, "w " * (i % 50), "abcdefgh"[i % 8], "stuvwxyz"[i // 8 % 8], 1) for i in range(1600)]
    docs = documents(spark, made)
    path = str(tmp_path / "shards")
    write_shards(docs, hilbert_shards(docs, 40), path)
    back = spark.read.parquet(path)
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(1600))
    for name in ("lang", "source"):  # a filter on either column needs a part of the shards only
        ranges = back.groupBy("shard").agg({name: "min"}).join(back.groupBy("shard").agg({name: "max"}), "shard").collect()
        value = "e" if name == "lang" else "v"
        assert sum(r[1] <= value <= r[2] for r in ranges) <= 20


def test_few_and_no_rows(spark):
    assert hilbert_shards(documents(spark, [])).count() == 0
    made = [(None, None, None, None, None), (1, "", None, "s", 0), (1, "", None, "s", 0)]
    assert len({r["shard"] for r in hilbert_shards(documents(spark, made)).collect()}) == 3


def test_rows_follow_the_curve_through_their_metadata(spark):
    made = rows(150)
    cell = [{}, {}]
    for i, column in enumerate((2, 3)):
        values = sorted({r[column] for r in made}, key=lambda v: (v is not None, v))  # NULL comes first
        cell[i] = {v: place * 16 // len(values) for place, v in enumerate(values)}
    place = {r[0]: int(hilbert_index(np.array([[cell[0][r[2]], cell[1][r[3]]]]), 4)[0]) for r in made}
    got = hilbert_shards(documents(spark, made), 7, ("lang", "source")).orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in got] == sorted(place, key=lambda doc_id: (place[doc_id], doc_id))
    assert [r["curve"] for r in got] == sorted(place.values())
