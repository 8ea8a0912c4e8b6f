import numpy as np
import pytest
import xxhash

from pagesift.llm import near_dedup
from pagesift.llm.components import connected_components
from tests.llm.tables import documents, rows


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits):
    """Smallest index reachable over links, by comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("extra", [False, True])
def test_groups_match_all_pairs(spark, extra):
    made = sorted(rows(), key=lambda r: r[0])
    values = [plain_fingerprint(r[1]) for r in made]
    groups = plain_groups(values, 2)
    smallest = {}
    for r, g in zip(made, groups):
        smallest[g] = min(smallest.get(g, r[0]), r[0])
    want = sorted((r[0], f"{v:016x}", smallest[g]) for r, v, g in zip(made, values, groups))
    assert sorted(map(tuple, near_dedup.near_duplicates(documents(spark, made, extra)).collect())) == want


@pytest.mark.parametrize("shard_rows", [3, 20_000])
def test_links_connect_every_near_pair(spark, shard_rows):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = {int(c) for c in centres} | {0}
    for c in centres:  # chains and dense clusters around each centre, and far rows that share most of its bits
        for _ in range(25):
            c ^= np.uint64(1) << np.uint64(rng.integers(64))
            values.add(int(c))
        values |= {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (20, 2)) if a != b}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r["vertex"]: r["component"] for r in connected_components(near_dedup.near_links(df, 2, shard_rows)).collect()}
    want = plain_groups([v & (1 << 64) - 1 for v in signed], 2)
    assert [got.get(v, v) for v in signed] == [signed[g] for g in want]


def test_trees_find_what_a_scan_finds():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 1 << 12, 700, dtype=np.uint64))
    shards = np.sort(rng.integers(0, 4, len(values)))
    got = {(int(a), int(b)) for x, y in near_dedup.Trees(values, shards).within(2, most=50) for a, b in zip(x, y)}
    want = {(i, j) for i in range(len(values)) for j in range(i)
            if shards[i] == shards[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    assert got == want


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_empty_and_repeated_rows(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
    made = [(1, "a b c d", None, None, None)] * 2 + [(None, "a b c d", None, None, None), (None, "q", None, None, None)]
    assert [r["component_id"] for r in near_dedup.near_duplicates(documents(spark, made)).orderBy("fingerprint", "doc_id").collect()].count(1) == 3
    assert near_dedup.one_of_each_group(documents(spark, made)).count() == 2


def test_every_group_keeps_one_text_without_usable_ids(spark):
    texts = ["a b c d", "A b  c d", "q", "entirely different words here", "and once more something else"]
    for ids in ([None] * 5, [7] * 5, [None, 3, 3, None, None]):
        made = [(i, text, None, None, None) for i, text in zip(ids, texts)] * 2
        got = [(r["doc_id"], r["text"]) for r in near_dedup.one_of_each_group(documents(spark, made)).collect()]
        assert len(got) == 4 and set(got) <= set(zip(ids, texts)) and {t.lower().replace("  ", " ") for _, t in got} == {
            t.lower().replace("  ", " ") for t in texts}
    assert (3, "A b  c d") in got  # a document with an id goes before one without
