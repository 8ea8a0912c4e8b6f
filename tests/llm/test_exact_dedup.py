import hashlib
from collections import defaultdict

import numpy as np
import pytest

from pagesift.llm.exact_dedup import NO_ID, Entries, exact_duplicates, merge_entries
from tests.llm.tables import documents, rows


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep,best,fan_in,merge_rows,extra", [
    ("largest", max, 16, 1 << 18, True), ("smallest", min, 2, 1 << 18, False), ("largest", max, 3, 10, False)])
def test_matches_grouping_by_text(spark, keep, best, fan_in, merge_rows, extra):
    groups = defaultdict(list)
    for r in rows():
        groups[lower(r[1])].append(r[0])
    want = sorted((i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    got = exact_duplicates(documents(spark, extra=extra).repartition(9), keep, fan_in, merge_rows)
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_ids_and_nulls_keep_one_row(spark):
    made = [(5, "x", None, None, None)] * 3 + [(None, "X", None, None, None), (None, "é", None, None, None)]
    got = exact_duplicates(documents(spark, made)).collect()
    assert sorted(r["group_size"] for r in got) == [1, 4, 4, 4, 4] and sum(r["kept"] for r in got) == 2
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_merged_runs_stay_sorted_and_keep_the_greatest():
    rng = np.random.default_rng(5)
    # few distinct digests, all with zero bytes inside and at the end
    pool = [bytes([0, a, 0]) + bytes(28) + bytes([b]) for a in range(9) for b in range(3)]
    runs, want = [], {}
    for run in range(6):
        chosen = sorted(pool[i] for i in rng.choice(len(pool), 12, replace=False))
        ids = rng.integers(-5, 5, 12)
        ids[0] = NO_ID
        for digest, doc_id, place in zip(chosen, ids.tolist(), range(run * 12, run * 12 + 12), strict=True):
            place = ~place if doc_id == NO_ID else place
            best, size = want.get(digest, ((NO_ID, NO_ID), 0))
            want[digest] = max(best, (doc_id, place)), size + 1
        places = np.arange(run * 12, run * 12 + 12)
        runs.append(Entries(np.array(chosen, "S32"), ids, np.where(ids == NO_ID, ~places, places), np.ones(12, np.int64)))
    got = merge_entries(runs)
    whole = got.digests.tobytes()
    assert [whole[i:i + 32] for i in range(0, len(whole), 32)] == sorted(want)
    assert list(zip(got.ranks.tolist(), got.places.tolist(), got.sizes.tolist(), strict=True)) == [
        (*want[d][0], want[d][1]) for d in sorted(want)]
