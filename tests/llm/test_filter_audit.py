from itertools import permutations

import numpy as np

from pagesift.llm import filter_audit
from tests.llm.tables import documents, rows


def _failed(text, seen_before):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    return {name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)), ("D", any(c in text for c in "#$%&*|")),
        ("E", seen_before)) if fails}


def _expected(made, labels):
    """Every order applied to every document, one after the other."""
    out, docs = {}, []
    for doc_id, text, lang, *_ in made:
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, *_ in made)
        docs.append((lang or "", _failed(text or "", copy), labels.get(doc_id, (0, 0))))
    for part in {d[0] for d in docs}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in docs if d[0] == part and name in d[1]]
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in failing),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
        for key, row in out.items():
            if key[0] == part:
                row.append(removed_by[key[1][key[2] - 1]])
    return out


def test_every_order_matches_filtering_one_by_one(spark):
    made = rows(60)
    made += [(None, made[2][1], "en", "b", 1), (None, None, None, "b", 1), (made[4][0], made[4][1], "de", "a", 1)]
    made += [(2000 + i, " ".join(f"w{j}" for j in range(210 + i % 3)) + "#" * (i % 2), "en", "b", 1) for i in range(12)]
    marks = {i: (i % 2, i % 3 == 0) for i, *_ in made if i is not None and i % 5}
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    result = filter_audit.audit_filters(documents(spark, made, extra=True), labels).collect()
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in result}
    assert len(found) == len(result) == 600 * len({m[2] or "" for m in made})
    assert found == _expected(made, marks)


def test_walk_matches_counting_each_set():
    cells = np.random.default_rng(2).integers(0, 50, (32, 3))
    states = filter_audit.surviving(cells)
    for on in range(32):
        assert (states[on] == sum(cells[s] for s in range(32) if not s & on)).all()


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents(spark, []), labels).collect() == []
