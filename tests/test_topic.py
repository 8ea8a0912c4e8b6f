"""Image-topic decoding and landing against a plain-Python reading of the same records."""

import json

import pyarrow.parquet as pq
import pytest

from pagesift.operators import topic as topic_ops
from pagesift.plans import streams, topic
from tests.compare import assert_same

SPLITS = {"train", "test", "validation"}


def py_decode(value):
    """The validity rule, written directly in Python."""
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)

    rid, label, split, cat, img = (obj.get(k) for k in ("id", "label", "split", "category", "image_bytes"))
    if not (is_int(rid) and rid >= 0 and is_int(label) and label >= 0):
        return None
    if split not in SPLITS or not isinstance(cat, str) or not cat:
        return None
    if "/" in cat or "\\" in cat or ".." in cat:
        return None
    if not isinstance(img, str) or any(ord(ch) > 255 for ch in img):
        return None
    slug = cat.lower().replace(" ", "_")
    path = f"{split}/{slug}_class_{label}/img_{rid}.jpg"
    return path, img.encode("latin-1")


def _records(tables_dir):
    t = pq.read_table(f"{tables_dir}/image_topic.parquet").to_pylist()
    return [(r["topic_offset"], r["value"]) for r in t]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decode_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = {off: py_decode(v) is not None for off, v in _records(tables_dir)}
    got = {r.topic_offset: r.valid for r in topic.decode_image_messages(spark, tables_dir).collect()}
    assert got == expected
    rejected = topic.quarantine_bad_messages(spark, tables_dir).collect()
    assert {r.topic_offset for r in rejected} == {o for o, ok in expected.items() if not ok}
    assert all(r.reason for r in rejected)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_files_match_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    latest, writes = {}, {}
    for off, v in sorted(_records(tables_dir)):
        d = py_decode(v)
        if d is None:
            continue
        path, data = d
        latest[path] = data
        writes[path] = writes.get(path, 0) + 1
    decoded = topic_ops.decode_image_messages(topic.image_topic(spark, tables_dir))
    landed = topic_ops.landed_files(topic_ops.valid_records(decoded)).collect()
    assert {r.path: bytes(r.content) for r in landed} == latest
    assert {r.path: r.n_writes for r in landed} == writes


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_resend_audit_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    per_path = {}
    for off, v in _records(tables_dir):
        d = py_decode(v)
        if d is not None:
            per_path.setdefault(d[0], []).append(d[1])
    want = {s: [0, 0, 0, 0] for s in SPLITS}
    for path, payloads in per_path.items():
        w = want[path.split("/")[0]]
        k, distinct = len(payloads), len(set(payloads))
        w[0] += k
        w[1] += 1
        w[2] += k - distinct
        w[3] += distinct - 1
    got = {r.split: [r.n_records, r.n_paths, r.identical_resends, r.changed_resends]
           for r in topic.topic_resend_audit(spark, tables_dir).collect()}
    assert got == want


def test_reject_reasons_cover_all_rejects(spark, odd_dir):
    total = sum(r.n for r in topic.image_reject_reasons(spark, odd_dir).collect())
    assert total == sum(1 for _, v in _records(odd_dir) if py_decode(v) is None)


SQL_CASES = [
    (topic.decode_image_messages, topic.DECODE_IMAGE_MESSAGES_SQL),
    (topic.quarantine_bad_messages, topic.QUARANTINE_BAD_MESSAGES_SQL),
    (topic.image_reject_reasons, topic.IMAGE_REJECT_REASONS_SQL),
    (topic.landed_folder_counts, topic.LANDED_FOLDER_COUNTS_SQL),
    (topic.topic_resend_audit, topic.TOPIC_RESEND_AUDIT_SQL),
    (streams.stream_split_counts, streams.STREAM_SPLIT_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_topic_jobs_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_the_last_of_repeated_fields_counts(spark):
    """A record made up for the test."""
    value = b'{"id": 1, "split": "val", "label": 2, "category": "memo", "split": "train", "image_bytes": "x"}'
    row, = topic_ops.decode_image_messages(spark.createDataFrame([(1, value)], "topic_offset long, value binary")).collect()
    assert (row["valid"], row["split"], row["error"]) == (True, "train", None)
