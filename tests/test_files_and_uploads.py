"""Catalogue, text extraction and upload handling against plain-Python readings."""

import json

import pyarrow.parquet as pq
import pytest

from pagesift.operators import catalogue, ocr
from pagesift.plans import raw_zone, streams, uploads
from tests.compare import assert_same


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def py_text(data):
    try:
        return bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_catalogue_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(raw_zone.catalogue_raw_zone(spark, tables_dir), raw_zone.CATALOGUE_RAW_ZONE_SQL, tables_dir)


def test_catalogue_golden_paths(spark):
    root = "/r"
    listing = spark.createDataFrame([(p,) for p in [
        "/r/train/invoice_class_11/img_0.jpg", "/r/validation/File_Folder_class_8/img_3.jpg",
        "/r/test/news article_class_9/img_1.jpg", "/r/val/memo_class_15/img_2.jpg", "/r/train/notes.txt",
        "/r/train/x_class_99999999999/img_1.jpg",
    ]], "path string")
    got = {r.image_path: (r.split, r.category, r.label) for r in catalogue.build_manifest(listing, root).collect()}
    assert got == {
        "/r/train/invoice_class_11/img_0.jpg": ("train", "invoice", 11),
        "/r/validation/File_Folder_class_8/img_3.jpg": ("validation", "file_folder", 8),
        "/r/test/news article_class_9/img_1.jpg": ("test", "news_article", 9),
        "/r/val/memo_class_15/img_2.jpg": (None, "memo", 15),
        "/r/train/notes.txt": ("train", "", None),
        "/r/train/x_class_99999999999/img_1.jpg": ("train", "x", None),
    }


def test_empty_listing_fails(spark):
    empty = spark.createDataFrame([], "path string")
    with pytest.raises(catalogue.EmptyListingError):
        catalogue.require_rows(empty, "listing")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_extract_text_gold_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = {}
    for r in rows(tables_dir, "raw_files"):
        t = py_text(r["content"])
        want[r["path"]] = ("" if t is None else t.strip().replace("\n", " "), t is None)
    got = {r.image_path: (r.ocr_text, r.error is not None) for r in raw_zone.extract_text_gold(spark, tables_dir).collect()}
    assert got == want


def test_missing_engine_fails(spark, sf0001):
    with pytest.raises(ValueError):
        ocr.extract_text(spark.createDataFrame([(b"x",)], "content binary"), object())


def test_python_engine_captures_errors(spark):
    df = spark.createDataFrame([(b"ok",), (b"\xff",), (None,)], "content binary")
    engine = ocr.PythonEngine(lambda: (lambda data: data.decode("utf-8")))
    got = sorted((r.ocr_text, r.error is None) for r in ocr.extract_text(df, engine).collect())
    assert got == [("", False), ("", False), ("ok", True)]


def test_golden_text_normalisation(spark):
    df = spark.createDataFrame([("  Dear Sir,\n\nThanks\n\f".encode(),)], "content binary")
    got = ocr.extract_text(df, ocr.TextLayerEngine()).first().ocr_text
    assert got == "Dear Sir,  Thanks"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upload_text_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    norm, snip = {}, {}
    for r in rows(tables_dir, "landing_files"):
        t = py_text(r["content"])
        norm[r["path"]] = None if t is None else t.strip().replace("\n", " ")
        if t is not None:
            s = t.strip()
            snip[r["path"]] = s if len(s) <= 300 else s[:300] + "..."
    assert {r.path: r.text for r in uploads.normalize_page_text(spark, tables_dir).collect()} == norm
    assert {r.path: r.snippet for r in uploads.text_snippets(spark, tables_dir).collect()} == snip


def py_resolve(value, files):
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("file_path"), str) or not obj["file_path"]:
        return None
    fp = obj["file_path"]
    local = fp[len("file:"):] if fp.startswith("file:") else fp
    if not local.startswith("/"):
        local = "/srv/intake/" + local
    name = local.rsplit("/", 1)[-1]
    safe = ".." not in local.split("/")
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    accepted = safe and ext in ("jpg", "jpeg", "png")
    return fp, local, name, safe, accepted, local in files


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_inbound_resolution_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = {r["path"][len("file:"):] if r["path"].startswith("file:") else r["path"]
             for r in rows(tables_dir, "landing_files")}
    want, rejected = {}, set()
    for r in rows(tables_dir, "inbound_events"):
        res = py_resolve(r["value"], files)
        if res is not None:
            want[r["topic_offset"]] = res
        if res is None or not (res[3] and res[4] and res[5]):
            rejected.add(r["topic_offset"])
    got = {r.topic_offset: (r.file_path, r.local_path, r.file_name, r.safe, r.accepted, r.exists)
           for r in uploads.resolve_inbound_paths(spark, tables_dir).collect()}
    assert got == want
    q = uploads.quarantine_inbound_events(spark, tables_dir).collect()
    assert {r.topic_offset for r in q} == rejected and all(r.reason for r in q)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reannouncements_match_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    seen = {}
    for r in rows(tables_dir, "inbound_events"):
        res = py_resolve(r["value"], set())
        if res is not None:
            seen.setdefault(res[1], []).append(r["topic_offset"])
    want = {p: (len(o), min(o), max(o)) for p, o in seen.items() if len(o) > 1}
    got = {r.local_path: (r.n_announcements, r.first_offset, r.last_offset)
           for r in uploads.inbound_reannouncements(spark, tables_dir).collect()}
    assert got == want


SQL_CASES = [
    (uploads.normalize_page_text, uploads.NORMALIZE_PAGE_TEXT_SQL),
    (uploads.text_snippets, uploads.TEXT_SNIPPETS_SQL),
    (uploads.resolve_inbound_paths, uploads.RESOLVE_INBOUND_PATHS_SQL),
    (uploads.inbound_reannouncements, uploads.INBOUND_REANNOUNCEMENTS_SQL),
    (raw_zone.extract_text_gold, raw_zone.EXTRACT_TEXT_GOLD_SQL),
    (uploads.quarantine_inbound_events, uploads.QUARANTINE_INBOUND_EVENTS_SQL),
    (streams.announce_inbound_uploads, streams.ANNOUNCE_INBOUND_UPLOADS_SQL),
    (streams.land_and_catalogue, streams.LAND_AND_CATALOGUE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_upload_jobs_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_extract_text_from_files(spark, tmp_path):
    """A small raw-zone folder made up for the test: two text pages, one unreadable blob."""
    zone = tmp_path / "zone"
    for rel, data in [("train/memo_class_15/img_0.jpg", b"  Memo\nbody \n"),
                      ("test/news article_class_9/img_1.jpg", "Über news".encode()),
                      ("train/invoice_class_11/img_2.jpg", b"\xff\xd8\xff")]:
        (zone / rel).parent.mkdir(parents=True, exist_ok=True)
        (zone / rel).write_bytes(data)
    got = {r.image_path.rsplit("/", 1)[-1]: r for r in
           raw_zone.extract_text_from_files(spark, str(zone), str(tmp_path / "work"), root_name="/data/raw/scans").collect()}
    assert got["img_0.jpg"].image_path == "/data/raw/scans/train/memo_class_15/img_0.jpg"
    assert (got["img_0.jpg"].split, got["img_0.jpg"].label, got["img_0.jpg"].ocr_text) == ("train", 15, "Memo body")
    assert (got["img_1.jpg"].category, got["img_1.jpg"].ocr_text) == ("news_article", "Über news")
    assert got["img_2.jpg"].ocr_text == "" and got["img_2.jpg"].error
