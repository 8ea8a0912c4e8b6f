"""Sources and small column functions: split reading, listing, storage fetch, paths, formatting."""

import os


from pagesift.functions.paths import strip_authority
from pagesift.functions.prediction import format_result
from pagesift.functions.text import snippet
from pagesift.functions.wire import from_wire, to_wire
from pagesift.operators import catalogue
from pagesift.sources.tables import read_labelled_splits, union_fragments


def test_read_labelled_splits(spark, tmp_path):
    paths = {}
    for split, n in (("train", 3), ("test", 1)):
        p = str(tmp_path / split)
        spark.createDataFrame([(i, b"x") for i in range(n)], "label int, image binary").write.parquet(p)
        paths[split] = p
    got = sorted((r.split, r.label) for r in read_labelled_splits(spark, paths).collect())
    assert got == [("test", 0), ("train", 0), ("train", 1), ("train", 2)]


def test_union_fragments_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(1, 2.0)], "id int, b double")
    rows = union_fragments([a, b, a]).collect()
    assert len(rows) == 3 and rows[1].a is None and rows[0].b is None


def test_scan_and_fetch_from_storage(spark, tmp_path):
    root = tmp_path / "zone"
    (root / "train" / "memo_class_15").mkdir(parents=True)
    (root / "train" / "memo_class_15" / "img_0.jpg").write_bytes(b"memo text")
    (root / "val").mkdir()
    (root / "val" / "x.txt").write_bytes(b"\xff\xfe")
    (root / "val" / "a b" / "c").mkdir(parents=True)
    odd = ["val/a b/c/_empty", "val/a b/.hidden file#1.jpg", "_top"]
    for name in odd:
        (root / name).write_bytes(b"")
    listing = catalogue.scan_files(spark, str(root))
    assert sorted(listing.columns) == ["length", "modificationTime", "path"]
    manifest = catalogue.build_manifest(listing, str(root))
    assert {r.path for r in listing.collect()} == {
        f"{root}/{name}" for name in [*odd, "train/memo_class_15/img_0.jpg", "val/x.txt"]}
    assert catalogue.scan_files(spark, f"file://{root}").count() == 5
    manifest = manifest.union(spark.createDataFrame([(str(root / "gone.jpg"), None, "", None)], manifest.schema))
    got = {os.path.basename(r.image_path): (r.split, r.content, r.fetch_error is None)
           for r in catalogue.fetch_from_storage(manifest, str(root)).collect()}
    assert all(got[name.rsplit("/", 1)[-1]][1] == b"" for name in odd)
    assert got["img_0.jpg"] == ("train", b"memo text", True)
    assert got["x.txt"] == (None, b"\xff\xfe", True)
    assert got["gone.jpg"][1] is None and got["gone.jpg"][2] is False


def test_small_functions(spark):
    df = spark.createDataFrame([("hdfs://namenode-a:9000/data/raw/a.jpg", "news_article", 97.255, "x" * 301)],
                               "p string, c string, conf double, t string")
    r = df.select(strip_authority("p").alias("a"), *[c.alias(n) for c, n in zip(format_result("c", "conf"), ("u", "pct"))],
                  snippet("t").alias("s"), snippet("t", 200, always_ellipsis=True).alias("s2")).first()
    assert r.a == "/data/raw/a.jpg" and r.u == "NEWS_ARTICLE" and r.pct == "97.26%"
    assert len(r.s) == 303 and r.s.endswith("...") and len(r.s2) == 203
    all_bytes = bytes(range(256))
    back = spark.createDataFrame([(all_bytes,)], "b binary").select(from_wire(to_wire("b")).alias("x")).first().x
    assert bytes(back) == all_bytes
