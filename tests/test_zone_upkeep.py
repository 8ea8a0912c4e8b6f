"""Packing the raw zone and refreshing its gold table."""

import glob
from datetime import datetime, timedelta

import pytest

from pagesift.operators.ocr import PythonEngine
from pagesift.plans import zone_upkeep
from tests.compare import assert_same

ROOT = "/zone"
FIRST = datetime(2026, 3, 2)
LISTING = "path string, modificationTime timestamp, length long, content binary"


def listing(spark, files):
    """Made-up pages: path below the root, day of the last change, text."""
    return spark.createDataFrame([(f"{ROOT}/{path}", FIRST + timedelta(days=day), len(text), bytearray(text.encode()))
                                  for path, day, text in files], LISTING)


def test_packed_zone_holds_every_file(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        for _ in range(2):
            assert_same(zone_upkeep.pack_raw_zone(spark, tables), zone_upkeep.PACK_RAW_ZONE_SQL, tables)


def test_packed_files_are_few_and_keep_odd_names(spark, tmp_path):
    files = [(f"train/a_class_1/img_{i}.jpg", 0, "x" * 100) for i in range(50)]
    files += [("test/_b/.hidden", 0, ""), ("test/b_class_2/same.jpg", 0, "same"), ("loose.txt", 0, "same")]
    packed = {r["path"]: (r["split"], r["length"]) for r in
              zone_upkeep.pack_files(listing(spark, files), ROOT, str(tmp_path), file_bytes=2_000).collect()}
    assert len(packed) == 53 and packed["/zone/loose.txt"] == (None, 4) and packed["/zone/test/_b/.hidden"] == ("test", 0)
    count = {split: len(glob.glob(f"{tmp_path}/pages/*/split={split}/*.parquet")) for split in ("train", "test")}
    assert 1 < count["train"] <= 3 and count["test"] == 1
    assert zone_upkeep.pack_files(listing(spark, files).limit(0), ROOT, str(tmp_path / "none")).count() == 0


def test_refresh_reads_changed_pages_only(spark, tmp_path):
    def only_new_pages():
        def read(content):
            if content == b"old":
                raise AssertionError("an unchanged page was read again")
            return content.decode()
        return read

    gold, engine = str(tmp_path), PythonEngine(only_new_pages)
    first = [("train/a_class_1/kept.jpg", 0, "kept"), ("train/a_class_1/edited.jpg", 0, "before"), ("test/b_class_2/gone.jpg", 0, "gone")]
    start = zone_upkeep.refresh_gold(listing(spark, first), zone_upkeep.current_gold(spark, gold), gold, engine, ROOT)
    assert {r["action"] for r in start.collect()} == {"added"}

    second = [("train/a_class_1/kept.jpg", 0, "old"), ("train/a_class_1/edited.jpg", 3, "after"), ("val/new.jpg", 3, " new\npage ")]
    for expected in ({"kept": "kept", "edited": "updated", "new": "added"}, dict.fromkeys(("kept", "edited", "new"), "kept")):
        result = zone_upkeep.refresh_gold(listing(spark, second), zone_upkeep.current_gold(spark, gold), gold, engine, ROOT).collect()
        rows = {r["image_path"].rsplit("/", 1)[1][:-4]: r for r in result}
        assert {name: r["action"] for name, r in rows.items()} == expected
        assert {name: r["ocr_text"] for name, r in rows.items()} == {"kept": "kept", "edited": "after", "new": "new page"}
        assert all(r["error"] is None for r in result)
        assert (rows["edited"]["split"], rows["edited"]["category"], rows["edited"]["label"]) == ("train", "a", 1)
        assert (rows["new"]["split"], rows["new"]["category"], rows["new"]["label"]) == (None, "", None)


def test_refresh_needs_an_engine(spark, tmp_path):
    with pytest.raises(ValueError):
        zone_upkeep.refresh_gold(listing(spark, []), zone_upkeep.current_gold(spark, str(tmp_path)), str(tmp_path), None, ROOT)
