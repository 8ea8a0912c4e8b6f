"""Image normalisation and publishing: JPEG geometry, error capture and count laws."""

import struct
import zlib

import pytest
from pyspark.sql import functions as F
from pagesift.plans import scans


def jpeg_frame(data: bytes):
    """(marker, height, width, components) of the first start-of-frame segment."""
    i = 2
    while i < len(data):
        assert data[i] == 0xFF
        marker = data[i + 1]
        length = struct.unpack(">H", data[i + 2:i + 4])[0]
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            h, w = struct.unpack(">HH", data[i + 5:i + 9])
            return marker, h, w, data[i + 9]
        i += 2 + length
    raise AssertionError("no frame header")


def png(width: int, height: int, color_type: int, channels: int) -> bytes:
    """A small synthetic PNG (made up for the test) with a gradient."""
    raw = b"".join(b"\x00" + bytes((x * 7 + y) % 256 for x in range(width) for _ in range(channels))
                   for y in range(height))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_payload_gate_boundary(spark):
    from pagesift.operators import ingest

    df = spark.createDataFrame([(b"x" * 10,), (b"x" * 11,)], "image binary")
    got = sorted((r.n_bytes, r.kept) for r in ingest.payload_gate(df, "image", 10).collect())
    assert got == [(10, True), (11, False)]


def test_cap_per_split_100(spark, sf001):
    capped = scans.cap_per_split(spark, sf001, 100)
    sizes = {r.split: r["count"] for r in scans.scans(spark, sf001).groupBy("split").count().collect()}
    got = {r.split: r["count"] for r in capped.groupBy("split").count().collect()}
    assert got == {s: min(100, n) for s, n in sizes.items()}
    assert scans.cap_per_split(spark, sf001, 2).agg(F.max("id")).first()[0] == 1


def test_wire_roundtrip_is_lossless(spark, odd_dir):
    assert all(r.same for r in scans.wire_roundtrip(spark, odd_dir).collect())


def test_fit_golden_sizes(spark):
    from pagesift.operators import ingest

    df = spark.createDataFrame([(762, 1000), (2000, 1000), (1700, 2200), (800, 1062), (5000, 2)], "width int, height int")
    got = [(r.out_width, r.out_height) for r in ingest.fitted_sizes(df).collect()]
    assert got == [(762, 1000), (1000, 500), (772, 1000), (753, 999), (1000, 1)]
