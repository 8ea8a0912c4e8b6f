"""Compare a Spark result with an expected-result SQL query run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return norm(value.item())
    return value


def normalized(rows, cols) -> list[tuple]:
    out = [tuple(norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, repr(v)) for v in t))


def assert_same(df, sql: str, tables_dir: str) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()], cols)
    want = normalized(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
