"""Fragments shared by the expected-result SQL queries (DuckDB dialect)."""

from __future__ import annotations

from pagesift.functions.text import DEFAULT_STOP_WORDS, WHITESPACE


def blank(col: str = "ocr_text") -> str:
    """NULL, empty or only characters of the white-space set."""
    return f"({col} IS NULL OR trim({col}, '{WHITESPACE}') = '')"


def tokens(col: str = "ocr_text") -> str:
    """Tokens with full Unicode lower-casing.

    DuckDB's lower() uses the simple mapping, so the two context-free
    differences that matter here are applied by hand: capital dotted I becomes
    'i' + U+0307, and a sigma that ends a word becomes final sigma.
    """
    lowered = (f"regexp_replace(lower(replace(coalesce({col}, ''), 'İ', 'i' || chr(775))), "
               f"'(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')")
    found = f"regexp_extract_all({lowered}, '[\\p{{L}}\\p{{N}}_]{{2,}}')"
    stops = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)
    return f"list_filter({found}, lambda t: NOT list_contains([{stops}], t))"


def usable_where(split: str | None = None) -> str:
    cond = f"NOT {blank()} AND label IS NOT NULL"
    return cond + (f" AND split = '{split}'" if split else "")


def utf8(col: str) -> str:
    """Bytes decoded as UTF-8, NULL when invalid."""
    return f"try(decode({col}))"


def clean_line(text: str) -> str:
    """Strip the white-space set from both ends, then line feeds to spaces."""
    return f"replace(trim({text}, '{WHITESPACE}'), chr(10), ' ')"


def inbound_resolved(working_dir: str = "/srv/intake") -> str:
    """CTE chain ending in ``n``: parseable announcements with local path, name and safety."""
    return f"""e AS (SELECT topic_offset, {utf8('value')} AS s FROM inbound_events),
j AS (SELECT topic_offset, s FROM e
      WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
        AND json_type(s::JSON, '$.file_path') = 'VARCHAR'),
f AS (SELECT topic_offset, json_extract_string(s, '$.file_path') AS file_path FROM j),
r AS (SELECT topic_offset, file_path, regexp_replace(file_path, '^file:', '') AS p FROM f WHERE file_path <> ''),
n AS (SELECT topic_offset, file_path,
             CASE WHEN starts_with(p, '/') THEN p ELSE '{working_dir.rstrip('/')}/' || p END AS local_path
      FROM r)"""


def image_decoded() -> str:
    """CTE chain ending in ``x``: image-topic records with typed fields, n_bytes and first error."""
    def integer(field, sql_type):
        return (f"CASE WHEN is_obj AND json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract(j, '$.{field}') AS {sql_type}) END AS {field}")

    def string(field, alias=None):
        return (f"CASE WHEN is_obj AND json_type(j, '$.{field}') = 'VARCHAR' "
                f"THEN json_extract_string(j, '$.{field}') END AS {alias or field}")

    return f"""e AS (SELECT topic_offset, value, {utf8('value')} AS s FROM image_topic),
v AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s::JSON END AS j FROM e),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM v),
t AS (SELECT topic_offset, value, s, j, is_obj, {integer('id', 'BIGINT')}, {string('split')},
             {integer('label', 'INTEGER')}, {string('category')}, {integer('width', 'INTEGER')},
             {integer('height', 'INTEGER')}, {string('image_bytes', 'img')} FROM o),
d AS (SELECT *, CASE WHEN img IS NOT NULL AND NOT regexp_matches(img, '[^\\x00-\\xff]')
                     THEN length(img)::BIGINT END AS n_bytes FROM t),
x AS (SELECT *, CASE
        WHEN s IS NULL THEN 'value is not valid UTF-8'
        WHEN j IS NULL THEN 'value is not JSON'
        WHEN NOT is_obj THEN 'value is not a JSON object'
        WHEN id IS NULL THEN 'id is missing or not an integer'
        WHEN id < 0 THEN 'id is negative'
        WHEN label IS NULL THEN 'label is missing or not an integer'
        WHEN label < 0 THEN 'label is negative'
        WHEN split IS NULL OR split NOT IN ('train', 'test', 'validation') THEN 'split is missing or unknown'
        WHEN category IS NULL OR length(category) = 0 OR contains(category, '/') OR contains(category, '\\')
             OR contains(category, '..') THEN 'category is missing, empty or unsafe'
        WHEN img IS NULL THEN 'image_bytes is missing or not a string'
        WHEN n_bytes IS NULL THEN 'image_bytes has a character above U+00FF'
      END AS error FROM d),
ok AS (SELECT *, lower(replace(category, ' ', '_')) AS slug FROM x WHERE error IS NULL),
splits AS (SELECT * FROM (VALUES ('train'), ('test'), ('validation')) sp(split))"""
