"""Jobs over the upload folder listing and the inbound announcement topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.text import WHITESPACE, decode_utf8, normalize_text, snippet, strip_ws
from pagesift.operators import routing
from pagesift.functions.paths import strip_file_scheme
from pagesift.functions.wire import encode_inbound_message
from pagesift.plans.sqltext import clean_line, inbound_resolved, utf8
from pagesift.session import new_run_dir
from pagesift.sources.tables import read_table
from pagesift.sources.topics import write_topic

WORKING_DIR = routing.WORKING_DIR


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def inbound_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inbound_events")


def normalize_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's text layer as one clean line (NULL when the bytes are not UTF-8)."""
    return landing_files(spark, tables_dir).select("path", normalize_text(decode_utf8("content")).alias("text"))


NORMALIZE_PAGE_TEXT_SQL = f"""
SELECT path, {clean_line(utf8('content'))} AS text FROM landing_files
"""


def text_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 300 characters of each readable upload's text, with '...' when cut."""
    text = decode_utf8("content")
    return (landing_files(spark, tables_dir).filter(text.isNotNull())
            .select("path", snippet(strip_ws(text)).alias("snippet")))


TEXT_SNIPPETS_SQL = f"""
WITH t AS (SELECT path, trim({utf8('content')}, '{WHITESPACE}') AS s FROM landing_files
           WHERE {utf8('content')} IS NOT NULL)
SELECT path, CASE WHEN length(s) > 300 THEN substr(s, 1, 300) || '...' ELSE s END AS snippet FROM t
"""


def accept_upload_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each upload is an accepted image (jpg, jpeg or png, any case)."""
    return routing.accept_upload_types(landing_files(spark, tables_dir).select("path"))


ACCEPT_UPLOAD_TYPES_SQL = """
SELECT path, file_name, extension, extension IN ('jpg', 'jpeg', 'png') AS accepted FROM (
  SELECT path, file_name,
         CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS extension
  FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files))
"""


def resolved_inbound(spark: SparkSession, tables_dir: str, working_dir: str = WORKING_DIR) -> DataFrame:
    parsed = routing.parse_inbound(inbound_events(spark, tables_dir), working_dir)
    return routing.with_existence(parsed, landing_files(spark, tables_dir).select("path"))


def resolve_inbound_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parseable announcement's local path, file name and routing checks."""
    return (resolved_inbound(spark, tables_dir).filter(F.col("parse_error").isNull())
            .select("topic_offset", "file_path", "local_path", "file_name", "safe", "accepted", "exists"))


RESOLVE_INBOUND_PATHS_SQL = f"""
WITH {inbound_resolved()},
m AS (SELECT *, regexp_extract(local_path, '([^/]*)$', 1) AS file_name,
             NOT list_contains(string_split(local_path, '/'), '..') AS safe FROM n)
SELECT topic_offset, file_path, local_path, file_name, safe,
       safe AND (CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1))
                      ELSE '' END) IN ('jpg', 'jpeg', 'png') AS accepted,
       local_path IN (SELECT regexp_replace(path, '^file:', '') FROM landing_files) AS "exists"
FROM m
"""


def quarantine_inbound_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announcements that cannot be routed, with the raw record and a reason."""
    df = resolved_inbound(spark, tables_dir)
    reason = routing.route_reason(df)
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("topic_offset", "value", "reason")


def inbound_reannouncements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files announced more than once on the inbound topic, with first and last offsets.

    Announcements are grouped by their resolved local path, so the relative,
    absolute and 'file:' spellings of one upload count together.
    """
    parsed = routing.parse_inbound(inbound_events(spark, tables_dir)).filter(F.col("parse_error").isNull())
    return (parsed.groupBy("local_path")
            .agg(F.count(F.lit(1)).alias("n_announcements"),
                 F.min("topic_offset").alias("first_offset"), F.max("topic_offset").alias("last_offset"))
            .filter(F.col("n_announcements") > 1))


INBOUND_REANNOUNCEMENTS_SQL = f"""
WITH {inbound_resolved()}
SELECT local_path, count(*) AS n_announcements, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM n GROUP BY local_path HAVING count(*) > 1
"""


QUARANTINE_INBOUND_EVENTS_SQL = f"""
WITH ev AS (SELECT topic_offset, value, {utf8('value')} AS s FROM inbound_events),
v AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s::JSON END AS j FROM ev),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM v),
f AS (SELECT *, CASE WHEN is_obj AND json_type(j, '$.file_path') = 'VARCHAR'
                          AND json_extract_string(j, '$.file_path') <> ''
                     THEN json_extract_string(j, '$.file_path') END AS file_path FROM o),
r AS (SELECT *, CASE WHEN starts_with(regexp_replace(file_path, '^file:', ''), '/')
                     THEN regexp_replace(file_path, '^file:', '')
                     ELSE '/srv/intake/' || regexp_replace(file_path, '^file:', '') END AS local_path FROM f),
m AS (SELECT *, regexp_extract(local_path, '([^/]*)$', 1) AS file_name FROM r),
c AS (SELECT *, NOT list_contains(string_split(local_path, '/'), '..') AS safe,
             (CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1))
                   ELSE '' END) IN ('jpg', 'jpeg', 'png') AS ext_ok,
             local_path IN (SELECT regexp_replace(path, '^file:', '') FROM landing_files) AS present FROM m),
q AS (SELECT topic_offset, value, CASE
        WHEN s IS NULL THEN 'value is not valid UTF-8'
        WHEN j IS NULL THEN 'value is not JSON'
        WHEN NOT is_obj THEN 'value is not a JSON object'
        WHEN file_path IS NULL THEN 'file_path is missing, empty or not a string'
        WHEN NOT safe THEN 'file_path has a ''..'' segment'
        WHEN NOT ext_ok THEN 'not a jpg, jpeg or png upload'
        WHEN NOT present THEN 'file does not exist'
      END AS reason FROM c)
SELECT topic_offset, value, reason FROM q WHERE reason IS NOT NULL
"""


def missed_uploads(listing: DataFrame, events: DataFrame, working_dir: str = WORKING_DIR) -> DataFrame:
    """(file_path, status) of a new announcement for each accepted upload that no announcement refers to."""
    announced = (routing.parse_inbound(events, working_dir).where("parse_error IS NULL")
                 .select(F.col("local_path").alias("announced")).distinct())
    uploads = (routing.accept_upload_types(listing.select("path")).where("accepted")
               .select(strip_file_scheme("path").alias("local")))
    inside = working_dir.rstrip("/") + "/"
    relative = F.when(F.startswith("local", F.lit(inside)), F.substring("local", len(inside) + 1, 1 << 30))
    return (uploads.join(announced, F.col("local") == F.col("announced"), "left_anti")
            .select(F.coalesce(relative, "local").alias("file_path"), F.lit("INBOUND").alias("status")))


def recover_missed_uploads(spark: SparkSession, tables_dir: str, topic_target: str | None = None,
                           kafka_servers: str | None = None) -> DataFrame:
    """Announce the accepted uploads whose announcement was lost; returns the new announcements."""
    missed = missed_uploads(landing_files(spark, tables_dir), inbound_events(spark, tables_dir)).persist()
    write_topic(missed.select("file_path", encode_inbound_message("file_path").alias("value")),
                topic_target or f"{new_run_dir(spark, 'recover_missed_uploads')}/inbound_topic", kafka_servers, "inbound")
    return missed


RECOVER_MISSED_UPLOADS_SQL = f"""
WITH {inbound_resolved()}
SELECT replace(path, 'file:/srv/intake/', '') AS file_path, 'INBOUND' AS status
FROM ({ACCEPT_UPLOAD_TYPES_SQL})
WHERE accepted AND regexp_replace(path, '^file:', '') NOT IN (SELECT local_path FROM n)
"""
