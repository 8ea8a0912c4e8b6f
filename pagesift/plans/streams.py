"""Streaming jobs run to completion over the topic and upload tables.

Each call starts its streams with a fresh checkpoint under the shared work
folder, drains everything available (``availableNow``), waits for the streams
to finish and returns the final state of their sinks.  In production the same
``start_*`` functions run with a processing-time trigger against Kafka and the
upload folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.paths import SPLITS
from pagesift.operators import catalogue, ingest
from pagesift.plans import classifier, publish
from pagesift.plans.raw_zone import zone_dir
from pagesift.plans.sqltext import image_decoded
from pagesift.session import new_run_dir
from pagesift.sources.tables import read_table, stream_table
from pagesift.streaming import inbound, landing

RAW_ROOT = "/data/raw/scans"

# Topic files that one micro-batch takes, so that a backlog comes in bounded steps.
FILES_PER_TRIGGER = 64


def _folders(spark: SparkSession, tables_dir: str) -> list[str]:
    layout = ingest.class_layout(read_table(spark, tables_dir, "class_names"))
    return [r.folder for r in layout.select("folder").collect()]  # split x class folders, 48 rows


def run_landing(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Land the whole image topic; returns (state folder, raw-zone folder)."""
    state = new_run_dir(spark, "land_image_stream")
    raw_root = f"{state}/raw"
    q = landing.start_landing(stream_table(spark, tables_dir, "image_topic", FILES_PER_TRIGGER), raw_root, state,
                              folders=_folders(spark, tables_dir))
    q.awaitTermination()
    return state, raw_root


def land_image_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the image topic as a stream and land one file per storage path."""
    state, raw_root = run_landing(spark, tables_dir)
    return landing.landed_result(spark, state, raw_root).select(
        "path", "split", "category", "label", "id", "content", "n_writes")


def stream_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of valid image records per split and in total, from the stream's state."""
    state = new_run_dir(spark, "stream_split_counts")
    q = landing.start_split_counts(stream_table(spark, tables_dir, "image_topic"), state)
    q.awaitTermination()
    return landing.split_counts_result(spark, state)


STREAM_SPLIT_COUNTS_SQL = f"""
WITH {image_decoded()},
c AS (SELECT splits.split, count(ok.topic_offset) AS n FROM splits LEFT JOIN ok USING (split) GROUP BY splits.split)
SELECT split, n FROM c UNION ALL SELECT 'total', sum(n)::BIGINT FROM c
"""


def hourly_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid image records and their bytes per hour and split, from the stream's state."""
    state = new_run_dir(spark, "hourly_landings")
    landing.start_hourly_counts(stream_table(spark, tables_dir, "image_topic", FILES_PER_TRIGGER), state).awaitTermination()
    return landing.hourly_counts_result(spark, state)


HOURLY_LANDINGS_SQL = f"""
WITH {image_decoded()}
SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour, split, count(*) AS n_records, sum(n_bytes)::BIGINT AS n_bytes
FROM ok JOIN image_topic USING (topic_offset) GROUP BY ALL
"""


def _named_files(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """``path`` and ``length`` of every file below ``raw_root``, as if it lay below ``root``."""
    below = F.substring("path", len(raw_root.rstrip("/")) + 2, 1 << 30)
    return catalogue.scan_files(spark, raw_root).select(F.concat(F.lit(root.rstrip("/") + "/"), below).alias("path"), "length")


def land_and_catalogue(spark: SparkSession, tables_dir: str, root: str = RAW_ROOT) -> DataFrame:
    """Land the image topic, then catalogue the landed files into a manifest.

    Every landed file is listed, whatever its name or size, and none is read;
    ``root`` is the raw zone's name recorded in the manifest.
    """
    state, raw_root = run_landing(spark, tables_dir)
    manifest = catalogue.build_manifest(_named_files(spark, raw_root, root), root)
    return catalogue.read_manifest(spark, catalogue.write_manifest(manifest, f"{state}/manifest"))


LAND_AND_CATALOGUE_SQL = f"""
WITH {image_decoded()}
SELECT DISTINCT '{RAW_ROOT}/' || split || '/' || slug || '_class_' || label || '/img_' || id || '.jpg' AS image_path,
       split, slug AS category, label
FROM ok
"""


def ingest_labelled_dataset(spark: SparkSession, tables_dir: str, root: str = RAW_ROOT) -> DataFrame:
    """From labelled scans to a catalogued raw zone: publish them, land the messages, write the manifest.

    Every run lands in the same folder, so a repeated one replaces files and adds
    none.  The manifest lists what this run landed: the file of a scan that has
    left the source stays but is no longer part of the dataset.  Scans that cannot
    be published and messages that cannot be landed go to reject tables with
    their reasons.
    """
    run, zone = new_run_dir(spark, "ingest_labelled_dataset"), f"{zone_dir(spark, tables_dir)}/ingested"
    publish.publish(spark, tables_dir, f"{run}/image_topic", f"{run}/publish_rejects")
    messages = (spark.readStream.schema("split string, id long, value binary").option("maxFilesPerTrigger", FILES_PER_TRIGGER)
                .parquet(f"{run}/image_topic"))
    # each path has one message, so the record id does for an offset
    landing.start_landing(messages.select(F.col("id").alias("topic_offset"), "value"), f"{zone}/raw", run,
                          folders=list(SPLITS)).awaitTermination()
    landed = landing.landed_paths(spark, run).select(F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("path"))
    files = _named_files(spark, f"{zone}/raw", root).join(landed, "path", "left_semi")
    manifest = catalogue.build_manifest(files, root, keep=["length"])
    written = catalogue.write_manifest(manifest, f"{zone}/manifest")
    return (spark.read.schema("image_path string, category string, label int, length long, split string").parquet(written)
            .select("image_path", "split", "category", "label", "length"))


def announce_inbound_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the upload listing as a stream and announce each accepted image once."""
    state = new_run_dir(spark, "announce_inbound_uploads")
    topic_dir = f"{state}/inbound_topic"
    q = inbound.start_announcer(stream_table(spark, tables_dir, "landing_files"), topic_dir, state)
    q.awaitTermination()
    return inbound.announced_result(spark, topic_dir)


ANNOUNCE_INBOUND_UPLOADS_SQL = """
SELECT CASE WHEN starts_with(path, 'file:/srv/intake/') THEN substr(path, 18) ELSE path END AS file_path,
       'INBOUND' AS status
FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files)
WHERE contains(name, '.') AND lower(regexp_extract(name, '\\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png')
"""


def run_routing(spark: SparkSession, tables_dir: str) -> str:
    """Classify and archive every inbound announcement; returns the state folder."""
    model, _ = classifier.trained_model(spark, tables_dir)
    state = new_run_dir(spark, "classify_and_route_inbound")
    queries = inbound.start_router(
        stream_table(spark, tables_dir, "inbound_events"), model, classifier.class_names(spark, tables_dir),
        read_table(spark, tables_dir, "landing_files"), f"{state}/archive_files", state)
    for q in queries:
        q.awaitTermination()
    return state


def classify_and_route_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archived document: its archive path, source, class and confidence."""
    return inbound.archive_result(spark, run_routing(spark, tables_dir))


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of archived documents per archive folder, from the archive log stream."""
    state = run_routing(spark, tables_dir)
    q = inbound.start_route_counts(spark, state)
    q.awaitTermination()
    return inbound.route_counts_result(spark, state)


def archive_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads not archived because an earlier document holds the same name in the same folder."""
    return inbound.collision_result(spark, run_routing(spark, tables_dir))


def trace_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every upload: archived, kept out by a name collision, rejected, unsupported or still waiting."""
    return inbound.upload_outcomes(spark, run_routing(spark, tables_dir), read_table(spark, tables_dir, "landing_files"),
                                   read_table(spark, tables_dir, "inbound_events"))
