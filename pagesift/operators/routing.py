"""Inbound uploads: accepting files, resolving announcements and archiving by class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.paths import (
    ARCHIVE_ROOT, UNREADABLE_FOLDER, archive_path, category_slug, extension, file_name, strip_file_scheme,
)
from pagesift.functions.wire import inbound_message_fields, with_parsed_json

WORKING_DIR = "/srv/intake"


def accept_upload_types(listing: DataFrame) -> DataFrame:
    """path, file_name, extension and whether the file is an accepted image upload."""
    name = file_name("path")
    ext = extension(name)
    return listing.select("path", name.alias("file_name"), ext.alias("extension"),
                          ext.isin("jpg", "jpeg", "png").alias("accepted"))


def parse_inbound(events: DataFrame, working_dir: str = WORKING_DIR) -> DataFrame:
    """Parsed announcements: file_path, local_path, file_name, safe, accepted, parse_error."""
    fields = inbound_message_fields("value", working_dir)
    return with_parsed_json(events, text_field=None).select("topic_offset", "value", *[c.alias(n) for n, c in fields.items()])


def with_existence(parsed: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``exists``: the resolved local path is a file of the upload listing.

    The listing is reduced to its distinct local paths first; the join is a
    left equi-join on the path (AQE may broadcast a small listing).
    """
    files = listing.select(strip_file_scheme("path").alias("_local")).distinct().withColumn("_hit", F.lit(True))
    joined = parsed.join(files, parsed["local_path"] == files["_local"], "left")
    return joined.withColumn("exists", F.coalesce(F.col("_hit"), F.lit(False))).drop("_local", "_hit")


def route_reason(df: DataFrame) -> F.Column:
    """Why an announcement cannot be routed; NULL when it can."""
    return (F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
            .when(~F.col("safe"), F.lit("file_path has a '..' segment"))
            .when(~F.col("accepted"), F.lit("not a jpg, jpeg or png upload"))
            .when(~F.col("exists"), F.lit("file does not exist")))


def archive_folder(category: F.Column | str, blank: F.Column) -> F.Column:
    """Archive folder of a document: the slugged predicted class, or 'unreadable'."""
    return F.when(blank, F.lit(UNREADABLE_FOLDER)).otherwise(category_slug(category))


def with_archive_path(df: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    return df.withColumn("archive_path", archive_path("folder", "file_name", root))

