"""Restoring lost and damaged raw-zone files from the topic that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators.catalogue import fetch_from_storage, scan_files
from pagesift.operators.ranking import stored
from pagesift.operators.topic import decode_image_messages, valid_records
from pagesift.sources.blobs import write_files


def repair_zone(topic: DataFrame, root: str) -> DataFrame:
    """Bring the files under ``root`` back in line with the image topic.

    A file should hold the bytes of the latest valid record of its path.  Topic
    and zone are compared by checksum, so images move between tasks only for the
    files that are written: those that are missing or differ.  Others stay as
    they are, also files that no record accounts for.

    Result, one row per file: ``path`` below ``root``, ``action`` ('restored',
    'replaced', 'kept' or 'unknown'), and ``length`` and ``sha256`` of the bytes
    now stored.  A second run keeps everything.
    """
    digest = F.sha2("content", 256)
    valid = valid_records(decode_image_messages(topic))
    latest = (valid.select("path", "topic_offset", F.octet_length("content").cast("long").alias("length"), digest.alias("sha256"))
              .groupBy("path").agg(F.max(F.struct("topic_offset", "length", "sha256")).alias("due")))
    found = (fetch_from_storage(scan_files(topic.sparkSession, root).select("path"), root, "path").where("fetch_error IS NULL")
             .select(F.substring("path", len(root.rstrip("/")) + 2, 1 << 30).alias("found_path"),
                     F.octet_length("content").cast("long").alias("found_length"), digest.alias("found_sha256")))
    action = (F.when(F.col("path").isNull(), "unknown").when(F.col("found_path").isNull(), "restored")
              .when(F.col("found_sha256") == F.col("due.sha256"), "kept").otherwise("replaced"))
    actions = stored(latest.join(found, F.col("path") == F.col("found_path"), "full").select(
        F.coalesce("path", "found_path").alias("path"), action.alias("action"), F.col("due.topic_offset").alias("due_offset"),
        F.coalesce("due.length", "found_length").alias("length"), F.coalesce("due.sha256", "found_sha256").alias("sha256")), "actions")

    wanted = actions.where("action IN ('restored', 'replaced')").select("due_offset")
    records = topic.join(wanted, F.col("topic_offset") == F.col("due_offset"), "left_semi")
    write_files(valid_records(decode_image_messages(records)), root, overwrite=True)
    return actions.drop("due_offset")
