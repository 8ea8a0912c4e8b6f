"""Inbound uploads as streams: announce new files, then classify and archive them.

Announcing reads the upload folder as a file stream and writes one JSON
message per accepted image to the inbound topic.  The file source and the
Parquet topic sink share one checkpoint, so a file is announced exactly once
across restarts.

Routing runs in two steps, each a query with its own checkpoint:

* the first judges the announcements.  Those that cannot be routed (bad JSON,
  unsafe path, wrong extension, missing file, unreadable bytes) go to a reject
  table with a reason.  Every other upload is read and classified once per
  micro-batch, however often it was announced, and its announcements go to the
  routing log with their archive path;
* the second reads that log as a stream and keeps the first announcement of
  each archive path as a streaming aggregate.  Announcements are reduced before
  they are shuffled, so a path announced a million times is one row per task,
  and the decision never re-reads the archive.  Only winners' bytes are copied,
  and files are created without overwriting.

Tables of a batch are written to ``batch_id=N`` folders once, so a replayed
batch adds nothing.  Collisions are the logged announcements that didn't win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagesift.functions.paths import ARCHIVE_ROOT, UPLOAD_EXTENSIONS, extension, file_name, strip_file_scheme
from pagesift.functions.text import is_blank, strip_ws
from pagesift.functions.wire import PARSED, encode_inbound_message, json_string, with_parsed_json
from pagesift.operators import model as clf
from pagesift.operators import ocr, routing
from pagesift.operators.catalogue import fetch_from_storage
from pagesift.sources.blobs import make_dirs, write_files
from pagesift.sources.versions import write_batch_once
from pagesift.streaming.sinks import read_file_sink, read_or_empty, read_snapshot, start_with_state_partitions

ARCHIVE_LOG_SCHEMA = ("archive_path string, folder string, source_path string, category string, "
                      "confidence double, topic_offset bigint, batch_id bigint, attempt string")
ROUTED_SCHEMA = ("topic_offset bigint, archive_path string, folder string, source_path string, category string, "
                 "confidence double, batch_id bigint, attempt string")
REJECT_SCHEMA = "topic_offset bigint, value binary, reason string, batch_id bigint, attempt string"


def announcements(files: DataFrame, working_dir: str = routing.WORKING_DIR) -> DataFrame:
    """Accepted image files as inbound messages ``(file_path, value)``."""
    prefix = "file:" + working_dir.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    accepted = extension(file_name("path")).isin(*UPLOAD_EXTENSIONS)
    return files.filter(accepted).select(rel.alias("file_path"), encode_inbound_message(rel).alias("value"))


def start_announcer(files_stream: DataFrame, topic_dir: str, state_dir: str, working_dir: str = routing.WORKING_DIR,
                    available_now: bool = True) -> StreamingQuery:
    writer = (announcements(files_stream, working_dir).writeStream.format("parquet")
              .option("path", topic_dir).option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def announced_result(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The announcements on the topic, parsed back into (file_path, status)."""
    msgs = with_parsed_json(read_file_sink(spark, "file_path string, value binary", topic_dir), text_field=None)
    v = F.col(PARSED)
    return msgs.select(json_string(v, "file_path").alias("file_path"), json_string(v, "status").alias("status"))


def _fetched(paths: DataFrame, uploads: DataFrame | str) -> DataFrame:
    """``local_path, content`` of those ``paths`` that are there.

    ``uploads`` is the folder that holds them, read by path, or a listing with bytes.
    """
    if isinstance(uploads, str):
        return fetch_from_storage(paths, uploads, "local_path").where("fetch_error IS NULL").drop("fetch_error")
    listed = uploads.select(strip_file_scheme("path").alias("local_path"), "content")
    return listed.join(paths, "local_path", "left_semi")


def classified_uploads(paths: DataFrame, uploads: DataFrame | str, model, names: DataFrame, engine) -> DataFrame:
    """``local_path, folder, category, confidence, error`` of each upload that exists, read once.

    The page bytes are dropped once the text is extracted.
    """
    text = ocr.extract_text(_fetched(paths, uploads), engine).drop("content")
    scored = clf.decode_labels(clf.predict(model, text), names)
    blank = is_blank(strip_ws("raw_text"))
    return scored.select(
        "local_path", routing.archive_folder(F.col("category"), blank).alias("folder"),
        F.when(blank, F.lit(clf.UNREADABLE)).otherwise(F.col("category")).alias("category"),
        F.when(blank, F.lit(0.0)).otherwise(F.col("confidence")).alias("confidence"), "error").dropDuplicates(["local_path"])


def _judge_batch(uploads: DataFrame | str, model, names: DataFrame, state_dir: str, working_dir: str, engine):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = routing.parse_inbound(batch, working_dir).withColumn("exists", F.lit(True))
        parsed = parsed.withColumn("reason", routing.route_reason(parsed)).persist()
        results = classified_uploads(parsed.where("reason IS NULL").select("local_path").distinct(), uploads, model, names,
                                     engine).withColumn("exists", F.lit(True)).persist()
        try:
            judged = parsed.drop("exists").join(results, "local_path", "left")
            unreadable = F.concat(F.lit("upload is unreadable: "), F.col("error"))
            missing = F.when(F.col("exists").isNull(), F.lit("file does not exist"))
            judged = judged.withColumn("reason", F.coalesce("reason", missing, unreadable))
            routed = routing.with_archive_path(judged.where("reason IS NULL"), ARCHIVE_ROOT)
            write_batch_once(routed.select("topic_offset", "archive_path", "folder", F.col("local_path").alias("source_path"),
                                           "category", "confidence"), f"{state_dir}/routed", batch_id)
            write_batch_once(judged.where("reason IS NOT NULL").select("topic_offset", "value", "reason"),
                             f"{state_dir}/rejects", batch_id)
        finally:
            results.unpersist()
            parsed.unpersist()

    return handle


def first_announcements(routed: DataFrame) -> DataFrame:
    """``archive_path, first, seen``: the announcement that owns each path.

    The one with the smallest offset wins among those that arrive together; a
    later arrival never takes a path over.  ``seen`` is the last arrival, so a
    path is new when its owner arrived then.
    """
    owner = F.struct("arrival", "topic_offset", "source_path", "folder", "category", "confidence")
    # the time is one value per micro-batch, the same when it is replayed
    return (routed.withColumn("arrival", F.current_timestamp()).groupBy("archive_path")
            .agg(F.min(owner).alias("first"), F.max("arrival").alias("seen")))


def _archive_batch(uploads: DataFrame | str, archive_root: str, state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        winners = batch.where("first.arrival = seen").select("archive_path", "first.*").persist()
        try:
            files = _fetched(winners.select(F.col("source_path").alias("local_path")), uploads)
            files = winners.select("archive_path", "source_path").join(files, F.col("source_path") == F.col("local_path"))
            rel = F.substring("archive_path", len(ARCHIVE_ROOT.rstrip("/")) + 2, 1 << 30)
            write_files(files.select(rel.alias("path"), "content"), archive_root, overwrite=False)
            write_batch_once(winners.select("archive_path", "folder", "source_path", "category", "confidence",
                                            "topic_offset"), f"{state_dir}/archive", batch_id)
        finally:
            winners.unpersist()

    return handle


def start_router(events_stream: DataFrame, model, names: DataFrame, uploads: DataFrame | str, archive_root: str,
                 state_dir: str, working_dir: str = routing.WORKING_DIR, engine=None,
                 available_now: bool = True, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Classify and archive every routable announcement; reject the rest.

    ``uploads`` is the upload folder, or a table that lists it with its bytes.
    With ``available_now`` the archive query starts once all announcements are judged.
    """
    engine = engine or ocr.TextLayerEngine()
    ocr.require_engine(engine)
    spark = events_stream.sparkSession

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    make_dirs(state_dir, ["routed"])
    judge = trigger(events_stream.writeStream.foreachBatch(_judge_batch(uploads, model, names, state_dir, working_dir, engine))
                    .option("checkpointLocation", f"{state_dir}/checkpoint_routed")).start()
    if available_now:
        judge.awaitTermination()
    routed = spark.readStream.schema(ROUTED_SCHEMA).parquet(f"{state_dir}/routed")
    archive = start_with_state_partitions(
        trigger(first_announcements(routed).writeStream.outputMode("update")
                .foreachBatch(_archive_batch(uploads, archive_root, state_dir))
                .option("checkpointLocation", f"{state_dir}/checkpoint_archive")), spark, state_partitions)
    return [judge, archive]


def archive_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_or_empty(spark, ARCHIVE_LOG_SCHEMA, f"{state_dir}/archive").select(
        "archive_path", "source_path", "category", "confidence", "topic_offset")


def collision_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Announcements not archived because their archive path was already taken.

    ``same_source`` tells a re-announcement of the very file that holds the
    path apart from a different upload that happens to share name and class.
    """
    winners = archive_result(spark, state_dir).select(
        F.col("archive_path").alias("won_path"), F.col("topic_offset").alias("winner_offset"),
        F.col("source_path").alias("winner_source_path"))
    routed = read_or_empty(spark, ROUTED_SCHEMA, f"{state_dir}/routed")
    return (routed.join(winners, (F.col("archive_path") == F.col("won_path")) & (F.col("topic_offset") != F.col("winner_offset")))
            .select("topic_offset", "archive_path", "source_path", "winner_offset", "winner_source_path",
                    (F.col("source_path") == F.col("winner_source_path")).alias("same_source")))


def upload_outcomes(spark: SparkSession, state_dir: str, listing: DataFrame, events: DataFrame,
                    working_dir: str = routing.WORKING_DIR) -> DataFrame:
    """What became of every file of the upload folder.

    ``outcome`` is "unsupported" for files that are no images, "waiting" without
    an announcement, "archived" for the file that holds its archive path,
    "collided" if another one holds it, and "rejected" if no announcement of it
    could be routed.  Result: ``path, outcome, n_announced, first_offset,
    archive_path``.
    """
    announced = (routing.parse_inbound(events, working_dir).where("parse_error IS NULL").groupBy("local_path")
                 .agg(F.count("*").alias("n_announced"), F.min("topic_offset").alias("first_offset")))
    # an upload has one class per model, but may be judged in several batches
    routed = (read_or_empty(spark, ROUTED_SCHEMA, f"{state_dir}/routed").groupBy(F.col("source_path").alias("routed_source"))
              .agg(F.min_by("archive_path", "topic_offset").alias("archive_path")))
    holders = archive_result(spark, state_dir).select(F.col("archive_path").alias("held_path"), F.col("source_path").alias("holder"))
    files = routing.accept_upload_types(listing.select("path")).withColumn("file", strip_file_scheme("path"))
    traced = (files.join(announced, F.col("file") == F.col("local_path"), "left")
              .join(routed, F.col("file") == F.col("routed_source"), "left")
              .join(holders, F.col("archive_path") == F.col("held_path"), "left"))
    outcome = (F.when(~F.col("accepted"), "unsupported").when(F.col("n_announced").isNull(), "waiting")
               .when(F.col("archive_path").isNull(), "rejected").when(F.col("holder") == F.col("file"), "archived")
               .otherwise("collided"))
    return traced.select("path", outcome.alias("outcome"), F.coalesce("n_announced", F.lit(0)).alias("n_announced"),
                         "first_offset", "archive_path")


def reject_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_or_empty(spark, REJECT_SCHEMA, f"{state_dir}/rejects").drop("batch_id", "attempt")


def start_route_counts(spark: SparkSession, state_dir: str, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Running count of distinct archived paths per folder, reading the archive log as a stream.

    ``dropDuplicates`` on the archive path keeps the count exact even if a
    replayed batch rewrites its log files.
    """
    archive = (spark.readStream.schema(ARCHIVE_LOG_SCHEMA).parquet(f"{state_dir}/archive")
               .dropDuplicates(["archive_path"]))
    counts = archive.groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    out = f"{state_dir}/route_counts"

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", f"{state_dir}/route_counts_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, spark, state_partitions)


def route_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_snapshot(spark, "folder string, n bigint", f"{state_dir}/route_counts")
