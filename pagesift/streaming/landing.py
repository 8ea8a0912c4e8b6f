"""Consuming the image topic: land each record as a file, count records per split.

Landing runs as ``foreachBatch`` over the topic stream.  Each micro-batch

1. decodes and validates every record (the same column expressions as batch);
2. reduces valid records to one row per storage path, the latest offset
   winning, so a path is written once per batch whatever the resend count;
3. writes those files under the raw-zone root (temp name + move), except where
   an earlier batch landed a later offset already; that is looked up for the
   batch's own record ids (`streaming.offsets`), not in the log;
4. writes the batch's landing log and reject table into ``batch_id=N``
   folders once: a replayed batch (after a crash between the sink and the
   checkpoint commit) finds its committed output and adds nothing.

The log holds paths, offsets and counts; the bytes are in the files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagesift.operators import topic
from pagesift.operators.catalogue import fetch_from_storage
from pagesift.sources.blobs import make_dirs, write_files
from pagesift.sources.versions import write_batch_once
from pagesift.streaming.offsets import landed_offsets, remember_offsets
from pagesift.streaming.sinks import read_or_empty, read_snapshot, start_with_state_partitions

LOG_SCHEMA = ("path string, split string, category string, label int, id bigint, "
              "topic_offset bigint, n_writes bigint, batch_id bigint, attempt string")
REJECT_SCHEMA = "topic_offset bigint, value binary, reason string, batch_id bigint, attempt string"


def _land_batch(raw_root: str, log_dir: str, reject_dir: str):
    offset_dir = f"{log_dir}_offsets"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode_image_messages(batch, keep=("value",)).persist()
        try:
            valid = topic.valid_records(decoded)
            per_path = valid.groupBy("path").agg(
                F.first("split").alias("split"), F.first("slug").alias("category"),
                F.first("label").alias("label"), F.first("id").alias("id"),
                F.max_by("content", "topic_offset").alias("content"),
                F.max("topic_offset").alias("topic_offset"),
                F.count(F.lit(1)).alias("n_writes"),
            ).persist()
            newest = (per_path.join(landed_offsets(per_path, offset_dir), F.col("path") == F.col("landed_path"), "left")
                      .where(F.col("landed_offset").isNull() | (F.col("landed_offset") <= F.col("topic_offset"))))
            write_files(newest, raw_root, overwrite=True)
            remember_offsets(per_path, offset_dir)
            write_batch_once(per_path.drop("content"), log_dir, batch_id)
            per_path.unpersist()
            write_batch_once(topic.rejected_records(decoded), reject_dir, batch_id)
        finally:
            decoded.unpersist()

    return handle


def start_landing(topic_stream: DataFrame, raw_root: str, state_dir: str, folders: list[str] | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start landing ``topic_stream`` into ``raw_root``; logs and checkpoint live in ``state_dir``."""
    if folders:
        make_dirs(raw_root, folders)
    writer = (topic_stream.writeStream
              .foreachBatch(_land_batch(raw_root, f"{state_dir}/log", f"{state_dir}/rejects"))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def landed_paths(spark: SparkSession, state_dir: str) -> DataFrame:
    """``path`` of every file that the stream landed."""
    return read_or_empty(spark, LOG_SCHEMA, f"{state_dir}/log").select("path").distinct()


def landed_result(spark: SparkSession, state_dir: str, raw_root: str) -> DataFrame:
    """One row per landed path: its file's bytes and the number of valid writes."""
    log = read_or_empty(spark, LOG_SCHEMA, f"{state_dir}/log")
    landed = log.groupBy("path").agg(
        F.first("split").alias("split"), F.first("category").alias("category"),
        F.first("label").alias("label"), F.first("id").alias("id"),
        F.sum("n_writes").cast("bigint").alias("n_writes"),
    ).withColumn("file", F.concat(F.lit(raw_root.rstrip("/") + "/"), "path"))
    fetched = fetch_from_storage(landed, raw_root, "file")
    lost = F.raise_error(F.concat(F.lit("a landed file is gone: "), "fetch_error"))
    return fetched.withColumn("content", F.when(F.col("fetch_error").isNull(), F.col("content")).otherwise(lost))


def rejected_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_or_empty(spark, REJECT_SCHEMA, f"{state_dir}/rejects").drop("batch_id", "attempt")


def start_split_counts(topic_stream: DataFrame, state_dir: str, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Running count of valid records per split (resends counted), checkpointed state.

    A stateful streaming aggregation in complete mode; every trigger writes a
    snapshot of the updated counts, and readers take the newest one.
    """
    fields = topic.decode_image_messages(topic_stream)
    counts = fields.filter(F.col("valid")).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    out = f"{state_dir}/counts"

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, topic_stream.sparkSession, state_partitions)


def split_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = read_snapshot(spark, "split string, n bigint", f"{state_dir}/counts")
    return topic.with_totals(counts)


HOURS_SCHEMA = "hour timestamp, split string, n_records bigint, n_bytes bigint, batch_id bigint, attempt string"


def start_hourly_counts(topic_stream: DataFrame, state_dir: str, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Valid records and image bytes for each hour of broker time and split.

    Each trigger writes the hours that it changed.  A late record corrects its
    own hour, however late it is, so no hour is ever closed; the state is three
    rows an hour.
    """
    valid = topic.decode_image_messages(topic_stream, keep=("broker_ts",)).where("valid")
    hours = (valid.groupBy(F.window("broker_ts", "1 hour").alias("hour"), "split")
             .agg(F.count("*").alias("n_records"), F.sum("n_bytes").cast("bigint").alias("n_bytes"))
             .select(F.col("hour.start").alias("hour"), "split", "n_records", "n_bytes"))

    def changed(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{state_dir}/hours", batch_id)

    writer = (hours.writeStream.outputMode("update").foreachBatch(changed)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, topic_stream.sparkSession, state_partitions)


def hourly_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest counts of every hour: ``hour, split, n_records, n_bytes``."""
    written = read_or_empty(spark, HOURS_SCHEMA, f"{state_dir}/hours")
    return (written.groupBy("hour", "split").agg(F.max_by(F.struct("n_records", "n_bytes"), "batch_id").alias("newest"))
            .select("hour", "split", "newest.*"))
