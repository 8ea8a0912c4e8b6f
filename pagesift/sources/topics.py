"""Topic sinks: Kafka when a broker is configured, else a folder of Parquet messages.

Both carry the same ``value`` column (UTF-8 JSON bytes), so the consumers read
either with the same decoding functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagesift.functions.wire import MAX_MESSAGE_BYTES


def write_topic(messages: DataFrame, target: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Publish ``messages`` (a ``value`` column and optional key columns).

    With ``kafka_servers`` the rows go to Kafka topic ``topic`` with the
    broker's request size limit; otherwise they are appended to the Parquet
    folder ``target``.
    """
    if kafka_servers:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers)
         .option("kafka.max.request.size", str(MAX_MESSAGE_BYTES))
         .option("topic", topic or target).save())
    else:
        messages.write.mode("append").parquet(target)


def subscribe(spark, kafka_servers: str, topic: str, starting_offsets: str = "earliest",
              max_offsets_per_trigger: int | None = None):
    """Stream a Kafka topic as ``(topic_offset, broker_ts, value)``, from the earliest offset by default.

    Progress is tracked by the query's checkpoint (not by consumer-group
    commits), so a restart resumes exactly where the last committed batch ended.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().selectExpr("offset AS topic_offset", "timestamp AS broker_ts", "value")
