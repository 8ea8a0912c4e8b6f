"""Reading the tables that streaming jobs write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pagesift.sources.versions import committed_attempts, latest_batch


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read what a stream's committed batches hold; one that saw no data yet has written nothing."""
    attempts = committed_attempts(path)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*attempts)


def read_file_sink(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read the folder of a streaming file sink, which keeps its own list of committed files."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_with_state_partitions(writer, spark: SparkSession, partitions: int | None):
    """Start a stateful streaming query with ``partitions`` state-store partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in the
    checkpoint; AQE does not resize state.  Size it to the cluster (default:
    its core count) rather than to whatever the session's batch setting is.
    State is kept on disk, so it may outgrow the executors' memory.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def read_snapshot(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    """The newest committed per-trigger snapshot written under ``folder`` (empty if none)."""
    path = latest_batch(folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
