"""Streaming sources: files landing in a folder, a TCP socket, and a message topic.

Every source yields the same columns as its batch counterpart, so the batch
transforms run unchanged on micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse.schemas import CLICK_MESSAGES


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (``value``) of text files as they land in ``path``; files already there count too.

    Lines end only at '\\n'. With a checkpoint, each file is read exactly once,
    even across restarts.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_table_files(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of Parquet files as they land in ``path``, read in order of arrival."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_socket(spark: SparkSession, host: str, port: int, timestamps: bool = False) -> DataFrame:
    """Text lines received on a TCP socket (``value``), with ``timestamp`` of arrival if asked.

    The socket source keeps no replayable offsets; use it for demonstrations.
    """
    reader = spark.readStream.format("socket").option("host", host).option("port", str(port))
    if timestamps:
        reader = reader.option("includeTimestamp", "true")
    return reader.load()


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topics: list[str] | str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Messages of a list of topics as ``topic, kafka_partition, msg_offset, msg_ts, msg_key, msg_value``.

    Offsets are tracked in the query's checkpoint, so a restart resumes after
    the last completed batch. Needs the Spark Kafka connector on the classpath.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", subscribe)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def click_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click messages landing as Parquet files, in the same columns as :func:`stream_kafka`."""
    return stream_table_files(spark, path, CLICK_MESSAGES, max_files_per_trigger)
