"""Streaming views of the click topic: message values, batch sizes and windowed course clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.text import decode_payload
from logpulse.plans import clicks as K
from logpulse.streaming.counters import distinct_stream_messages
from logpulse.streaming.seen import SeenMessages
from logpulse.streaming.words import _trigger, complete_table, per_batch


def message_values(stream: DataFrame) -> DataFrame:
    """Each distinct message with its value decoded as UTF-8 (untrimmed); keys are not returned."""
    return distinct_stream_messages(stream).select(
        *K.MESSAGE_KEY, decode_payload(F.col("msg_value")).alias("value")
    )


def append_to_files(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes each batch land exactly once."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer.outputMode("append"), trigger).start()


def batch_record_count(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """``records``: distinct messages in each micro-batch, stored per batch id; empty batches store nothing."""

    seen = SeenMessages(stream.sparkSession, f"{target.rstrip('/')}/_seen")

    def compute(batch: DataFrame, batch_id: int) -> DataFrame:
        return seen.take(batch, batch_id).agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 0)

    return per_batch(stream, compute, target, checkpoint, trigger)


def windowed_course_clicks(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    size: str = "1 hour",
    slide: str = "30 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clicks per course in sliding windows of log time (a zone-less wall clock), late clicks included.

    Windows are aligned to whole multiples of the slide and cover
    ``[window_start, window_end)``. Without a watermark on log time no click is
    dropped and the whole table is re-emitted on each trigger.
    """
    clicks = K.clean_click_log(distinct_stream_messages(stream), dedupe=False)
    at = F.to_timestamp_ntz(F.col("time"), F.lit("yyyyMMddHHmmss"))
    counts = (
        clicks.select(at.alias("at"), "course_id")
        .groupBy(F.window("at", size, slide).alias("w"), "course_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "course_id", "clicks")
    )
    return complete_table(counts, target, checkpoint, trigger)
