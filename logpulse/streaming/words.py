"""Word counts over text streams: per batch, running, stateful, windowed, and into a relational table.

Three meanings of a count are kept apart:

* per micro-batch (``batch_word_count``, ``batch_sql``, ``word_counts_to_jdbc``):
  each batch's counts are written under its ``batch_id``, replacing that
  batch's earlier output, so a replayed batch never adds twice;
* cumulative in Spark's state store (``running_word_count``,
  ``stateful_word_count``, windowed counts): the whole table is re-emitted on
  every trigger in complete mode and written over the previous one;
* never fed to an additive sink from update mode, which emits running totals.

Complete mode keeps every key (and window) forever, as the word totals must
never expire; bound it with a watermark only where dropping late rows is
acceptable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logpulse.operators.words import word_count, words
from logpulse.sinks import jdbc as SJ
from logpulse.sinks.versions import FolderTable


def _trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def write_batch_partition(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``target/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")


def per_batch(
    stream: DataFrame,
    compute: Callable[[DataFrame, int], DataFrame],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply ``compute`` to each micro-batch and store its rows under that batch's id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(compute(batch, batch_id), target, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Rows of every stored micro-batch, with ``batch_id`` as a long."""
    return spark.read.schema(schema).parquet(target).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def batch_word_count(
    stream: DataFrame, target: str, checkpoint: str, sep: str = " ", trigger: dict | None = None
) -> StreamingQuery:
    """Token counts of each micro-batch alone (``word, wordcount``), stored per batch id."""

    def compute(batch: DataFrame, _batch_id: int) -> DataFrame:
        return word_count(batch, "value", sep).select("word", F.col("count").alias("wordcount"))

    return per_batch(stream, compute, target, checkpoint, trigger)


def batch_sql(
    stream: DataFrame,
    view: str,
    text: str,
    target: str,
    checkpoint: str,
    sep: str = " ",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run SQL ``text`` over each micro-batch's tokens, exposed as the view ``view`` with column ``word``."""

    def compute(batch: DataFrame, _batch_id: int) -> DataFrame:
        words(batch, "value", sep).createOrReplaceTempView(view)
        return batch.sparkSession.sql(text)

    return per_batch(stream, compute, target, checkpoint, trigger)


def running_word_count(
    stream: DataFrame, target: str, checkpoint: str, sep: str = " ", trigger: dict | None = None
) -> StreamingQuery:
    """Cumulative ``word, count``; the whole table is emitted on every trigger and replaces ``target``."""
    counts = word_count(stream, "value", sep)
    return complete_table(counts, target, checkpoint, trigger)


def running_total(
    stream: DataFrame,
    keys: list[str],
    value: str | None,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "total",
) -> StreamingQuery:
    """Checkpointed running totals per key: the previous total (or 0) plus this batch's sum.

    ``value`` is summed as a 64-bit integer; with ``value=None`` each row adds 1.
    The totals live in Spark's state store, resume from ``checkpoint`` after a
    restart, never expire, and replace ``target`` on every trigger.
    """
    amount = F.lit(1) if value is None else F.col(value)
    totals = stream.groupBy(*keys).agg(F.sum(amount.cast("bigint")).cast("bigint").alias(name))
    return complete_table(totals, target, checkpoint, trigger)


def stateful_word_count(
    stream: DataFrame, target: str, checkpoint: str, sep: str = " ", trigger: dict | None = None
) -> StreamingQuery:
    """Running totals ``word, total`` kept in checkpointed state: previous total (or 0) plus the batch's count.

    A restart with the same checkpoint resumes the totals; keys never expire.
    """
    return running_total(words(stream, "value", sep), ["word"], None, target, checkpoint, trigger)


def complete_table(agg: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Replace the versioned table ``target`` by a streaming aggregate's full result on every trigger.

    Read it with :class:`~logpulse.sinks.versions.FolderTable`, also while the stream runs.
    """
    table = FolderTable(agg.sparkSession, target)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        table.replace(batch)

    writer = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def windowed_word_counts(
    stream: DataFrame,
    ts: str,
    size: str,
    target: str,
    checkpoint: str,
    slide: str | None = None,
    sep: str = " ",
    trigger: dict | None = None,
    watermark: str | None = None,
) -> StreamingQuery:
    """Counts per epoch-aligned ``[start, end)`` window of ``ts`` and word; each token takes its line's time.

    Without ``slide`` windows do not overlap. By default there is no watermark:
    late lines still count in their own windows, every window stays in state
    and the whole table replaces ``target`` on each trigger. With
    ``watermark`` (a delay such as ``"10 minutes"``) state is bounded: each
    window is written once, under its batch id, after the watermark passes its
    end, and lines later than the delay are dropped. A slide longer than the
    window is rejected when the query is defined, before the stream starts.
    """
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    tokens = words(stream, "value", sep, ts)
    if watermark is not None:
        tokens = tokens.withWatermark(ts, watermark)
    counts = (
        tokens.groupBy(win.alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )
    if watermark is None:
        return complete_table(counts, target, checkpoint, trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, target, batch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def word_counts_to_jdbc(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    sep: str = " ",
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Store each micro-batch's ``batch_id, word, wordcount`` in a relational table, replay-safe.

    ``table`` is made if it is missing, and a replayed batch replaces its own rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch, "value", sep).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "word", F.col("count").alias("wordcount")
        )
        SJ.replace_rows(counts, url, table, "batch_id", [batch_id], **options)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
