"""Which messages a stream has taken already, kept as ranges of offsets.

A topic partition numbers its messages without a break, so what was read is a few ranges
that grow together, however many messages there were. Copies delivered again, even days
later, fall into a range; late messages fill a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.plans.clicks import MESSAGE_KEY
from logpulse.sinks.versions import FolderTable

PARTITION = ["topic", "kafka_partition"]
RANGES = "topic string, kafka_partition int, low bigint, high bigint"
#: Offsets that are turned into ranges together, so that a busy partition is spread over tasks.
BLOCK = 1 << 16


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets within blocks: ``topic, kafka_partition, low, high``."""
    block = F.floor(F.col("msg_offset") / BLOCK)
    keys = messages.select(*MESSAGE_KEY).distinct().withColumn("block", block)
    run = F.col("msg_offset") - F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("msg_offset"))
    return (
        keys.withColumn("run", run).groupBy(*PARTITION, "block", "run")
        .agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")).drop("block", "run")
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of a partition that overlap or touch."""
    by_low = Window.partitionBy(*PARTITION).orderBy("low", "high")
    reached = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int")
    return (
        ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_low.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*PARTITION, "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run")
    )


class SeenMessages:
    """The ranges that a stream's batches took, stored in a versioned table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = FolderTable(spark, path)

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages that no earlier batch had, each once; a replay gets the same ones."""
        spark, state = self.table.spark, self.table.state()
        earlier = {int(name): folder for name, folder in state["parts"].items() if int(name) < batch_id}
        last = str(max(earlier)) if earlier else None
        known = self.table.read([last], state) if last else spark.createDataFrame([], RANGES)
        folder = self.table.write(merge_ranges(known.unionByName(offset_ranges(batch))).coalesce(1))[""]
        self.table.commit(known.schema, lambda parts, notes: ({n: f for n, f in parts.items() if n == last} | {str(batch_id): folder}, notes))
        new = (
            (F.col("m.topic") == F.col("k.topic")) & (F.col("m.kafka_partition") == F.col("k.kafka_partition"))
            & F.col("m.msg_offset").between(F.col("k.low"), F.col("k.high"))
        )
        return batch.dropDuplicates(MESSAGE_KEY).alias("m").join(known.alias("k"), new, "left_anti")
