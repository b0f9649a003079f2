"""Durable course counters kept as Parquet tables.

The counter store is a table of cells ``(store_table, row_key, family,
qualifier)``; every write is a version. Instead of incrementing cells in place
(which double counts when a task is retried) the streaming jobs store one delta
table per micro-batch, and totals are sums over finished deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["store_table", "row_key", "family", "qualifier"]
COURSE_STORE = "course_clickcount"
SEARCH_STORE = "course_search_clickcount"
COUNTER_FAMILY = "info"
COUNTER_QUALIFIER = "click_count"


def decode_counter(cell_value: Column | str) -> Column:
    """A stored count as a long.

    Eight bytes are a big-endian signed integer; any other length is ASCII
    decimal digits. Anything else is NULL.
    """
    v = F.col(cell_value) if isinstance(cell_value, str) else cell_value
    as_long = F.conv(F.hex(v), 16, -10).try_cast("bigint")
    text = v.cast("string")
    as_text = F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))
    return F.when(F.length(v) == 8, as_long).otherwise(as_text)


def encode_counter(count: Column | str) -> Column:
    """A long as the 8-byte big-endian cell value."""
    c = F.col(count) if isinstance(count, str) else count
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Current snapshot of a cell-version log: the latest write of each cell wins.

    One row per cell with ``click_count`` (decoded) and ``version_ts``. Writes
    with equal keys and time are copies, so the result does not depend on the
    order of the log, and re-applying it changes nothing. The value is decoded
    before aggregation so the aggregate stays a fixed-width hash aggregate.
    """
    return (
        cells.select(*CELL_KEY, decode_counter("cell_value").alias("_v"), "version_ts")
        .groupBy(*CELL_KEY)
        .agg(
            F.max_by("_v", "version_ts").alias("click_count"),
            F.max("version_ts").alias("version_ts"),
        )
    )


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Last write per key wins across an existing snapshot and new writes.

    Rows of both inputs compete per key on ``order_by``; keys without updates
    keep their current row. The caller writes the result as a new snapshot.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    both = current.unionByName(updates)
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def store_counts(cells: DataFrame, store: str) -> DataFrame:
    """``row_key, click_count`` of one store: the value of each row key's latest version."""
    return (
        cells.where(F.col("store_table") == F.lit(store))
        .select("row_key", decode_counter("cell_value").alias("_v"), "version_ts")
        .groupBy("row_key")
        .agg(F.max_by("_v", "version_ts").alias("click_count"))
    )


def lookup_counts(keys: DataFrame, counters: DataFrame, key: str = "day_course") -> DataFrame:
    """Each requested key with its stored ``click_count``, or 0 when never written.

    ``counters`` has ``row_key, click_count``; requested keys are matched exactly.
    """
    return (
        keys.select(F.col(key))
        .join(counters.withColumnRenamed("row_key", key), on=key, how="left")
        .select(key, F.coalesce(F.col("click_count"), F.lit(0).cast("bigint")).alias("click_count"))
    )
