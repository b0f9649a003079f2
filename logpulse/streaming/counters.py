"""Exactly-once course counters from a click stream.

Each micro-batch's counts are stored as that batch's *delta* in
``<target>/batch_id=N`` (overwrite mode, so a replayed batch replaces its own
delta). Spark marks a finished write with ``_SUCCESS``; readers sum only
finished deltas, so a batch that failed half-way is ignored until it is
replayed. Totals are sums over deltas plus an optional starting snapshot, so
late clicks simply add to their own day. A delta folder belongs to one
checkpoint: a new checkpoint restarts batch ids at 0 and needs a new target.

The counts of both counter stores lie in one versioned table instead, with a part for
each batch. Folding replaces the parts of all batches so far by one part of totals, in the
same step that notes the last batch folded, so no count is ever read twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.times import day_of_compact_time
from logpulse.functions.urls import composite_key, referer_host
from logpulse.operators.counters import COURSE_STORE, SEARCH_STORE, store_counts
from logpulse.plans import clicks as K
from logpulse.sinks.versions import FolderTable
from logpulse.streaming.seen import SeenMessages
from logpulse.streaming.words import _trigger

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_batches(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """``(batch_id, path)`` of every delta folder under ``target`` whose write finished."""
    root, fs = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                out.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(out)


def distinct_stream_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered messages (same topic, partition and offset) across micro-batches.

    A message counts once however late it or its copy arrives, so its key stays
    in the stream's state for good. Use it for landed files; a Kafka source
    delivers each offset once by its checkpoint and needs no such state.
    """
    return stream.dropDuplicates(K.MESSAGE_KEY)


def course_deltas(clicks: DataFrame) -> DataFrame:
    """Per-batch course counts: ``day, course_id, click_count``."""
    return (
        clicks.groupBy(day_of_compact_time(F.col("time")).alias("day"), "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def store_deltas(clicks: DataFrame) -> DataFrame:
    """Per-batch counter increments of both stores: ``store_table, row_key, click_count``."""
    keyed = clicks.select(
        day_of_compact_time(F.col("time")).alias("day"), referer_host(F.col("referer")).alias("host"), "course_id"
    )
    course = keyed.select(F.lit(COURSE_STORE).alias("store_table"), composite_key("day", "course_id").alias("row_key"))
    search = keyed.where(F.col("host") != "").select(
        F.lit(SEARCH_STORE).alias("store_table"), composite_key("day", "host", "course_id").alias("row_key")
    )
    return course.unionByName(search).groupBy("store_table", "row_key").agg(F.count(F.lit(1)).alias("click_count"))


def accumulate(
    stream: DataFrame,
    deltas,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    redelivered: bool = True,
    save=None,
) -> StreamingQuery:
    """Store ``deltas(clicks of the batch)`` as each batch's delta under ``target``, or by ``save(delta, batch_id)``.

    Messages delivered again count once however late they come (unless ``redelivered`` is
    false because the source delivers each once); ``_seen`` under ``target`` has the ranges
    of offsets taken so far. Rejects are written next to it, under ``_rejects``.
    """
    seen = SeenMessages(stream.sparkSession, f"{target.rstrip('/')}/_seen") if redelivered else None
    save = save or (lambda delta, batch_id: delta.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = K.parse_click_messages(seen.take(batch, batch_id) if seen else batch).persist()
        try:
            clicks = parsed.where(F.col("keep")).select("ip", "time", "course_id", "status_code", "referer")
            rejects = parsed.where(F.col("reason").isNotNull()).select(*K.MESSAGE_KEY, "reason")
            rejects.write.mode("overwrite").parquet(f"{target.rstrip('/')}/_rejects/batch_id={batch_id}")
            save(deltas(clicks), batch_id)
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def accumulate_course_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                             redelivered: bool = True) -> StreamingQuery:
    """Durable per-batch deltas of clicks per log day and course."""
    return accumulate(stream, course_deltas, target, checkpoint, trigger, redelivered)


def accumulate_store_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                            redelivered: bool = True) -> StreamingQuery:
    """Durable counts of both counter stores in the versioned table ``target``; see :func:`store_totals`."""
    table = FolderTable(stream.sparkSession, target)
    return accumulate(stream, store_deltas, target, checkpoint, trigger, redelivered, lambda delta, batch_id: add_batch(table, delta, batch_id))


TOTALS = "totals"


def add_batch(table: FolderTable, delta: DataFrame, batch_id: int) -> None:
    """Store a batch's counts; a replay replaces them, and adds nothing once they are folded."""

    def change(parts: dict, notes: dict) -> tuple[dict, dict] | None:
        return None if batch_id <= notes.get("folded", -1) else (parts | {str(batch_id): folder}, notes)

    if batch_id > table.state()["notes"].get("folded", -1):
        folder = table.write(delta)[""]
        table.commit(delta.schema, change)


def start_stores(table: FolderTable, cells: DataFrame) -> None:
    """Let both stores start from a cell-version log, once: later calls change nothing."""
    if not table.state()["notes"].get("started"):
        start = _start_counts(cells)
        folder = table.write(start)[""]
        table.commit(start.schema, lambda parts, notes: None if notes.get("started") else (parts | {"start": folder}, notes | {"started": True}))


def fold_stores(table: FolderTable) -> None:
    """Replace all counts stored so far by one part of totals.

    Batches that finish meanwhile stay as they are. If another fold or a replay changed
    what was added up, the fold starts again.
    """
    while True:
        state = table.state()
        folded = state["parts"]
        batches = [int(name) for name in folded if name.isdigit()]
        if not set(folded) - {TOTALS}:
            return
        totals = _summed(table.read(state=state))
        folder = table.write(totals)[""]
        last = max([state["notes"].get("folded", -1), *batches])

        def change(parts: dict, notes: dict) -> tuple[dict, dict] | None:
            if any(parts.get(name) != path for name, path in folded.items()):
                return None
            return {n: p for n, p in parts.items() if n not in folded} | {TOTALS: folder}, notes | {"folded": last}

        if table.commit(totals.schema, change):
            return


def read_deltas(spark: SparkSession, target: str, schema: str, after: int = -1) -> DataFrame:
    """Finished deltas with a batch id above ``after``."""
    paths = [p for b, p in finished_batches(spark, target) if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


COURSE_DELTA = "day string, course_id int, click_count bigint"


def course_totals(spark: SparkSession, target: str, snapshot: str | None = None) -> DataFrame:
    """Totals per day and course: a compacted snapshot (if any) plus the finished deltas after it."""
    base, after = _latest_snapshot(spark, snapshot)
    deltas = read_deltas(spark, target, COURSE_DELTA, after)
    parts = deltas if base is None else base.select("day", "course_id", "click_count").unionByName(deltas)
    return parts.groupBy("day", "course_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def _start_counts(cells: DataFrame) -> DataFrame:
    """Latest stored value of every key of both stores."""
    stores = [store_counts(cells, store).select(F.lit(store).alias("store_table"), "row_key", "click_count") for store in (COURSE_STORE, SEARCH_STORE)]
    return stores[0].unionByName(stores[1])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("store_table", "row_key").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def store_totals(spark: SparkSession, target: str, start_cells: DataFrame | None = None) -> DataFrame:
    """Current counters per store and row key, plus starting values (latest stored version) if given here."""
    counts = FolderTable(spark, target).read()
    return _summed(counts if start_cells is None else counts.unionByName(_start_counts(start_cells)))


def _latest_snapshot(spark: SparkSession, snapshot: str | None) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot under ``snapshot`` and the last batch id it covers."""
    if snapshot is None:
        return None, -1
    root, fs = _fs(spark, snapshot)
    if not fs.exists(root):
        return None, -1
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("through="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            upto = int(name.split("=", 1)[1])
            if fs.exists(marker) and (best is None or upto > best[0]):
                best = (upto, status.getPath().toString())
    if best is None:
        return None, -1
    return spark.read.schema(COURSE_DELTA).parquet(best[1]), best[0]


def compact_course_counts(spark: SparkSession, target: str, snapshot: str) -> DataFrame:
    """Fold the finished deltas into one snapshot of totals, written as ``snapshot/through=<last batch>``.

    The snapshot covers every finished delta up to the highest finished batch
    id; readers then combine it with later deltas only, so totals read after
    compaction equal those read before. Compacting again without new batches
    writes the same snapshot. Unfinished batches are ignored.
    """
    batches = finished_batches(spark, target)
    if not batches:
        return course_totals(spark, target, snapshot)
    upto = batches[-1][0]
    folder = f"{snapshot.rstrip('/')}/through={upto}"
    root, fs = _fs(spark, folder)
    if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, SUCCESS_MARKER)):
        totals = course_totals(spark, target, snapshot)
        totals.write.mode("overwrite").parquet(folder)
    return spark.read.schema(COURSE_DELTA).parquet(folder)


def click_counter_job(
    spark: SparkSession,
    brokers: str,
    topics: list[str] | str,
    target: str,
    checkpoint: str,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Keep both course counter stores current from the click topic, one micro-batch per ``interval``.

    Offsets are tracked in ``checkpoint``, so a restart resumes after the last
    completed batch; each batch's increments are stored under ``target`` and
    read with :func:`store_totals`. Needs the Spark Kafka connector.
    """
    from logpulse.streaming.sources import stream_kafka

    stream = stream_kafka(spark, brokers, topics)
    return accumulate_store_counts(stream, target, checkpoint, {"processingTime": interval}, redelivered=False)
