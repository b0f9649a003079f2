"""Daily rankings that stay current while access-log lines arrive.

Each batch adds its facts to their days, and the rankings of just these days are made
anew from all of their facts. A line shipped again lies in the same day as its first
copy and is dropped there, so the stream keeps no state however late copies come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.urls import SITE_PREFIX
from logpulse.operators.geo import fits_broadcast, geo_enrich
from logpulse.plans import access as A
from logpulse.plans import access_jobs as J
from logpulse.schemas import FACT_COLUMNS
from logpulse.sinks.versions import FolderTable
from logpulse.streaming.words import _trigger

#: Batches after which the files that they left for one day are merged.
MOST_PARTS = 20
_MERGED = "merged"


def _parts(table: FolderTable, day: str) -> dict[str, str]:
    return {name: folder for name, folder in table.state()["parts"].items() if name.split("/")[0] == day}


def add_facts(table: FolderTable, facts: DataFrame, batch_id: int) -> list[str]:
    """Store a batch's facts by day; a replay replaces them. Returns the days it has facts of."""
    days = table.write(facts, "day")
    new = {f"{day}/{batch_id}": folder for day, folder in days.items()}
    table.commit(facts.schema, lambda parts, notes: ({n: f for n, f in parts.items() if n.split("/")[1] != str(batch_id)} | new, notes))
    return sorted(days)


def merge_day(table: FolderTable, day: str) -> None:
    """Write a day's facts anew in few files, each shipped line once; readers see the old or the new files."""
    old = _parts(table, day)
    rows = table.read(old).distinct()
    merged = table.write(rows, "day")[day]

    def change(parts: dict, notes: dict) -> tuple[dict, dict] | None:
        if any(parts.get(name) != folder for name, folder in old.items()):
            return None
        return {n: f for n, f in parts.items() if n not in old} | {f"{day}/{_MERGED}": merged}, notes

    table.commit(rows.schema, change)


def keep_reports(
    log: DataFrame,
    ranges: DataFrame,
    out: str,
    checkpoint: str,
    prefix: str = SITE_PREFIX,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the three daily rankings below ``out/results`` equal to those of all lines so far.

    ``log`` is a stream of shipped lines (``server, file_name, line_no, line``). Facts go to
    the versioned table ``out/facts``, rejected lines to ``out/rejects``. Read the rankings
    with :func:`~logpulse.plans.access_jobs.read_reports`.
    """
    spark, small_ranges = log.sparkSession, fits_broadcast(ranges)
    facts = FolderTable(spark, f"{out.rstrip('/')}/facts")
    results = {name: J.ReportPaths(f"{out.rstrip('/')}/results").table(spark, name) for name in J.REPORT_TABLES}

    def refresh(days: list[str]) -> None:
        lines = facts.read(part for day in days for part in _parts(facts, day)).where(F.col("cms_type") == "video")
        lines = lines.select(*A.LINE_KEY, "day", "cms_type", "cms_id", "city", "traffic").distinct().persist()
        try:
            for name, ranking in J.day_reports(lines).items():
                results[name].replace(ranking, "day", days)
        finally:
            lines.unpersist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = A.access_records(batch, tz, prefix).persist()
        try:
            rejected = records.where(F.col("reason").isNotNull()).select(*A.LINE_KEY, "line", "reason")
            rejected.write.mode("overwrite").parquet(f"{out.rstrip('/')}/rejects/batch_id={batch_id}")
            accepted = geo_enrich(records.where(F.col("reason").isNull()), ranges, broadcast=small_ranges)
            days = add_facts(facts, accepted.select(*A.LINE_KEY, *FACT_COLUMNS), batch_id)
        finally:
            records.unpersist()
        refresh(days)
        for day in days:
            if len(_parts(facts, day)) > MOST_PARTS:
                merge_day(facts, day)

    writer = log.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
