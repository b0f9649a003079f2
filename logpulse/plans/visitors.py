"""What visitors do over time: their sessions, the videos they watch together, and the clicks that follow.

One crawler may send a large share of all requests, so no step gathers a visitor's rows in
one task. They are first added up in time slices of half an hour; what has to be carried
from slice to slice then takes at most 48 rows a day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.times import wall_seconds
from logpulse.plans.access import rank_within
from logpulse.session import shared_dir

#: Seconds without a request after which the next one begins a new session; also the length of a time slice.
SESSION_GAP = 1800
#: Visits with more videos are counted in blocks of about so many videos, and of so many entries.
LARGE_VISIT, BLOCK_VIDEOS, BLOCK_ENTRIES = 64, 1024, 1 << 20


def _slice(seconds: Column) -> Column:
    return F.floor(seconds / SESSION_GAP)


def visitor_sessions(facts: DataFrame) -> DataFrame:
    """One row per session: ``ip, session_start, session_end, city, requests, videos, traffics``.

    A request more than half an hour after the visitor's previous one begins a new session.
    Requests of one time slice are never further apart, so sessions only break between slices
    and are told apart by their first one. Videos count only for a known address and time.
    """
    timed = facts.withColumn("at", wall_seconds("time")).withColumn("slice", _slice(F.col("at")))
    by_time = Window.partitionBy("ip").orderBy("slice")
    gap = F.col("first") - F.lag("last").over(by_time)
    sessions = (
        timed.groupBy("ip", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("begins", F.when(F.coalesce(gap > SESSION_GAP, F.lit(True)), F.col("slice")))
        .select("ip", "slice", F.last("begins", ignorenulls=True).over(by_time).alias("session"))
    )
    known = F.col("ip").isNotNull() & F.col("slice").isNotNull()
    requests = timed.select("ip", "slice", "time", "city", "traffic", F.when(known & (F.col("cms_type") == "video"), F.col("cms_id")).alias("video"))
    # An ordinary join would filter out NULLs on each side in its own way, and Spark would then read and clean the log twice.
    same_slice = F.col("r.ip").eqNullSafe(F.col("s.ip")) & F.col("r.slice").eqNullSafe(F.col("s.slice"))
    return (
        requests.alias("r").join(sessions.alias("s"), same_slice)
        .groupBy("r.ip", "session", "video")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.min("city").alias("city"),
             F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffics"))
        .groupBy("ip", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.min("city").alias("city"),
             F.sum("requests").alias("requests"), F.count("video").alias("videos"), F.sum("traffics").cast("bigint").alias("traffics"))
        .drop("session")
    )


def clicks_by_last_video(facts: DataFrame, clicks: DataFrame, clicks_ahead: int = 8 * 3600) -> DataFrame:
    """Clicks per course and the video that the visitor watched last before: ``course_id, cms_id, click_count``.

    A view in the click's second counts as earlier, and of several in one second the
    smallest id. ``cms_id`` is NULL where there was none. The clicks' wall-clock times are
    ``clicks_ahead`` seconds ahead of the views'. Both are merged in time order within each
    visitor's time slices; the last video of a slice is then carried to the next ones.
    """
    views = (
        facts.where(F.col("cms_type") == "video").groupBy("ip", wall_seconds("time").alias("at")).agg(F.min("cms_id").alias("cms_id"))
        .select("ip", "at", F.struct("cms_id").alias("view"), F.lit(None).cast("int").alias("course_id"), F.lit(0).cast("bigint").alias("n"))
    )
    clicked = (
        clicks.groupBy("ip", (wall_seconds("time") - clicks_ahead).alias("at"), "course_id").agg(F.count(F.lit(1)).alias("n"))
        .select("ip", "at", F.lit(None).cast("struct<cms_id: bigint>").alias("view"), "course_id", "n")
    )
    events = views.unionByName(clicked).withColumn("slice", _slice(F.col("at")))
    in_slice = Window.partitionBy("ip", "slice").orderBy("at", F.col("n") > 0).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("ip").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("ip", "slice").agg(F.max_by("view", F.when(F.col("view").isNotNull(), F.col("at"))).alias("view"))
        .select("ip", "slice", F.last("view", ignorenulls=True).over(earlier).alias("before"))
    )
    credited = events.withColumn("view", F.last("view", ignorenulls=True).over(in_slice)).where(F.col("n") > 0)
    return (
        credited.join(carried, ["ip", "slice"])
        .groupBy("course_id", F.coalesce("view", "before")["cms_id"].alias("cms_id")).agg(F.sum("n").alias("click_count"))
    )


def related_videos(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos most often watched on the same visit as each video.

    Returns ``cms_id, related_id, visits_together, related_rank``; a visit is one address on
    one day, ties go to the smaller id. Visits of up to ``LARGE_VISIT`` videos list their
    pairs. The few larger ones are laid out as matrices of visits by videos, whose products
    count all pairs of two blocks of videos at once, so that no visit is too large.
    """
    shared_dir(facts.sparkSession)
    seen = facts.where(F.col("cms_type") == "video").select("ip", "day", "cms_id").distinct().checkpoint()
    large = seen.groupBy("ip", "day").count().where(F.col("count") > LARGE_VISIT).select("ip", "day", F.lit(True).alias("large"))
    marked = seen.join(large, ["ip", "day"], "left")

    small = marked.where(F.col("large").isNull()).groupBy("ip", "day").agg(F.collect_list("cms_id").alias("ids")).where(F.size("ids") > 1)
    listed = (
        small.select("ids", F.explode("ids").alias("cms_id")).select("cms_id", F.explode("ids").alias("related_id"))
        .where(F.col("cms_id") != F.col("related_id")).groupBy("cms_id", "related_id").agg(F.count(F.lit(1)).alias("together"))
    )
    both = listed.unionByName(_block_pairs(marked.where("large").select("ip", "day", "cms_id")))
    together = both.groupBy("cms_id", "related_id").agg(F.sum("together").alias("visits_together"))
    return rank_within(together, ["cms_id"], "visits_together", n, "related_rank", "related_id")


def _block_pairs(seen: DataFrame) -> DataFrame:
    """Visits that each ordered pair of videos has in common: ``cms_id, related_id, together``."""
    entries, videos = seen.agg(F.count(F.lit(1)), F.approx_count_distinct("cms_id")).first()
    blocks, slices = videos // BLOCK_VIDEOS + 1, entries // BLOCK_ENTRIES + 1
    block = F.pmod(F.xxhash64("cms_id"), F.lit(blocks)).cast("int")
    visit = F.xxhash64("ip", "day")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = (
        seen.select("ip", "day", "cms_id", block.alias("own"), F.pmod(visit, F.lit(slices)).alias("part")).withColumn("other", other)
        .select("ip", "day", "cms_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "part")
    )

    def multiply(rows: pa.Table) -> pa.Table:
        visits = [f"{day} {ip}" for day, ip in zip(rows["day"].to_pylist(), rows["ip"].to_pylist())]
        row = np.unique(np.array(visits), return_inverse=True)[1]
        ids, own = rows["cms_id"].to_numpy(), rows["own"].to_numpy()
        sides = []
        for side in (rows["low"][0].as_py(), rows["high"][0].as_py()):
            columns, column = np.unique(ids[own == side], return_inverse=True)
            sides.append((columns, row[own == side], column))
        found = [_common_visits(*sides)]
        if rows["low"][0] != rows["high"][0]:
            found.append([found[0][1], found[0][0], found[0][2]])
        a, b, n = (np.concatenate(x) for x in zip(*found))
        return pa.table({"cms_id": a, "related_id": b, "together": n})

    return placed.groupBy("low", "high", "part").applyInArrow(multiply, "cms_id long, related_id long, together long")


def _common_visits(left: tuple, right: tuple, step: int = 2048) -> list[np.ndarray]:
    """Pairs of different videos with their common visits, from two matrices given by their ids, rows and columns."""
    (ids, rows, columns), (other_ids, other_rows, other_columns) = left, right
    counts = np.zeros((len(ids), len(other_ids)), np.int64)
    for start in range(0, max(rows.max(initial=-1), other_rows.max(initial=-1)) + 1, step):
        a, b = np.zeros((step, len(ids)), np.float32), np.zeros((step, len(other_ids)), np.float32)
        here, there = (rows >= start) & (rows < start + step), (other_rows >= start) & (other_rows < start + step)
        a[rows[here] - start, columns[here]] = 1
        b[other_rows[there] - start, other_columns[there]] = 1
        counts += (a.T @ b).astype(np.int64)
    counts[ids[:, None] == other_ids[None, :]] = 0
    i, j = np.nonzero(counts)
    return [ids[i], other_ids[j], counts[i, j]]
