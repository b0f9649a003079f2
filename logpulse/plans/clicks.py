"""Course-click analytics: message parsing, quarantine and click counts.

The same functions serve batch tables and streaming micro-batches: they are
plain DataFrame transforms with no action inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.text import decode_payload, is_ascii_digits, piece, tokenize
from logpulse.functions.times import compact_time, day_of_compact_time, is_click_time
from logpulse.functions.urls import composite_key, course_id_from_path, referer_host, request_path
from logpulse.operators.rows import keep_where

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
MIN_FIELDS = 5

REASON_NULL = "message value is NULL"
REASON_FIELDS = "fewer than 5 tab-separated fields"
REASON_TIME = "time is not a valid 'yyyy-MM-dd HH:mm:ss'"
REASON_PATH = "request has no path"
REASON_STATUS = "status is not ASCII digits"
REASON_COURSE = "malformed '/class' path"


def distinct_messages(messages: DataFrame, *cols: str) -> DataFrame:
    """Each delivered message once, projected to the key and ``cols``.

    A redelivered message repeats topic, partition and offset with identical
    content, so ``distinct`` equals deduplication on the key and stays a hash
    aggregate.
    """
    return messages.select(*MESSAGE_KEY, *cols).distinct()


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Parse each message once: click fields, ``reason`` (NULL when accepted) and ``keep``.

    ``keep`` is true for accepted messages whose course id is not 0. The value,
    the request and the path are each split once, in successive projections.
    """
    text = decode_payload(F.col("msg_value"))
    fields = messages.select(*MESSAGE_KEY, text.alias("_text")).withColumn("_f", tokenize(F.col("_text"), "\t"))
    f = F.col("_f")
    staged = fields.select(
        *MESSAGE_KEY,
        F.col("_text").isNull().alias("_null"),
        F.size(f).alias("_n"),
        piece(f, 0).alias("ip"),
        piece(f, 1).alias("_raw_time"),
        request_path(piece(f, 2)).alias("_path"),
        piece(f, 3).alias("_status"),
        piece(f, 4).alias("referer"),
    ).withColumn("_course", course_id_from_path(F.col("_path")))
    status = F.col("_status").try_cast("int")
    status_ok = is_ascii_digits(F.col("_status")) & status.isNotNull()
    reason = (
        F.when(F.col("_null"), F.lit(REASON_NULL))
        .when(F.col("_n") < MIN_FIELDS, F.lit(REASON_FIELDS))
        .when(~is_click_time(F.col("_raw_time")), F.lit(REASON_TIME))
        .when(F.col("_path").isNull(), F.lit(REASON_PATH))
        .when(~status_ok, F.lit(REASON_STATUS))
        .when(F.col("_course").isNull(), F.lit(REASON_COURSE))
    )
    return staged.withColumn("reason", reason).select(
        *MESSAGE_KEY,
        "reason",
        (F.col("reason").isNull() & (F.col("_course") != 0)).alias("keep"),
        "ip",
        compact_time(F.col("_raw_time")).alias("time"),
        F.col("_course").alias("course_id"),
        status.alias("status_code"),
        "referer",
    )


CLICK_COLUMNS = ["ip", "time", "course_id", "status_code", "referer"]


def clean_click_log(messages: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Typed course clicks ``ip, time, course_id, status_code, referer`` of accepted messages.

    Messages whose path is not a course page (course id 0) are dropped, not
    rejected. With ``columns`` only those click columns are kept, which also
    narrows the deduplicating shuffle.
    """
    parsed = keep_where(parse_click_messages(messages), F.col("keep"))
    cols = columns or CLICK_COLUMNS
    if dedupe:
        return distinct_messages(parsed, *cols).select(*cols)
    return parsed.select(*cols)


def clicks_with_id(messages: DataFrame) -> DataFrame:
    """Accepted course clicks with their message key, each message once."""
    parsed = keep_where(parse_click_messages(messages), F.col("keep"))
    return distinct_messages(parsed, "ip", "time", "course_id", "status_code", "referer")


def click_rejects(messages: DataFrame) -> DataFrame:
    """Distinct messages the click parser rejects: ``topic, kafka_partition, msg_offset, reason``."""
    parsed = keep_where(parse_click_messages(messages), F.col("reason").isNotNull())
    return distinct_messages(parsed, "reason")


def with_click_keys(clicks: DataFrame) -> DataFrame:
    """Add ``day``, ``host``, ``day_course`` and ``day_host_course`` (NULL when no host)."""
    day = day_of_compact_time(F.col("time"))
    host = referer_host(F.col("referer"))
    return (
        clicks.withColumn("day", day)
        .withColumn("host", host)
        .withColumn("day_course", composite_key("day", "course_id"))
        .withColumn(
            "day_host_course",
            F.when(F.col("host") != "", composite_key("day", "host", "course_id")),
        )
    )


def course_clicks(clicks: DataFrame) -> DataFrame:
    """``click_count`` per log day and course, whatever the status."""
    return (
        clicks.withColumn("day", day_of_compact_time(F.col("time")))
        .groupBy("day", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select("day", "course_id", composite_key("day", "course_id").alias("day_course"), "click_count")
    )


def referral_share(clicks: DataFrame) -> DataFrame:
    """Per log day and course: all clicks, those with a referring host, and their share."""
    referred = F.count_if(referer_host(F.col("referer")) != "")
    return (
        clicks.groupBy(day_of_compact_time(F.col("time")).alias("day"), "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"), referred.alias("referral_count"))
        .withColumn("referral_share", F.col("referral_count") / F.col("click_count"))
    )


def referral_clicks(clicks: DataFrame) -> DataFrame:
    """``click_count`` per log day, referring host and course; clicks with no host are dropped."""
    return (
        clicks.select(day_of_compact_time(F.col("time")).alias("day"), referer_host(F.col("referer")).alias("host"),
                      "course_id")
        .where(F.col("host") != "")
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(
            "day",
            "host",
            "course_id",
            composite_key("day", "host", "course_id").alias("day_search_course"),
            "click_count",
        )
    )


def top_referral_hosts(clicks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` referring hosts that brought most course clicks each day, ties broken by host.

    Counting is partial per task before the shuffle, and the rank filter is
    planned as a per-day limit, so a dominant host costs one row per task.
    """
    from pyspark.sql import Window

    per_host = (
        clicks.select(day_of_compact_time(F.col("time")).alias("day"), referer_host(F.col("referer")).alias("host"))
        .where(F.col("host") != "")
        .groupBy("day", "host")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("click_count"), F.asc("host"))
    ranked = per_host.withColumn("host_rank", F.row_number().over(w))
    return ranked.where(F.col("host_rank") <= n).select("day", "host", "click_count", "host_rank")


def clean_click_job(messages: DataFrame, clicks_dir: str, rejects_dir: str, on_error: str = "quarantine") -> None:
    """Write the typed clicks, and the rejected messages with topic, partition, offset and reason.

    Both folders must be new. With ``on_error="fail"`` any rejected message fails the job
    before anything is written. Clicks, rejects and messages of other pages add up to the
    distinct messages.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    rejected = click_rejects(messages)
    bad = rejected.limit(1).collect() if on_error == "fail" else []
    if bad:
        raise ValueError(f"malformed click message: {bad[0].asDict()}")
    clean_click_log(messages).write.parquet(clicks_dir)
    rejected.write.parquet(rejects_dir)
