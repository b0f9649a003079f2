"""Batch access-log analytics: raw lines to formatted lines, facts and daily rankings.

Every raw line is parsed once by one ``select`` of native expressions. A line
shipped twice (same server, file and line number) is the same line, so each
stage deduplicates on that key after projecting to the few columns it needs,
which keeps the one unavoidable shuffle narrow. Rejected lines are never
silently lost: each stage exposes them with a reason, and accepted plus
rejected rows add up to the distinct shipped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.text import is_ascii_digits, piece, tokenize
from logpulse.functions.times import day_of_long_time, normalize_log_time
from logpulse.functions.urls import SITE_PREFIX, with_content_ref
from logpulse.operators.geo import UNKNOWN_CITY, geo_enrich
from logpulse.operators.rows import keep_where
from logpulse.schemas import FACT_COLUMNS

LINE_KEY = ["server", "file_name", "line_no"]
MIN_TOKENS = 12

REASON_TOKENS = "fewer than 12 space-separated tokens"
REASON_TRAFFIC = "traffic is not ASCII digits"
REASON_CONTENT_ID = "content id under the site prefix is not ASCII digits"


def distinct_shipped(log: DataFrame, *cols: str) -> DataFrame:
    """Each shipped line once, projected to the key and ``cols``.

    Copies of a line are identical rows, so a ``distinct`` over the key and any
    columns derived from the row equals deduplication on the key alone, and it
    plans as a hash aggregate with a map-side partial step.
    """
    return log.select(*LINE_KEY, *cols).distinct()


def with_tokens(log: DataFrame, col: str = "line") -> DataFrame:
    """Add ``_tok``: the line split at single spaces, computed once per row."""
    return log.withColumn("_tok", tokenize(F.col(col), " "))


def _formatted(tok: DataFrame, tz: str) -> list[Column]:
    t = F.col("_tok")
    raw_time = F.concat(piece(t, 3), F.lit(" "), piece(t, 4))
    return [
        F.size(t).alias("_n_tokens"),
        normalize_log_time(raw_time, tz).alias("time"),
        F.replace(piece(t, 11), F.lit('"'), F.lit("")).alias("url"),
        piece(t, 9).alias("traffic"),
        piece(t, 0).alias("ip"),
    ]


def parse_access_lines(log: DataFrame, tz: str = "UTC", prefix: str = SITE_PREFIX) -> DataFrame:
    """One narrow pass over raw lines: formatted fields, typed fact fields and ``reason``.

    ``reason`` is NULL for a line that becomes a fact, else the first failed check.
    Each line and each URL is split once; later columns refer to those splits.
    """
    tok = with_tokens(log)
    staged = with_content_ref(tok.select(*LINE_KEY, "line", *_formatted(tok, tz)), "url", prefix)
    traffic_n = F.col("traffic").try_cast("bigint")
    traffic_ok = is_ascii_digits(F.col("traffic")) & traffic_n.isNotNull()
    reason = (
        F.when(F.col("_n_tokens") < MIN_TOKENS, F.lit(REASON_TOKENS))
        .when(~traffic_ok, F.lit(REASON_TRAFFIC))
        .when(F.col("malformed"), F.lit(REASON_CONTENT_ID))
    )
    return staged.select(
        *LINE_KEY,
        "line",
        reason.alias("reason"),
        "time",
        "url",
        "traffic",
        "ip",
        "cms_type",
        "cms_id",
        traffic_n.alias("traffic_n"),
        day_of_long_time(F.col("time")).alias("day"),
    )


def format_access_log(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct shipped lines with at least 12 tokens as ``time, url, traffic, ip`` text."""
    tok = with_tokens(log)
    parsed = tok.select(*LINE_KEY, *_formatted(tok, tz))
    return (
        distinct_shipped(keep_where(parsed, F.col("_n_tokens") >= MIN_TOKENS), "time", "url", "traffic", "ip")
        .select("time", "url", "traffic", "ip")
    )


def format_rejects(log: DataFrame) -> DataFrame:
    """Distinct shipped lines the formatting stage rejects, with ``reason``."""
    n = F.size(tokenize(F.col("line"), " "))
    return (
        distinct_shipped(log.where(n < MIN_TOKENS), "line")
        .select(*LINE_KEY, "line", F.lit(REASON_TOKENS).alias("reason"))
    )


UNGEOLOCATED_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "time", "day"]


def access_facts_ungeolocated(
    log: DataFrame, tz: str = "UTC", prefix: str = SITE_PREFIX, columns: list[str] | None = None
) -> DataFrame:
    """Accepted, distinct facts without ``city``, limited to ``columns`` (all by default).

    Reports name only the columns they use, so the deduplicating shuffle
    carries no long URL or time text that they would drop afterwards.
    """
    wanted = columns or UNGEOLOCATED_COLUMNS
    parsed = keep_where(parse_access_lines(log, tz, prefix), F.col("reason").isNull())
    typed = parsed.withColumnRenamed("traffic", "_traffic_text").withColumnRenamed("traffic_n", "traffic")
    return distinct_shipped(typed, *wanted).drop(*LINE_KEY)


def access_records(log: DataFrame, tz: str = "UTC", prefix: str = SITE_PREFIX) -> DataFrame:
    """Every distinct shipped line once, accepted or not, from a single parse and shuffle.

    Accepted lines carry the fact columns and a NULL ``reason``; rejected lines
    carry their ``line`` and ``reason``. The raw line travels through the
    shuffle only for rejected lines, so one pass feeds both the fact table and
    the quarantine.
    """
    parsed = parse_access_lines(log, tz, prefix)
    bad = F.col("reason").isNotNull()
    cols = parsed.select(
        *LINE_KEY,
        "reason",
        F.when(bad, F.col("line")).alias("line"),
        *[F.when(~bad, F.col(c)).alias(c) for c in ("url", "cms_type", "cms_id", "ip", "time", "day")],
        F.when(~bad, F.col("traffic_n")).alias("traffic"),
    )
    return distinct_shipped(cols, *cols.columns[len(LINE_KEY) :])


def clean_access_log(
    log: DataFrame,
    ranges: DataFrame,
    tz: str = "UTC",
    prefix: str = SITE_PREFIX,
    default_city: str = UNKNOWN_CITY,
    columns: list[str] | None = None,
) -> DataFrame:
    """Typed, geolocated access facts: one row per accepted distinct shipped line.

    With ``columns`` only those fact columns are produced (``city`` needs ``ip``).
    """
    wanted = columns or FACT_COLUMNS
    base = [c for c in wanted if c != "city"]
    if "city" in wanted and "ip" not in base:
        base.append("ip")
    facts = access_facts_ungeolocated(log, tz, prefix, base)
    if "city" in wanted:
        facts = geo_enrich(facts, ranges, "ip", "city", default_city)
    return facts.select(*wanted)


def access_rejects(log: DataFrame, tz: str = "UTC", prefix: str = SITE_PREFIX) -> DataFrame:
    """Distinct shipped lines the cleaning job rejects: ``server, file_name, line_no, line, reason``."""
    parsed = keep_where(parse_access_lines(log, tz, prefix), F.col("reason").isNotNull())
    return distinct_shipped(parsed, "line", "reason")


def _for_day(facts: DataFrame, day: str | None) -> DataFrame:
    return facts.where(F.col("day") == F.lit(day)) if day is not None else facts


def _is_type(cms_type: str) -> Column:
    return F.col("cms_type") == F.lit(cms_type)


def _views(facts: DataFrame, keys: list[str], cms_type: str) -> DataFrame:
    """Count facts of ``cms_type`` per ``keys``, dropping groups without any.

    The type test sits inside the aggregate rather than in a filter: a filter on
    a column derived from the raw line would be pushed into the line parser and
    evaluated there a second time. Callers reading a stored fact table filter
    the scan themselves, where the test reaches the Parquet reader.
    """
    return (
        facts.groupBy(*keys)
        .agg(F.count(F.when(_is_type(cms_type), F.lit(1))).alias("times"))
        .where(F.col("times") > 0)
    )


def _traffic(facts: DataFrame, keys: list[str], cms_type: str) -> DataFrame:
    """Sum ``traffic`` of ``cms_type`` facts per ``keys``, dropping groups without any."""
    return (
        facts.groupBy(*keys)
        .agg(
            F.sum(F.when(_is_type(cms_type), F.col("traffic"))).cast("bigint").alias("traffics"),
            F.count(F.when(_is_type(cms_type), F.lit(1))).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def daily_views(facts: DataFrame, day: str | None = None, cms_type: str = "video") -> DataFrame:
    """``times`` per day and content id, listed by day, times descending, id ascending."""
    return _views(_for_day(facts, day), ["day", "cms_id"], cms_type).orderBy("day", F.desc("times"), "cms_id")


def daily_traffic(facts: DataFrame, day: str | None = None, cms_type: str = "video") -> DataFrame:
    """Summed ``traffic`` as ``traffics`` per day and content id, largest first."""
    return _traffic(_for_day(facts, day), ["day", "cms_id"], cms_type).orderBy("day", F.desc("traffics"), "cms_id")


def daily_city_views(facts: DataFrame, day: str | None = None, cms_type: str = "video") -> DataFrame:
    """``times`` per day, city and content id."""
    return _views(_for_day(facts, day), ["day", "city", "cms_id"], cms_type).select("day", "city", "cms_id", "times")


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """Bytes served per day, hour of the day and content type, every type included."""
    hour = F.substring("time", 12, 2).cast("int")
    return facts.groupBy("day", hour.alias("hour"), "cms_type").agg(F.sum("traffic").cast("bigint").alias("traffics"))


def city_traffic(facts: DataFrame, day: str | None = None, cms_type: str = "video") -> DataFrame:
    """Bytes served per day and city for ``cms_type`` facts (``traffics``); 'unknown' is a city."""
    return _traffic(_for_day(facts, day), ["day", "city"], cms_type).select("day", "city", "traffics")


def rank_within(
    df: DataFrame, groups: list[str], measure: str, n: int | None, rank_col: str, tiebreak: str = "cms_id"
) -> DataFrame:
    """1-based position by ``measure`` descending then ``tiebreak`` ascending, kept up to ``n``.

    Spark plans the filter on ``row_number`` as a per-group limit before the
    shuffle, so each task keeps at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(F.desc(measure), F.asc(tiebreak))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n) if n is not None else ranked


def top_per_city(facts: DataFrame, day: str | None = None, cms_type: str = "video", n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per day and city, with ``times_rank``."""
    return rank_within(daily_city_views(facts, day, cms_type), ["day", "city"], "times", n, "times_rank").select(
        "day", "city", "cms_id", "times", "times_rank"
    )


def top_videos_per_day(facts: DataFrame, n: int = 10, cms_type: str = "video") -> DataFrame:
    """The ``n`` most viewed items of each day, with ``view_rank``."""
    views = _views(facts, ["day", "cms_id"], cms_type)
    return rank_within(views, ["day"], "times", n, "view_rank").select("day", "cms_id", "times", "view_rank")


def top_traffic_per_day(facts: DataFrame, n: int = 10, cms_type: str = "video") -> DataFrame:
    """The ``n`` items with most bytes served on each day, with ``traffic_rank``."""
    traffic = _traffic(facts, ["day", "cms_id"], cms_type)
    return rank_within(traffic, ["day"], "traffics", n, "traffic_rank").select(
        "day", "cms_id", "traffics", "traffic_rank"
    )


def report_union(views: DataFrame, city: DataFrame, traffic: DataFrame) -> DataFrame:
    """The three rankings in one table, told apart by ``report``."""
    null_s, null_l, null_i = (F.lit(None).cast(t) for t in ("string", "bigint", "int"))
    v = views.select(
        F.lit("views").alias("report"), "day", "cms_id", null_s.alias("city"), "times",
        null_i.alias("times_rank"), null_l.alias("traffics"),
    )
    c = city.select(
        F.lit("city").alias("report"), "day", "cms_id", "city", "times", "times_rank", null_l.alias("traffics")
    )
    t = traffic.select(
        F.lit("traffic").alias("report"), "day", "cms_id", null_s.alias("city"), null_l.alias("times"),
        null_i.alias("times_rank"), "traffics",
    )
    return v.unionByName(c).unionByName(t)
