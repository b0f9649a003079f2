"""Access-log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.text import piece, tokenize
from logpulse.functions.times import normalize_log_time as render_log_time
from logpulse.functions.urls import content_ref as content_ref_expr
from logpulse.operators.geo import geo_enrich as geo_enrich_op
from logpulse.plans import access as A
from logpulse.plans import access_jobs as J
from logpulse.session import fresh_dir, read_table_file

REPORT_DAY = "20240305"

# Reference SQL (DuckDB) for geo_enrich: each distinct client address with its
# range's city by a plain range join, or 'unknown'.
IP_CITIES_SQL = r"""
WITH ips AS (
    SELECT DISTINCT split_part(line, ' ', 1) AS ip FROM access_log WHERE line <> ''
), parsed AS (
    SELECT ip,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                 AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                 AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
                THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT)
           END AS addr
    FROM ips
)
SELECT p.ip, COALESCE(r.city, 'unknown') AS city
FROM parsed p LEFT JOIN ip_ranges r ON p.addr BETWEEN r.start_ip AND r.end_ip
"""
TOP_N = 10


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "access_log", spread_out=True)


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "ip_ranges")


VIEW_COLUMNS = ["cms_type", "cms_id", "day"]
TRAFFIC_COLUMNS = ["cms_type", "cms_id", "traffic", "day"]
CITY_COLUMNS = ["cms_type", "cms_id", "city", "day"]


def _facts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return A.clean_access_log(_log(spark, tables_dir), _ranges(spark, tables_dir), columns=columns)


def _plain(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return A.access_facts_ungeolocated(_log(spark, tables_dir), columns=columns)


def format_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage: writes the tab-separated lines and quarantine, returns the formatted rows."""
    out, log = fresh_dir(spark, "formatted"), _log(spark, tables_dir)
    J.format_job(log, f"{out}/lines", f"{out}/rejects")
    return A.format_access_log(log)


def clean_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second stage: writes the day-partitioned fact table and quarantine, returns the facts read back."""
    out = fresh_dir(spark, "facts")
    J.clean_job(_log(spark, tables_dir), _ranges(spark, tables_dir), f"{out}/facts", f"{out}/rejects")
    return J.read_facts(spark, f"{out}/facts")


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shipped lines the cleaner rejects, with a reason."""
    return A.access_rejects(_log(spark, tables_dir))


def daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day and video over all days, no limit (city is not needed, so no geo join)."""
    return A.daily_views(_plain(spark, tables_dir, VIEW_COLUMNS))


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per day and video over all days, no limit."""
    return A.daily_traffic(_plain(spark, tables_dir, TRAFFIC_COLUMNS))


def daily_city_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day, city and video."""
    return A.daily_city_views(_facts(spark, tables_dir, CITY_COLUMNS))


def top_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed videos per day and city."""
    return A.top_per_city(_facts(spark, tables_dir, CITY_COLUMNS))


def city_traffic_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of video served per day and city."""
    facts = _facts(spark, tables_dir, ["cms_type", "traffic", "city", "day"])
    return A.city_traffic(facts)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per day, hour and content type, for capacity planning."""
    return A.hourly_traffic(_plain(spark, tables_dir, ["cms_type", "traffic", "time", "day"]))


def top_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed videos per day."""
    return A.top_videos_per_day(_plain(spark, tables_dir, VIEW_COLUMNS), TOP_N)


def top_traffic_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos with most bytes served per day."""
    return A.top_traffic_per_day(_plain(spark, tables_dir, TRAFFIC_COLUMNS), TOP_N)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the log, then replaces one day's rows in the three result tables; returns that day."""
    out = fresh_dir(spark, "daily-report")
    J.clean_job(_log(spark, tables_dir), _ranges(spark, tables_dir), f"{out}/facts", f"{out}/rejects")
    results = J.ReportPaths(f"{out}/results")
    J.daily_report_job(spark, f"{out}/facts", REPORT_DAY, results)
    return J.read_reports(spark, results, REPORT_DAY)


def access_reports_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end batch run: formatted text, facts, quarantine and all three rankings for every day."""
    log = _log(spark, tables_dir)
    out = fresh_dir(spark, "access-run")
    J.format_job(log, f"{out}/formatted", f"{out}/format_rejects")
    J.clean_job(log, _ranges(spark, tables_dir), f"{out}/facts", f"{out}/rejects")
    results = J.ReportPaths(f"{out}/results")
    J.all_days_job(spark, f"{out}/facts", results)
    return J.read_reports(spark, results)


def normalize_log_time(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each distinct shipped line's bracketed time rendered in ``zone``."""
    tokens = tokenize(F.col("line"), " ")
    lines = A.distinct_shipped(
        _log(spark, tables_dir).where(F.size(tokens) >= 5).select(
            *A.LINE_KEY, F.concat(piece(tokens, 3), F.lit(" "), piece(tokens, 4)).alias("raw_time")
        ),
        "raw_time",
    )
    return lines.select(*A.LINE_KEY, "raw_time", render_log_time(F.col("raw_time"), zone).alias("log_time"))


def content_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content type and id of every distinct URL of the access log."""
    tokens = tokenize(F.col("line"), " ")
    urls = (
        _log(spark, tables_dir)
        .where(F.size(tokens) >= A.MIN_TOKENS)
        .select(F.replace(piece(tokens, 11), F.lit('"'), F.lit("")).alias("url"))
        .distinct()
    )
    return urls.select("url", content_ref_expr(F.col("url")).alias("r")).select(
        "url", "r.cms_type", "r.cms_id", "r.malformed"
    )


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of every distinct client address of the access log."""
    ips = (
        _log(spark, tables_dir)
        .where(F.col("line") != "")
        .select(F.substring_index(F.col("line"), " ", 1).alias("ip"))
        .distinct()
    )
    return geo_enrich_op(ips, _ranges(spark, tables_dir)).select("ip", "city")
