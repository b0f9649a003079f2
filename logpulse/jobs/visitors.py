"""Visitor jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.plans import access as A
from logpulse.plans import clicks as K
from logpulse.plans import visitors as V
from logpulse.session import read_table_file

#: Day of requests whose time cannot be read; they belong to no visit.
UNREADABLE_DAY = "19700101"


def _facts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    log = read_table_file(spark, tables_dir, "access_log", spread_out=True)
    facts = A.clean_access_log(log, read_table_file(spark, tables_dir, "ip_ranges"), columns=[*columns, "day"])
    return facts.where(F.col("day") != UNREADABLE_DAY)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's requests in sessions that end after half an hour without one."""
    return V.visitor_sessions(_facts(spark, tables_dir, ["ip", "time", "city", "cms_type", "cms_id", "traffic"]))


def clicks_by_last_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks by the video that the visitor watched last before, to see which videos lead to which courses."""
    messages = read_table_file(spark, tables_dir, "click_messages", spread_out=True)
    clicks = K.clean_click_log(messages, columns=["ip", "time", "course_id"])
    return V.clicks_by_last_video(_facts(spark, tables_dir, ["ip", "time", "cms_type", "cms_id"]), clicks)


def related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos most often watched on the same visit as each video, to recommend what to watch next."""
    return V.related_videos(_facts(spark, tables_dir, ["ip", "cms_type", "cms_id"]))
