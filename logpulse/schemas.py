"""Record types of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw access-log lines as shipped from the web servers.
ACCESS_LOG = _schema(
    ("server", StringType()), ("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType())
)

# First stage output: the four fields the cleaner needs, all text.
FORMATTED_ACCESS = _schema(
    ("time", StringType()), ("url", StringType()), ("traffic", StringType()), ("ip", StringType())
)

# Typed, geolocated access fact; `day` is the partition column and stays text.
ACCESS_FACT = _schema(
    ("url", StringType()),
    ("cms_type", StringType()),
    ("cms_id", LongType()),
    ("traffic", LongType()),
    ("ip", StringType()),
    ("city", StringType()),
    ("time", StringType()),
    ("day", StringType()),
)
FACT_COLUMNS = [f.name for f in ACCESS_FACT.fields]

ACCESS_REJECT = _schema(
    ("server", StringType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("reason", StringType()),
)

IP_RANGES = _schema(("start_ip", LongType()), ("end_ip", LongType()), ("city", StringType()))

# Course-click messages as read from the message topic.
CLICK_MESSAGES = _schema(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_ts", TimestampType()),
    ("msg_key", BinaryType()),
    ("msg_value", BinaryType()),
)

CLICK = _schema(
    ("ip", StringType()),
    ("time", StringType()),
    ("course_id", IntegerType()),
    ("status_code", IntegerType()),
    ("referer", StringType()),
)

CLICK_REJECT = _schema(
    ("topic", StringType()), ("kafka_partition", IntegerType()), ("msg_offset", LongType()), ("reason", StringType())
)

COUNTER_CELLS = _schema(
    ("store_table", StringType()),
    ("row_key", StringType()),
    ("family", StringType()),
    ("qualifier", StringType()),
    ("cell_value", BinaryType()),
    ("version_ts", TimestampType()),
)

# Daily result tables of the access report.
DAILY_VIEWS = _schema(("day", StringType()), ("cms_id", LongType()), ("times", LongType()))
DAILY_CITY_TOP = _schema(
    ("day", StringType()),
    ("city", StringType()),
    ("cms_id", LongType()),
    ("times", LongType()),
    ("times_rank", IntegerType()),
)
DAILY_TRAFFIC = _schema(("day", StringType()), ("cms_id", LongType()), ("traffics", LongType()))

REPORT_UNION = _schema(
    ("report", StringType()),
    ("day", StringType()),
    ("cms_id", LongType()),
    ("city", StringType()),
    ("times", LongType()),
    ("times_rank", IntegerType()),
    ("traffics", LongType()),
)

TEXT_LINES = _schema(("seq", LongType()), ("arrived", TimestampType()), ("value", StringType()))
