"""Time parsing and rendering for access-log and click-log times.

All results are rendered with ``cast('string')`` of a zone-less timestamp, so
they do not depend on the session time zone and never shift in a daylight
saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bracketed access-log time with a numeric offset, e.g. "[10/Nov/2016:00:01:02 +0800]".
ACCESS_TIME_SHAPE = r"^\[(\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\z"
ACCESS_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# Click-log wall-clock time, e.g. "2019-05-06 16:02:01".
CLICK_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
CLICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_access_time(col: Column | str) -> Column:
    """Seconds since the epoch of a bracketed access-log time, NULL when unreadable.

    The day may have one or two digits and the month is an English abbreviation.
    Impossible dates (31 February, day 00) are unreadable, as the parser is strict.
    """
    inner = F.regexp_extract(_col(col), ACCESS_TIME_SHAPE, 1)
    ts = F.try_to_timestamp(F.nullif(inner, F.lit("")), F.lit(ACCESS_TIME_FORMAT))
    return F.unix_seconds(ts)


def render_epoch_seconds(seconds: Column, tz: str = "UTC") -> Column:
    """Render epoch seconds as 'yyyy-MM-dd HH:mm:ss' wall-clock time in ``tz``."""
    utc_wall = F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))
    local = utc_wall if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return local.cast("string")


def normalize_log_time(col: Column | str, tz: str = "UTC") -> Column:
    """Bracketed access-log time to 'yyyy-MM-dd HH:mm:ss' in ``tz``.

    An unreadable time becomes the epoch (rendered in ``tz``), so the result is
    never NULL.
    """
    secs = F.coalesce(parse_access_time(col), F.lit(0).cast("bigint"))
    return render_epoch_seconds(secs, tz)


def is_click_time(col: Column | str) -> Column:
    """True when the text is exactly a real 'yyyy-MM-dd HH:mm:ss' date and time."""
    c = _col(col)
    parsed = F.try_to_timestamp(c, F.lit(CLICK_TIME_FORMAT))
    return F.coalesce(c.rlike(CLICK_TIME_SHAPE) & parsed.isNotNull(), F.lit(False))


def compact_time(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to 'yyyyMMddHHmmss'; NULL unless the input is a valid time."""
    c = _col(col)
    return F.when(is_click_time(c), F.translate(c, "-: ", ""))


def day_key(col: Column | str) -> Column:
    """'yyyyMMdd' by slicing either time form, without validation.

    A text containing '-' is the long form ('yyyy-MM-dd ...'): its first ten
    characters without dashes. Otherwise it is the compact form: its first eight.
    """
    c = _col(col)
    return F.when(
        F.instr(c, "-") > 0, F.replace(F.substring(c, 1, 10), F.lit("-"), F.lit(""))
    ).otherwise(F.substring(c, 1, 8))


def day_of_long_time(col: Column | str) -> Column:
    """'yyyyMMdd' from a 'yyyy-MM-dd HH:mm:ss' text."""
    return F.replace(F.substring(_col(col), 1, 10), F.lit("-"), F.lit(""))


def day_of_compact_time(col: Column | str) -> Column:
    """'yyyyMMdd' from a 'yyyyMMddHHmmss' text."""
    return F.substring(_col(col), 1, 8)


def wall_seconds(col: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a time in either text form, on the same clock and whatever the session's zone."""
    digits = F.translate(_col(col), "-: ", "")
    part = lambda start, length: F.substring(digits, start, length).cast("bigint")
    days = F.unix_date(F.make_date(part(1, 4).cast("int"), part(5, 2).cast("int"), part(7, 2).cast("int"))).cast("bigint")
    return days * 86400 + part(9, 2) * 3600 + part(11, 2) * 60 + part(13, 2)
