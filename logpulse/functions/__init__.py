"""Column expressions shared by the batch and streaming jobs."""
from logpulse.functions.text import decode_payload, is_ascii_digits, literal_pattern, piece, tokenize
from logpulse.functions.times import (
    compact_time,
    day_key,
    day_of_compact_time,
    day_of_long_time,
    is_click_time,
    normalize_log_time,
    parse_access_time,
    render_epoch_seconds,
)
from logpulse.functions.urls import (
    SITE_PREFIX,
    composite_key,
    content_ref,
    course_id_from_path,
    course_id_from_request,
    referer_host,
    request_path,
)

__all__ = [
    "SITE_PREFIX",
    "content_ref",
    "course_id_from_path",
    "day_of_compact_time",
    "day_of_long_time",
    "is_ascii_digits",
    "is_click_time",
    "literal_pattern",
    "normalize_log_time",
    "parse_access_time",
    "piece",
    "render_epoch_seconds",
    "request_path",
    "tokenize",
]
