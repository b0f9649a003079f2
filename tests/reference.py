"""Plain-Python statements of the parsing rules, used as brute-force references."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
PREFIX = "http://www.coursehub.example/"
EPOCH = "1970-01-01 00:00:00"


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def get(xs: list[str], i: int):
    return xs[i] if 0 <= i < len(xs) else None


def digits(s) -> bool:
    return s is not None and re.fullmatch(r"[0-9]+", s) is not None


def access_time(raw) -> str:
    m = re.fullmatch(r"\[(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]", raw or "")
    if not m:
        return EPOCH
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    if mon.lower() not in MONTHS:
        return EPOCH
    try:
        local = datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return EPOCH
    off = timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return (local - off).strftime("%Y-%m-%d %H:%M:%S")


def ip_value(ip):
    m = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", ip or "")
    if not m:
        return None
    parts = [int(x) for x in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]


def city_of(ip, ranges) -> str:
    v = ip_value(ip)
    if v is None:
        return "unknown"
    for lo, hi, city in ranges:
        if lo <= v <= hi:
            return city
    return "unknown"


def content_ref(url):
    if url is None or not url.startswith(PREFIX):
        return "", 0, False
    pieces = java_split(url[len(PREFIX):], "/")
    if len(pieces) < 2:
        return "", 0, False
    if not digits(pieces[1]) or int(pieces[1]) >= 2**63:
        return None, None, True
    return pieces[0], int(pieces[1]), False


def rows(path: str, cols=None) -> list[dict]:
    return pq.read_table(path, columns=cols).to_pylist()


def distinct_lines(tables_dir: str) -> dict:
    out = {}
    for r in rows(f"{tables_dir}/access_log.parquet"):
        out[(r["server"], r["file_name"], r["line_no"])] = r["line"]
    return out


def clean_access(tables_dir: str):
    """(facts, rejects): facts as tuples, rejects as keys."""
    ranges = sorted(
        (r["start_ip"], r["end_ip"], r["city"]) for r in rows(f"{tables_dir}/ip_ranges.parquet")
    )
    facts, rejects = [], []
    for key, line in distinct_lines(tables_dir).items():
        t = java_split(line, " ")
        if len(t) < 12:
            rejects.append(key)
            continue
        time = access_time(f"{t[3]} {t[4]}")
        url = t[11].replace('"', "")
        traffic = t[9]
        if not digits(traffic) or int(traffic) >= 2**63:
            rejects.append(key)
            continue
        cms_type, cms_id, bad = content_ref(url)
        if bad:
            rejects.append(key)
            continue
        day = time[:10].replace("-", "")
        facts.append((url, cms_type, cms_id, int(traffic), t[0], city_of(t[0], ranges), time, day))
    return facts, rejects


def click_time_ok(s) -> bool:
    if s is None or re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s) is None:
        return False
    try:
        datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def course_of(path):
    if not path.startswith("/class"):
        return 0
    third = get(java_split(path, "/"), 2)
    if third is None or "." not in third:
        return None
    stem = third[: third.rindex(".")]
    if not digits(stem) or int(stem) >= 2**31:
        return None
    return int(stem)


def parse_click(value):
    """('reject', reason) | ('drop', None) | ('click', (ip, time, course, status, referer))."""
    if value is None:
        return "reject", "null"
    text = value.decode("utf-8")
    f = java_split(text, "\t")
    if len(f) < 5:
        return "reject", "fields"
    if not click_time_ok(f[1]):
        return "reject", "time"
    path = get(java_split(f[2], " "), 1)
    if path is None:
        return "reject", "path"
    if not digits(f[3]) or int(f[3]) >= 2**31:
        return "reject", "status"
    course = course_of(path)
    if course is None:
        return "reject", "course"
    if course == 0:
        return "drop", None
    return "click", (f[0], re.sub(r"[-: ]", "", f[1]), course, int(f[3]), f[4])


def distinct_messages(tables_dir: str) -> dict:
    out = {}
    for r in rows(f"{tables_dir}/click_messages.parquet"):
        out[(r["topic"], r["kafka_partition"], r["msg_offset"])] = r["msg_value"]
    return out


def referer_host(ref: str) -> str:
    s = ref.replace("//", "/")
    p = java_split(s, "/")
    return p[1] if len(p) >= 3 else ""


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
