"""Visitor reports against plain loops over the cleaned facts and clicks."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from logpulse.jobs import access
from logpulse.plans import access as A
from logpulse.plans import visitors as V
from logpulse.session import read_table_file

FOLDERS = ["sf0.01", "odd"]
FACT = "ip string, time string, city string, cms_type string, cms_id bigint, traffic bigint, day string"


def facts_of(spark, tables):
    return [r for r in access._facts(spark, tables).collect() if r.day != "19700101"]


def seconds(text, form="%Y-%m-%d %H:%M:%S"):
    return int(dt.datetime.strptime(text, form).replace(tzinfo=dt.timezone.utc).timestamp())


def plain_sessions(facts):
    by_ip = defaultdict(list)
    for f in facts:
        by_ip[f.ip].append(f)
    for ip, own in by_ip.items():
        own.sort(key=lambda f: f.time)
        session = []
        for f in [*own, None]:
            if session and (f is None or seconds(f.time) - seconds(session[-1].time) > 1800):
                videos = {x.cms_id for x in session if x.cms_type == "video"}
                yield ip, session[0].time, session[-1].time, session[0].city, len(session), len(videos), sum(x.traffic for x in session)
                session = []
            session.append(f)


def plain_credits(facts, clicks):
    views = defaultdict(list)
    for f in facts:
        if f.cms_type == "video":
            views[f.ip].append((seconds(f.time), -f.cms_id))
    out = Counter()
    for c in clicks:
        at = seconds(c.time, "%Y%m%d%H%M%S") - 8 * 3600
        last = max((v for v in views[c.ip] if v[0] <= at), default=None)
        out[c.course_id, None if last is None else -last[1]] += 1
    return dict(out)


def plain_related(facts, n=10):
    visits, together = defaultdict(set), defaultdict(Counter)
    for f in facts:
        if f.cms_type == "video":
            visits[f.ip, f.day].add(f.cms_id)
    for videos in visits.values():
        for a, b in permutations(videos, 2):
            together[a][b] += 1
    for a, others in together.items():
        for rank, (b, count) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:n], 1):
            yield a, b, count, rank


def test_sessions_break_after_more_than_half_an_hour(spark):
    # Made-up requests; the second session runs over midnight.
    times = ["2024-03-10 22:00:00", "2024-03-10 22:30:00", "2024-03-10 23:00:01", "2024-03-10 23:30:01", "2024-03-11 00:00:00", "2024-03-11 00:00:00"]
    facts = spark.createDataFrame([("1.2.3.4", t, "x", "video", i % 2, 5, "d") for i, t in enumerate(times)], FACT)
    got = sorted(map(tuple, V.visitor_sessions(facts).collect()))
    assert got == [("1.2.3.4", times[0], times[1], "x", 2, 2, 10), ("1.2.3.4", times[2], times[5], "x", 4, 2, 20)]
    assert V.visitor_sessions(facts.limit(0)).count() == 0


def test_sessions_without_address_or_time_count_no_videos(spark):
    # Made-up requests, some without an address or a time.
    at = "2024-03-10 22:00:00"
    rows = [(None, at, "x", "video", 1, 5, "d"), (None, at, "x", "video", 2, 5, "d"), ("a", None, "x", "video", 1, 5, "d"), ("a", at, "x", "video", None, 5, "d"), ("a", at, "x", None, 1, None, "d")]
    got = {tuple(r) for r in V.visitor_sessions(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {(None, at, at, "x", 2, 0, 10), ("a", None, None, "x", 1, 0, 5), ("a", at, at, "x", 2, 0, 5)}


def test_sessions_read_the_log_once(spark, data_root):
    log, ranges = (read_table_file(spark, os.path.join(data_root, "sf0.01"), name) for name in ("access_log", "ip_ranges"))
    found = V.visitor_sessions(A.clean_access_log(log, ranges))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "line_no" in line for line in plan.splitlines()) == 1


def test_large_visits_count_in_blocks(spark, monkeypatch):
    # Made-up visits, most of them larger than what is listed pair by pair.
    monkeypatch.setattr(V, "BLOCK_VIDEOS", 20)
    monkeypatch.setattr(V, "BLOCK_ENTRIES", 300)
    rows = [(f"ip{v}", "t", "x", "video", i * (v % 3 + 1), 1, "d") for v in range(12) for i in range(50 + 5 * v)]
    facts = spark.createDataFrame(rows, FACT)
    assert sorted(map(tuple, V.related_videos(facts).collect())) == sorted(plain_related(facts.collect()))
    assert V.related_videos(facts.limit(0)).count() == 0
