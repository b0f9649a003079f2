import os
from collections import Counter, defaultdict

import pytest

from logpulse.jobs import access as J
from logpulse.plans import access as A
from tests import reference as R


def _log(spark, d):
    return spark.read.parquet(f"{d}/access_log.parquet")


def _ranges(spark, d):
    return spark.read.parquet(f"{d}/ip_ranges.parquet")


@pytest.fixture(scope="module", params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(tables):
    return R.clean_access(tables)


def test_facts_match_brute_force(spark, tables, expected):
    facts, _ = expected
    got = [tuple(r) for r in A.clean_access_log(_log(spark, tables), _ranges(spark, tables)).collect()]
    assert Counter(got) == Counter(facts)


def test_rejects_and_facts_cover_distinct_lines(spark, tables, expected):
    facts, rejects = expected
    got = A.access_rejects(_log(spark, tables)).collect()
    assert sorted((r.server, r.file_name, r.line_no) for r in got) == sorted(rejects)
    assert all(r.reason for r in got)
    assert len(got) + len(facts) == len(R.distinct_lines(tables))


def test_formatted_lines_match(spark, tables):
    lines = R.distinct_lines(tables)
    want = Counter()
    for line in lines.values():
        t = R.java_split(line, " ")
        if len(t) >= 12:
            want[(R.access_time(f"{t[3]} {t[4]}"), t[11].replace('"', ""), t[9], t[0])] += 1
    got = Counter(tuple(r) for r in A.format_access_log(_log(spark, tables)).collect())
    assert got == want


def _video_counts(facts, keyf, valf):
    out = Counter()
    for f in facts:
        if f[1] == "video":
            out[keyf(f)] += valf(f)
    return out


def test_daily_views_and_traffic(spark, sf, expected):
    facts, _ = R.clean_access(sf)
    views = {(r.day, r.cms_id): r.times for r in J.daily_views(spark, sf).collect()}
    assert views == _video_counts(facts, lambda f: (f[7], f[2]), lambda f: 1)
    traffic = {(r.day, r.cms_id): r.traffics for r in J.daily_traffic(spark, sf).collect()}
    assert traffic == _video_counts(facts, lambda f: (f[7], f[2]), lambda f: f[3])


def test_daily_views_is_ordered(spark, sf):
    rows = J.daily_views(spark, sf).collect()
    keys = [(r.day, -r.times, r.cms_id) for r in rows]
    assert keys == sorted(keys)


def test_top_per_city_brute_force(spark, sf):
    facts, _ = R.clean_access(sf)
    per = _video_counts(facts, lambda f: (f[7], f[5], f[2]), lambda f: 1)
    groups = {}
    for (day, city, cms), n in per.items():
        groups.setdefault((day, city), []).append((-n, cms))
    want = set()
    for (day, city), items in groups.items():
        for rank, (neg, cms) in enumerate(sorted(items)[:3], start=1):
            want.add((day, city, cms, -neg, rank))
    got = {tuple(r) for r in J.top_per_city(spark, sf).collect()}
    assert got == want


def test_top_videos_per_day(spark, sf):
    facts, _ = R.clean_access(sf)
    per = _video_counts(facts, lambda f: (f[7], f[2]), lambda f: 1)
    by_day = {}
    for (day, cms), n in per.items():
        by_day.setdefault(day, []).append((-n, cms))
    want = {(d, c, -n, i) for d, items in by_day.items() for i, (n, c) in enumerate(sorted(items)[:10], start=1)}
    assert {tuple(r) for r in J.top_videos_per_day(spark, sf).collect()} == want


def test_ties_rank_by_lowest_id(spark):
    # Made-up facts: four videos tied in one city.
    rows = [("v", "video", cms, 1, "1.2.3.4", "Kar", "2024-03-05 10:00:00", "20240305") for cms in (9, 4, 7, 5)]
    facts = spark.createDataFrame(rows, "url string, cms_type string, cms_id bigint, traffic bigint, ip string, "
                                        "city string, time string, day string")
    got = [(r.cms_id, r.times_rank) for r in A.top_per_city(facts).orderBy("times_rank").collect()]
    assert got == [(4, 1), (5, 2), (7, 3)]


def test_plans_stay_on_the_jvm_and_avoid_nested_loops(spark, sf):
    plan = J.top_per_city(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_normalize_log_time_query(spark, sf):
    got = {(r.server, r.file_name, r.line_no): r.log_time for r in J.normalize_log_time(spark, sf).collect()}
    want = {}
    for key, line in R.distinct_lines(sf).items():
        t = R.java_split(line, " ")
        if len(t) >= 5:
            want[key] = R.access_time(f"{t[3]} {t[4]}")
    assert got == want


def test_cluster_settings_scale_with_input():
    from logpulse.session import cluster_settings

    small = cluster_settings(10 << 20, 8)
    big = cluster_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_city_traffic_per_day(spark, sf):
    facts, _ = R.clean_access(sf)
    want = _video_counts(facts, lambda f: (f[7], f[5]), lambda f: f[3])
    got = {(r.day, r.city): r.traffics for r in J.city_traffic_per_day(spark, sf).collect()}
    assert got == want


def test_top_traffic_per_day_ranks_the_daily_traffic(spark, sf):
    days = defaultdict(list)
    for r in J.daily_traffic(spark, sf).collect():
        days[r.day].append((-r.traffics, r.cms_id))
    want = sorted((day, cms_id, -t, rank) for day, rows in days.items() for rank, (t, cms_id) in enumerate(sorted(rows)[:10], 1))
    assert sorted(map(tuple, J.top_traffic_per_day(spark, sf).collect())) == want
