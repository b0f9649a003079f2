import random

import pytest
from pyspark.sql import functions as F

from logpulse.functions import (
    compact_time,
    content_ref,
    course_id_from_request,
    day_key,
    decode_payload,
    normalize_log_time,
    referer_host,
    tokenize,
)
from logpulse.operators.counters import decode_counter, encode_counter
from tests.reference import java_split


# All log times, URLs, request lines, referrers and addresses below are made up for the tests.


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text,expected",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), (" ", []), ("a", ["a"]), ("a\tb c", ["a\tb", "c"]), (None, None)],
)
def test_tokenize_follows_jvm_split(spark, text, expected):
    assert one(spark, lambda c: tokenize(c, " "), text) == expected


def test_tokenize_matches_brute_force_on_random_text(spark):
    rnd = random.Random(7)
    alphabet = [" ", " ", "a", "b", "\t", "é", "数", "|"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for sep in (" ", "|", "\t"):
        got = [r[0] for r in df.select(tokenize("v", sep)).collect()]
        assert got == [java_split(t, sep) for t in texts]


@pytest.mark.parametrize(
    "raw,tz,expected",
    [
        ("[10/Nov/2016:00:01:02 +0800]", "UTC", "2016-11-09 16:01:02"),
        ("[10/Nov/2016:00:01:02 +0800]", "Asia/Shanghai", "2016-11-10 00:01:02"),
        ("[1/Nov/2016:00:01:02 +0000]", "UTC", "2016-11-01 00:01:02"),
        ("[05/Mar/2024:23:30:00 -0500]", "UTC", "2024-03-06 04:30:00"),
        ("junk", "UTC", "1970-01-01 00:00:00"),
        ("[31/Nov/2016:00:01:02 +0000]", "UTC", "1970-01-01 00:00:00"),
        ("[31/Feb/2024:00:01:02 +0000]", "UTC", "1970-01-01 00:00:00"),
        ("[00/Mar/2024:00:01:02 +0000]", "UTC", "1970-01-01 00:00:00"),
        ("[05/Mrz/2024:00:01:02 +0000]", "UTC", "1970-01-01 00:00:00"),
        (None, "UTC", "1970-01-01 00:00:00"),
    ],
)
def test_normalize_log_time(spark, raw, tz, expected):
    assert one(spark, lambda c: normalize_log_time(c, tz), raw) == expected


def test_normalize_log_time_ignores_session_zone_gap(spark):
    # 2024-03-10 02:30 does not exist in New York (the session zone); UTC rendering must not move.
    assert one(spark, normalize_log_time, "[10/Mar/2024:02:30:00 +0000]") == "2024-03-10 02:30:00"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2019-05-06 16:02:01", "20190506160201"),
        ("2024-03-05 25:61:00", None),
        ("20240305", None),
        ("", None),
        ("2024/03/05 10:00:00", None),
        ("2023-02-29 10:00:00", None),
        (" 2024-03-05 10:00:00", None),
    ],
)
def test_compact_time(spark, raw, expected):
    assert one(spark, compact_time, raw) == expected


@pytest.mark.parametrize("raw,expected", [("2024-03-05 10:00:00", "20240305"), ("20240305100000", "20240305")])
def test_day_key(spark, raw, expected):
    assert one(spark, day_key, raw) == expected


P = "http://www.coursehub.example/"


@pytest.mark.parametrize(
    "url,expected",
    [
        (P + "video/4500", ("video", 4500, False)),
        (P + "video/4500/0", ("video", 4500, False)),
        (P + "video/0", ("video", 0, False)),
        (P + "video/", ("", 0, False)),
        (P + "index", ("", 0, False)),
        (P, ("", 0, False)),
        ("-", ("", 0, False)),
        ("http://other.example/video/12", ("", 0, False)),
        (P + "course/list", (None, None, True)),
        (P + "video/4500?x=1", (None, None, True)),
        (P + "video/99999999999999999999", (None, None, True)),
    ],
)
def test_content_ref(spark, url, expected):
    r = one(spark, content_ref, url)
    assert (r["cms_type"], r["cms_id"], r["malformed"]) == expected


@pytest.mark.parametrize(
    "request_line,expected",
    [
        ('"GET /class/112.html HTTP/1.1"', 112),
        ('"GET /classes/7.html HTTP/1.1"', 7),
        ('"GET /learn/821 HTTP/1.1"', 0),
        ('"GET /class/0.html HTTP/1.1"', 0),
        ('"GET /class/112 HTTP/1.1"', None),
        ('"GET /class/x.html HTTP/1.1"', None),
        ('"GET /class HTTP/1.1"', None),
        ('"GET /class/145.html.bak HTTP/1.1"', None),
        ('"GET /class/ 131.html HTTP/1.1"', None),
        ('"GET"', None),
    ],
)
def test_course_id_from_request(spark, request_line, expected):
    assert one(spark, course_id_from_request, request_line) == expected


@pytest.mark.parametrize(
    "ref,expected",
    [
        ("https://a.example/s?q=big data", "a.example"),
        ("https://a.example:8443/s", "a.example:8443"),
        ("-", ""),
        ("https://a.example", ""),
        ("https://a.example/", ""),
        ("//host/x", "host"),
        ("android-app://com.example.app/path", "com.example.app"),
        ("https://a.example/s\r\n", "a.example"),
    ],
)
def test_referer_host(spark, ref, expected):
    assert one(spark, referer_host, ref) == expected


def test_decode_payload_trims_controls_and_blanks(spark):
    df = spark.createDataFrame([(bytearray(b"\ta \n"),), (None,), (bytearray("  x\x01y \r\n".encode()),)], "v binary")
    got = df.select(decode_payload("v").alias("t"), decode_payload("v", trim=True).alias("u")).collect()
    assert [(r.t, r.u) for r in got] == [("\ta \n", "a"), (None, None), ("  x\x01y \r\n", "x\x01y")]


def test_counter_codec_round_trip(spark):
    df = spark.createDataFrame([(5,), (-1,), (2**40,), (0,)], "n bigint")
    got = df.select(decode_counter(encode_counter("n")).alias("m")).collect()
    assert [r.m for r in got] == [5, -1, 2**40, 0]
    text = spark.createDataFrame([(bytearray(b"654"),), (bytearray(b"x1"),)], "v binary")
    assert [r[0] for r in text.select(decode_counter("v")).collect()] == [654, None]


from hypothesis import given, settings
from hypothesis import strategies as st

from tests.reference import content_ref as ref_content_ref
from tests.reference import course_of, referer_host as ref_referer_host

URLISH = st.text(alphabet=list("/:.?=ab12 é"), max_size=14)


@settings(max_examples=8, deadline=None)
@given(st.lists(URLISH, min_size=1, max_size=150))
def test_url_rules_match_brute_force(spark, texts):
    from logpulse.functions.urls import course_id_from_path

    rows = [(t, P + t, "/class" + t) for t in texts]
    df = spark.createDataFrame(rows, "r string, u string, p string").select(
        referer_host("r").alias("h"), content_ref("u").alias("c"), course_id_from_path("p").alias("k")
    )
    got = df.collect()
    for (r, u, p), g in zip(rows, got):
        assert g.h == ref_referer_host(r)
        assert (g.c.cms_type, g.c.cms_id, g.c.malformed) == ref_content_ref(u)
        assert g.k == course_of(p)


from tests.reference import access_time, click_time_ok

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Mrz", "mar"]


@st.composite
def log_times(draw):
    day = draw(st.integers(0, 32))
    day_text = str(day) if draw(st.booleans()) else f"{day:02d}"
    sign = draw(st.sampled_from(["+", "-"]))
    return (f"[{day_text}/{draw(st.sampled_from(MONTH_NAMES))}/{draw(st.integers(1999, 2025))}:"
            f"{draw(st.integers(0, 24)):02d}:{draw(st.integers(0, 60)):02d}:{draw(st.integers(0, 60)):02d} "
            f"{sign}{draw(st.integers(0, 14)):02d}{draw(st.sampled_from(['00', '30', '45']))}]")


@settings(max_examples=6, deadline=None)
@given(st.lists(log_times(), min_size=1, max_size=120))
def test_log_times_match_brute_force(spark, raws):
    got = [r[0] for r in spark.createDataFrame([(r,) for r in raws], "v string").select(normalize_log_time("v")).collect()]
    assert got == [access_time(r) for r in raws]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1999, 2025), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                          st.integers(0, 61)), min_size=1, max_size=120))
def test_click_times_match_brute_force(spark, parts):
    raws = [f"{y}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{mi:02d}" for y, mo, d, h, mi in parts]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in raws], "v string").select(compact_time("v")).collect()]
    assert got == [r.replace("-", "").replace(":", "").replace(" ", "") if click_time_ok(r) else None for r in raws]
