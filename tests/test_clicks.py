import os

import pytest
from logpulse.operators import counters as C
from logpulse.plans import clicks as K
from tests import reference as R


@pytest.fixture(scope="module", params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def parsed(tables):
    return {k: R.parse_click(v) for k, v in R.distinct_messages(tables).items()}


def _latest(sf, store=None):
    best = {}
    for r in R.rows(f"{sf}/counter_cells.parquet"):
        if store and r["store_table"] != store:
            continue
        key = (r["store_table"], r["row_key"], r["family"], r["qualifier"]) if not store else r["row_key"]
        if key not in best or r["version_ts"] > best[key][0]:
            v = r["cell_value"]
            n = int.from_bytes(v, "big", signed=True) if len(v) == 8 else int(v.decode())
            best[key] = (r["version_ts"], n)
    return best


def test_upsert_snapshot_is_latest_write(spark, sf):
    cells = spark.read.parquet(f"{sf}/counter_cells.parquet")
    got = {(r.store_table, r.row_key, r.family, r.qualifier): r.click_count for r in C.latest_cells(cells).collect()}
    assert got == {k: v[1] for k, v in _latest(sf).items()}
    again = C.latest_cells(cells.unionByName(cells).orderBy("version_ts", ascending=False))
    assert {(r.store_table, r.row_key, r.family, r.qualifier): r.click_count for r in again.collect()} == got


def test_lookup_counts_defaults_to_zero(spark, sf):
    cells = spark.read.parquet(f"{sf}/counter_cells.parquet")
    stored = _latest(sf, C.COURSE_STORE)
    some = sorted(stored)[:3]
    keys = spark.createDataFrame([(k,) for k in [*some, "20991231_1"]], "day_course string")
    got = {r.day_course: r.click_count for r in C.lookup_counts(keys, C.store_counts(cells, C.COURSE_STORE)).collect()}
    assert got == {**{k: stored[k][1] for k in some}, "20991231_1": 0}


def test_upsert_by_key_last_write_wins(spark):
    current = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k string, v int, ts int")
    updates = spark.createDataFrame([("a", 5, 30), ("a", 4, 25), ("c", 7, 5), ("b", 9, 1)], "k string, v int, ts int")
    got = {r.k: r.v for r in C.upsert_by_key(current, updates, ["k"], "ts").collect()}
    assert got == {"a": 5, "b": 2, "c": 7}


def test_rejected_messages_are_kept_or_fail_the_job(spark, sf, scratch):
    messages = spark.read.parquet(f"{sf}/click_messages.parquet")
    K.clean_click_job(messages, f"{scratch}/clicks", f"{scratch}/rejects")
    clicks, rejects = (spark.read.parquet(f"{scratch}/{name}") for name in ("clicks", "rejects"))
    other_pages = K.parse_click_messages(messages).where("reason is null and not keep").select(*K.MESSAGE_KEY).distinct().count()
    assert clicks.count() + rejects.count() + other_pages == messages.select(*K.MESSAGE_KEY).distinct().count()
    assert rejects.columns == ["topic", "kafka_partition", "msg_offset", "reason"] and rejects.count() > 0
    with pytest.raises(ValueError, match="malformed"):
        K.clean_click_job(messages, f"{scratch}/clicks2", f"{scratch}/rejects2", on_error="fail")
    assert not os.path.exists(f"{scratch}/clicks2")
