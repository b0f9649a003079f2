from collections import Counter

import duckdb
import pytest

from logpulse.jobs import tables as J
from tests import reference as R

CASES = [
    (J.select_columns, J.CUSTOMER_NAMES_SQL),
    (J.derive_column, J.CUSTOMER_BALANCE_PLUS_10_SQL),
    (J.rename_column, J.NATION_NAMES_SQL),
    (J.typed_projection, J.ORDER_CUSTOMERS_SQL),
    (J.filter_rows, J.RICH_CUSTOMERS_OUTSIDE_NATION_7_SQL),
    (J.count_by, J.CUSTOMERS_PER_NATION_SQL),
    (J.sort_by, J.CUSTOMERS_BY_BALANCE_SQL),
    (J.first_rows, J.FIRST_20_CUSTOMERS_SQL),
    (J.filter_prefix, J.K_CITY_RANGES_SQL),
    (J.self_join, J.CUSTOMER_SELF_JOIN_SQL),
    (J.sql_query, J.CITY_RANGES_SQL),
    (J.exclude_listed, J.UNLISTED_VISITS_SQL),
    (J.filter_missing, J.MISSING_NAME_VISITS_SQL),
    (J.word_count, J.WORD_COUNTS_SQL),
]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ("customer", "nation", "orders", "ip_ranges", "visit_lines", "blacklist", "socket_lines", "access_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    d = request.getfixturevalue(tables)
    got = Counter(tuple(r) for r in query(spark, d).collect())
    assert got == Counter(duck(d, sql))


def test_sort_by_rows_come_in_position_order(spark, sf):
    rows = J.sort_by(spark, sf).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))


def test_word_count_matches_brute_force(spark, odd):
    want = Counter(w for r in R.rows(f"{odd}/socket_lines.parquet") for w in R.java_split(r["value"], " "))
    got = {r.word: r["count"] for r in J.word_count(spark, odd).collect()}
    assert got == want


def test_tokenize_query(spark, sf):
    got = {r.seq: r.tokens for r in J.tokenize(spark, sf).collect()}
    assert got == {r["seq"]: R.java_split(r["value"], " ") for r in R.rows(f"{sf}/socket_lines.parquet")}


def test_typed_projection_rejects_missing_column(spark, sf):
    from logpulse.operators.tables import typed_projection

    orders = spark.read.parquet(f"{sf}/orders.parquet").drop("o_totalprice")
    with pytest.raises(ValueError):
        typed_projection(orders, J.ORDER_RECORD, "o_custkey")


def test_describe_schema(spark, sf):
    rows = [tuple(r) for r in J.describe_schema(spark, sf).collect()]
    assert rows == [
        (1, "topic", "string", True), (2, "kafka_partition", "int", True), (3, "msg_offset", "bigint", True),
        (4, "msg_ts", "timestamp", True), (5, "msg_key", "binary", True), (6, "msg_value", "binary", True),
    ]


def test_sql_query_leaves_no_view_behind(spark, sf):
    out = J.sql_query(spark, sf)
    assert not spark.catalog.tableExists("ip_ranges") or not any(
        t.name == "ip_ranges" and t.isTemporary for t in spark.catalog.listTables()
    )
    assert out.count() == len(duck(sf, J.CITY_RANGES_SQL))


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_tokenize_and_geo_match_reference_sql(spark, request, tables):
    from logpulse.jobs import access

    d = request.getfixturevalue(tables)
    got = {r.seq: r.tokens for r in J.tokenize(spark, d).collect()}
    assert got == {seq: list(tokens) for seq, tokens in duck(d, J.LINE_TOKENS_SQL)}
    cities = Counter(tuple(r) for r in access.geo_enrich(spark, d).collect())
    assert cities == Counter(duck(d, access.IP_CITIES_SQL))
