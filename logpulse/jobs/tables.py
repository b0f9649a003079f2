"""Table, text and file-output jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from logpulse.functions.text import tokenize as tokenize_expr
from logpulse.operators import tables as T
from logpulse.operators import words as W
from logpulse.plans import access as A
from logpulse.plans import access_jobs as J
from logpulse.schemas import ACCESS_FACT, DAILY_VIEWS, FACT_COLUMNS
from logpulse.session import fresh_dir, read_table_file
from logpulse.sinks import files as S
from logpulse.sinks.versions import FolderTable
from logpulse.sources.files import parse_delimited

ORDER_RECORD = StructType(
    [
        StructField("o_orderkey", LongType()),
        StructField("o_custkey", LongType()),
        StructField("o_totalprice", DoubleType()),
    ]
)
VISIT_RECORD = "day string, name string"
REPLACED_DAY = "20240305"
CLEARED_DAY = "20240306"

CITY_RANGES_SQL = """
SELECT city, COUNT(*) AS ranges, CAST(SUM(end_ip - start_ip + 1) AS BIGINT) AS addresses
FROM ip_ranges
GROUP BY city
"""

# Reference SQL for the table queries, over the input tables registered as
# views under their own names; portable between Spark SQL and DuckDB.
CUSTOMER_NAMES_SQL = "SELECT c_custkey, c_name FROM customer"
CUSTOMER_BALANCE_PLUS_10_SQL = "SELECT c_custkey, c_acctbal, c_acctbal + 10 AS acctbal_plus_10 FROM customer"
NATION_NAMES_SQL = "SELECT n_nationkey, n_name AS nation_name FROM nation"
ORDER_CUSTOMERS_SQL = "SELECT CAST(o_custkey AS BIGINT) AS o_custkey FROM orders"
RICH_CUSTOMERS_OUTSIDE_NATION_7_SQL = (
    "SELECT c_custkey, c_nationkey, c_acctbal FROM customer WHERE c_acctbal > 5000 AND c_nationkey <> 7"
)
CUSTOMERS_PER_NATION_SQL = "SELECT c_nationkey, COUNT(*) AS count FROM customer GROUP BY c_nationkey"
CUSTOMERS_BY_BALANCE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC) AS BIGINT) AS pos,
       c_custkey, c_name, c_acctbal
FROM customer
"""
FIRST_20_CUSTOMERS_SQL = "SELECT c_custkey, c_name, c_acctbal FROM customer ORDER BY c_custkey LIMIT 20"
K_CITY_RANGES_SQL = "SELECT start_ip, end_ip, city FROM ip_ranges WHERE city LIKE 'K%'"
CUSTOMER_SELF_JOIN_SQL = """
SELECT l.c_custkey, l.c_name AS left_name, r.c_name AS right_name
FROM customer l JOIN customer r ON l.c_custkey = r.c_custkey
"""
UNLISTED_VISITS_SQL = """
SELECT v.seq, v.value
FROM (SELECT seq, value,
             CASE WHEN strpos(value, ',') > 0 THEN split_part(value, ',', 2) END AS name
      FROM visit_lines) v
WHERE v.name IS NULL OR v.name NOT IN (SELECT name FROM blacklist)
"""
LINE_TOKENS_SQL = """
SELECT seq,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM socket_lines
"""
WORD_COUNTS_SQL = f"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(tokens) AS word FROM ({LINE_TOKENS_SQL}) t) w
GROUP BY word
"""
MISSING_NAME_VISITS_SQL = """
SELECT split_part(value, ',', 1) AS day, split_part(value, ',', 2) AS name
FROM visit_lines
WHERE strpos(value, ',') > 0 AND split_part(value, ',', 2) IN ('', 'NULL')
"""


def _t(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    return read_table_file(spark, tables_dir, name, spread_out)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys and names only."""
    return T.select_columns(_t(spark, tables_dir, "customer"), "c_custkey", "c_name")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's balance and the balance plus ten."""
    return T.derive_column(
        _t(spark, tables_dir, "customer"), "acctbal_plus_10", F.col("c_acctbal") + 10.0, "c_custkey", "c_acctbal"
    )


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nations with their name exposed as ``nation_name``."""
    nation = _t(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    return T.rename_column(nation, "n_name", "nation_name")


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders bound by name to the order record type, keeping the customer key."""
    return T.typed_projection(_t(spark, tables_dir, "orders"), ORDER_RECORD, "o_custkey")


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a balance above 5000 outside nation 7."""
    cond = (F.col("c_acctbal") > 5000) & (F.col("c_nationkey") != 7)
    return T.filter_rows(_t(spark, tables_dir, "customer"), cond).select("c_custkey", "c_nationkey", "c_acctbal")


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-in lines bound to ``day, name`` by position, as the delimited reader binds them."""
    schema = StructType.fromDDL(VISIT_RECORD)
    return parse_delimited(_t(spark, tables_dir, "visit_lines"), schema, ",")


def filter_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-in lines whose name is a missing-value marker ('' or 'NULL')."""
    return T.filter_missing(visits(spark, tables_dir), "name")


def filter_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ranges whose city starts with a capital K."""
    return T.filter_prefix(_t(spark, tables_dir, "ip_ranges"), "city", "K").select("start_ip", "end_ip", "city")


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per nation key, NULL included as a group."""
    return T.count_by(_t(spark, tables_dir, "customer"), "c_nationkey")


def sort_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by balance (largest first, NULLs last) then key, with their global position."""
    customers = _t(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_acctbal")
    ranked = T.with_position(customers, [F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey").asc()])
    return ranked.select("pos", "c_custkey", "c_name", "c_acctbal")


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the smallest keys."""
    customers = _t(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_acctbal")
    return T.first_rows(customers, 20, [F.col("c_custkey").asc()])


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability of the click-message table."""
    return T.describe_schema(spark, _t(spark, tables_dir, "click_messages"))


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges and addresses per city, by SQL over a temporary view."""
    return T.sql_query(spark, CITY_RANGES_SQL, keep_views=False, ip_ranges=_t(spark, tables_dir, "ip_ranges"))


def self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers joined to themselves on the key, both names kept."""
    return T.self_join(_t(spark, tables_dir, "customer"), "c_custkey", "c_name", "left_name", "right_name")


def exclude_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-in lines whose name is not on the blacklist."""
    lines = _t(spark, tables_dir, "visit_lines").select("seq", "value", W.second_field("value", ",").alias("name"))
    kept = W.exclude_listed(lines, _t(spark, tables_dir, "blacklist"), "name")
    return kept.select("seq", "value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token of the text lines."""
    return W.word_count(_t(spark, tables_dir, "socket_lines", spread_out=True), "value", " ")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text line split at single spaces by the JVM empty-token rules."""
    lines = _t(spark, tables_dir, "socket_lines")
    return lines.select("seq", tokenize_expr(F.col("value"), " ").alias("tokens"))


def write_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the formatted access lines as tab-separated text and reads the folder back."""
    out = fresh_dir(spark, "text")
    S.write_text(A.format_access_log(_t(spark, tables_dir, "access_log", True)), out)
    return spark.read.option("lineSep", "\n").text(out)


def write_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``city, start_ip`` of the ranges as JSON lines and reads them back."""
    out = fresh_dir(spark, "json")
    S.write_json(_t(spark, tables_dir, "ip_ranges").select("city", "start_ip"), out)
    return spark.read.schema("city string, start_ip bigint").json(out)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.clean_access_log(_t(spark, tables_dir, "access_log", True), _t(spark, tables_dir, "ip_ranges"))


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all facts by day, rewrites one day with only-present-days replacement, reads back."""
    out = fresh_dir(spark, "facts")
    facts = _facts(spark, tables_dir)
    S.write_partitioned(facts, out, "day", dynamic=False)
    stored = J.read_facts(spark, out)
    one_day = stored.where(F.col("day") == REPLACED_DAY)
    staged = fresh_dir(spark, "one-day")
    one_day.write.parquet(staged)
    S.write_partitioned(spark.read.schema(ACCESS_FACT).parquet(staged).select(*FACT_COLUMNS), out, "day", dynamic=True)
    return J.read_facts(spark, out)


def read_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the log into the fact table, then reads only one day's partition."""
    out = fresh_dir(spark, "facts")
    S.write_partitioned(_facts(spark, tables_dir), out, "day")
    return J.read_facts(spark, out, REPLACED_DAY)


def replace_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads daily views for all days, replaces one day twice and clears another; reads the table."""
    table = FolderTable(spark, fresh_dir(spark, "views"))
    facts = A.access_facts_ungeolocated(_t(spark, tables_dir, "access_log", True), columns=["cms_type", "cms_id", "day"])
    table.replace(A.daily_views(facts).select(*DAILY_VIEWS.fieldNames()), "day")
    for _ in range(2):
        table.replace(table.read([REPLACED_DAY]), "day", [REPLACED_DAY])
    table.replace(table.read([]), "day", [CLEARED_DAY])
    return table.read()
