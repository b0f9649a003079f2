"""Table operations: projection, filters, grouping, ordering, previews and SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse.session import shared_dir

MISSING_MARKERS = ("", "NULL")


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*cols)


def derive_column(df: DataFrame, name: str, expr: Column, *keep: str) -> DataFrame:
    """The ``keep`` columns plus ``expr`` under ``name``."""
    return df.select(*keep, expr.alias(name))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Expose ``old`` under the name ``new``."""
    return df.withColumnRenamed(old, new)


def typed_projection(df: DataFrame, schema: StructType, *cols: str) -> DataFrame:
    """Bind ``df`` by column name to ``schema`` and keep ``cols`` of it.

    Every field of the record type must exist in ``df`` (a missing column is an
    error, never a column of NULLs); extra columns are dropped and values are
    cast to the declared types.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    bound = df.to(schema)
    return bound.select(*cols) if cols else bound


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows where ``condition`` is true (NULL counts as false)."""
    return df.where(condition)


def filter_missing(df: DataFrame, col: str, markers: tuple[str, ...] = MISSING_MARKERS, keep: bool = True) -> DataFrame:
    """Rows whose ``col`` is exactly one of ``markers`` (or, with ``keep=False``, is not).

    A real NULL is neither a marker nor a value: it passes neither form.
    """
    hit = F.col(col).isin(*markers)
    return df.where(hit if keep else ~hit)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``, case-sensitively."""
    return df.where(F.col(col).startswith(prefix))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key value; NULL is a group of its own."""
    return df.groupBy(*keys).count()


def sort_by(df: DataFrame, *orders: Column) -> DataFrame:
    """Global sort on several keys (range-partitioned, spills to disk)."""
    return df.orderBy(*orders)


def with_position(df: DataFrame, orders: list[Column], name: str = "pos") -> DataFrame:
    """Globally sort and number the rows 1, 2, 3, ... in that order, without a single-task window.

    The sort range-partitions the rows and is written once to the shared
    checkpoint folder, so the numbering and the counts it relies on see the
    same partitions. Each partition's rows get consecutive ids; a small table of
    per-partition counts turns them into global positions.
    """
    shared_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*orders)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    numbered = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    )
    # The broadcast join streams the sorted partitions in order, so rows stay sorted.
    return numbered.drop("_pid", "_mid", "_first", "_before")


def first_rows(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the preview is repeatable (a top-k, no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``col_name``, SQL ``data_type`` and ``nullable``."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, nullable boolean")


def sql_query(spark: SparkSession, text: str, keep_views: bool = True, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` over them.

    The query is analyzed when it is created, so with ``keep_views=False`` the
    views are dropped again at once and cannot shadow catalog tables of the
    same names later in the session.
    """
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    result = spark.sql(text)
    if not keep_views:
        for name in views:
            spark.catalog.dropTempView(name)
    return result


def self_join(df: DataFrame, key: str, value: str, left_name: str, right_name: str) -> DataFrame:
    """Inner join of ``df`` with a second copy of itself on ``key``, keeping both sides' ``value``."""
    left = df.select(F.col(key), F.col(value).alias(left_name))
    right = df.select(F.col(key), F.col(value).alias(right_name))
    return left.join(right, key, "inner")
