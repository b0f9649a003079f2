"""Small DataFrame helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import fresh_dir, shared_dir


def keep(df: DataFrame) -> DataFrame:
    """Store an intermediate table in the shared checkpoint folder and go on from there.

    It is computed once however often it is used, and outlives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def keep_small(df: DataFrame) -> DataFrame:
    """As :func:`keep`, but through Parquet, for tables that a loop derives from one another.

    What the optimizer knows of a checkpoint's columns adds up from round to round
    until planning takes longer than the work; a file read back starts afresh.
    """
    path = fresh_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where null equals null; the columns come from ``left`` once."""
    renamed = right.select([F.col(c).alias(f"_right_{c}") if c in on else F.col(c) for c in right.columns])
    match = F.lit(True)
    for c in on:
        match = match & left[c].eqNullSafe(renamed[f"_right_{c}"])
    joined = left.join(renamed, match, how)
    return joined.drop(*[f"_right_{c}" for c in on])


def type_of(df: DataFrame, column: str) -> str:
    """A column's type as it stands in a schema string."""
    return df.schema[column].dataType.simpleString()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
