"""Streaming blacklist filter for sign-in lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.operators.words import exclude_listed, second_field


def drop_listed(visits: DataFrame, blacklist: DataFrame, value: str = "value") -> DataFrame:
    """Sign-in lines ``date,name`` whose name is not listed; all other lines pass unchanged.

    The name is the second comma-separated field exactly as written; lines
    without a comma (NULL name) and empty names pass. The static list is joined
    to each micro-batch; no state is kept.
    """
    named = visits.withColumn("_name", second_field(value, ","))
    kept = exclude_listed(named, blacklist.select(F.col("name").alias("_name")), "_name", "_name")
    return kept.drop("_name")
