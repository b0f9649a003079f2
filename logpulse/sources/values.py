"""Small literal lists as distributed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """Distribute a literal list (one row per entry, repeats kept), e.g. as a join dimension.

    The rows are sent from the driver, so a long list is better read from a table.
    """
    return spark.createDataFrame(list(rows), schema)
