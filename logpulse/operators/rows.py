"""Row selection after an expensive per-row parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, as a barrier that filters cannot cross.

    A plain ``where`` on a column computed by a long chain of projections is
    pushed below them by the optimizer, which substitutes every alias and so
    evaluates the whole parse again, several times, inside the predicate (and
    before any repartition that spreads the work). Here the kept rows come out
    of the explode of a zero-or-one element array of the whole row: the
    selection is not a filter the optimizer can move, and since every output
    column is produced by the explode, later filters on parsed columns stop
    above it instead of reaching back into the parser. Each row is parsed
    exactly once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    none = F.array().cast(ArrayType(df.schema))
    picked = df.select(F.explode(F.when(cond, F.array(row)).otherwise(none)).alias("_kept"))
    return picked.select("_kept.*")
