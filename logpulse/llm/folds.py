"""Which labelled documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for a fixed third of the ids, which classifiers never learn labels from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct ids of ``rows``, the same ones in every run: those with the smallest hashes."""
    ids = rows.select("doc_id").where(F.col("doc_id").isNotNull())
    return ids.groupBy("doc_id").count().select("doc_id").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(most)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Ids and texts of a bounded sample, small enough for every executor."""
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
