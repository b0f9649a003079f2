"""Exact top-k inner products from a bit-sliced index.

Vectors are scaled to integers. An index holds the leading binary digits of every
component as bitmaps over the rows. For a query, bitmaps are added with bitwise
operations until they hold a score of every row at once, a little too low by a known
bound. Reading the sum from its most significant slice down gives the k-th best of
these scores. Only rows that the bound leaves near it are then scored in full, so
the result is that of comparing all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.frames import keep

#: Rows of one index. Its bitmaps then fit into a processor's cache.
INDEX_ROWS = 32_768
#: Queries that are sent to the executors at a time; more take more passes over the vectors.
PASS_QUERIES = 20_000
#: Binary digits of a component that the index holds.
SLICES = 6
#: Squares of a scaled vector's components add up to less than this, so that scores fit into 64 bits and components into 32.
MOST_SQUARES = 2.0**62


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add numbers held as slices, least significant first: ``[..., slice, word]``."""
    slices = max(a.shape[-2], b.shape[-2])
    out = np.empty((*a.shape[:-2], slices + 1, a.shape[-1]), np.uint64)
    carry = np.zeros((*a.shape[:-2], a.shape[-1]), np.uint64)
    for i in range(slices):
        if i < a.shape[-2] and i < b.shape[-2]:
            x, y = a[..., i, :], b[..., i, :]
            half = x ^ y
            out[..., i, :] = half ^ carry
            carry = (x & y) | (half & carry)
        else:
            x = (a if i < a.shape[-2] else b)[..., i, :]
            out[..., i, :] = x ^ carry
            carry = x & carry
    out[..., slices, :] = carry
    return out


class SlicedIndex:
    """Rows of integers, with the leading digits of each column as bitmaps."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        low, high = (int(rows.min()), int(rows.max())) if rows.size else (0, 0)
        self.dropped = max(0, (high - low).bit_length() - SLICES)
        self.words = -(-max(1, len(rows)) // 64)
        digits = ((rows - low) >> self.dropped).astype(np.uint8).T  # [column, row], from 0
        padded = np.zeros((digits.shape[0], self.words * 64), np.uint8)
        padded[:, : digits.shape[1]] = digits
        planes = [np.packbits(padded >> i & 1, axis=1, bitorder="little").view(np.uint64) for i in range(SLICES)]
        self.slices = np.stack(planes, axis=1)  # [column, slice, word]
        self.inverse = ~self.slices
        self.every = self._bitmap(np.ones(len(rows), bool))

    def _bitmap(self, rows: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, bool)
        padded[: len(rows)] = rows
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def _scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of every row's score from the leading digits, up to a constant.

        A negative factor counts the inverse digits, which changes all scores alike.
        """
        columns = np.where((query < 0)[:, None, None], self.inverse, self.slices)
        factors = np.abs(query)
        total = np.zeros((1, self.words), np.uint64)
        for bit in reversed(range(int(factors.max()).bit_length())):
            total = np.concatenate((np.zeros((1, self.words), np.uint64), total))  # twice as much
            part = columns[(factors >> bit & 1).astype(bool)]
            while len(part) > 1:
                odd = part[-1:] if len(part) % 2 else None
                part = _add(part[0 : len(part) // 2 * 2 : 2], part[1::2])
                if odd is not None:
                    part = np.concatenate((part, np.pad(odd, ((0, 0), (0, part.shape[1] - odd.shape[1]), (0, 0)))))
            if len(part):
                total = _add(total, part[0])
        return total

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but those with the query's own id; ties to smaller ids."""
        others = self.every & ~self._bitmap(self.ids == own)
        if int(np.bitwise_count(others).sum()) > k and query.any():
            scores = self._scores(query)
            kth, sure, tied = 0, np.zeros_like(others), others
            for plane in scores[::-1]:
                ones = tied & plane
                kth <<= 1
                if int(np.bitwise_count(sure | ones).sum()) >= k:
                    kth, tied = kth | 1, ones
                else:
                    sure, tied = sure | ones, tied & ~plane
            # What the dropped digits can add to one row and not to another.
            floor = kth - -(-int(np.abs(query).sum()) * ((1 << self.dropped) - 1) >> self.dropped) - 1
            if floor > 0:
                above, equal = np.zeros_like(others), others
                for i in reversed(range(len(scores))):
                    if floor >> i & 1:
                        equal = equal & scores[i]
                    else:
                        above, equal = above | equal & scores[i], equal & ~scores[i]
                others = above | equal
        near = np.flatnonzero(np.unpackbits(others.view(np.uint8), bitorder="little"))
        exact = self.rows[near] @ query
        best = np.lexsort((self.ids[near], -exact))[:k]
        return self.ids[near][best], exact[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of integers; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def top_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` holds for.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x). Returns ``query_id, rank, vec_id, score`` with ranks from
    1; ties go to the smaller id. A query's own id never answers it. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows
    without an id; shorter vectors count as zero beyond their end. A query id that
    comes several times is answered once, by the smallest of its vectors; other
    repeated rows each count. No rows or no queries give no result. Raises
    ValueError if a vector is so long that scores may not fit into 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    components = F.transform(scaled, lambda x: x.try_cast("int"))  # null only where the squares are too large
    own = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = keep(own.select(F.col("vec_id").cast("long").alias("vec_id"), components.alias("components"), squares.alias("squares"), queries.alias("asks")))
    number, asked, width, most = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("components")), F.max("squares")).first()
    if number and most >= MOST_SQUARES:
        raise ValueError(f"vectors scaled by {scale} are too long for 64-bit scores; use a smaller scale")
    passes = max(1, -(-asked // PASS_QUERIES))
    dealt = rows.select("vec_id", "components").repartition(max(1, -(-number // INDEX_ROWS)))

    def one_pass(n: int) -> DataFrame:
        mine = rows.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n))
        batch = mine.groupBy("vec_id").agg(F.min("components").alias("components")).toArrow().combine_chunks()
        asking = spark.sparkContext.broadcast(
            (batch["vec_id"].to_numpy(), _matrix(batch["components"].combine_chunks(), width) if len(batch) else None)
        )

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, components, held = [], [], 0

            def answers() -> Iterator[pa.RecordBatch]:
                index = SlicedIndex(np.concatenate(ids), np.concatenate(components))
                for query_id, query in zip(*asking.value):
                    best, scores = index.top(query_id, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query_id] * len(best), pa.int64()), pa.array(best), pa.array(scores)], names=["query_id", "vec_id", "score"]
                    )

            def together() -> pa.RecordBatch:
                return pa.Table.from_batches(list(answers())).combine_chunks().to_batches()[0]

            for batch in batches:
                ids.append(batch.column("vec_id").to_numpy())
                components.append(_matrix(batch.column("components"), width))
                held += batch.num_rows
                if held >= INDEX_ROWS * 3 // 2:
                    yield together()
                    ids, components, held = [], [], 0
            if held:
                yield together()

        return dealt.mapInArrow(answer, "query_id long, vec_id long, score long")

    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = one_pass(0)
    for n in range(1, passes):
        found = found.unionByName(one_pass(n))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
