"""Token ids in wavelet-matrix files.

A shard holds the ids of consecutive documents as one plane of bits per binary
digit, most significant first. Each plane sorts the ids by its digit, zeros before
ones, for the next plane. With running counts of ones, a shard answers without
decoding: the id at a place, how often an id occurs before a place, and where its
k-th occurrence is.

A shard is one row of a Parquet file, so it can lie in any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.tokens import encoder, share_tokenizer

#: Ids after which a task begins a new shard; a longer document makes a longer shard.
SHARD_TOKENS = 4_000_000
#: Bytes of a plane between two running counts.
STEP = 64


class WaveletMatrix:
    """A sequence of unsigned integers below ``2 ** len(planes)``."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = planes  # packed bits, first bit highest
        self.ones: list[np.ndarray] = []
        for plane in planes:
            padded = np.zeros(-(-max(1, len(plane)) // STEP) * STEP, np.uint8)
            padded[: len(plane)] = plane
            steps = np.bitwise_count(padded).reshape(-1, STEP).sum(axis=1, dtype=np.int64)
            self.ones.append(np.concatenate(([0], np.cumsum(steps))))

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(bits)):
            one = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(one))
            ids = np.concatenate((ids[~one], ids[one]))
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """All ids, undoing the planes' sorting from the last to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            one = np.unpackbits(plane, count=self.size).astype(bool)
            zeros = self.size - int(np.count_nonzero(one))
            back = np.empty_like(ids)
            back[~one] = ids[:zeros]
            back[one] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = back
        return ids

    def _rank(self, level: int, at: int) -> int:
        """Ones before a place of a plane."""
        byte, bit = divmod(at, 8)
        step = byte // STEP
        plane = self.planes[level]
        inside = int(np.bitwise_count(plane[step * STEP : byte]).sum())
        return int(self.ones[level][step]) + inside + (int(plane[byte] >> (8 - bit)).bit_count() if bit else 0)

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def access(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if one else at - ones
            value = value << 1 | one
        return value

    def rank(self, value: int, end: int) -> int:
        """How often an id occurs before a place."""
        if value >> len(self.planes):
            return 0
        first, end = 0, min(end, self.size)
        for level in range(len(self.planes)):
            before, ones = self._rank(level, first), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                first, end = self._zeros(level) + before, self._zeros(level) + ones
            else:
                first, end = first - before, end - ones
        return end - first

    def select(self, value: int, k: int) -> int:
        """The place of an id's occurrence number ``k``, from 0; -1 if there are fewer."""
        if k < 0 or self.rank(value, self.size) <= k:
            return -1
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle + 1) > k else (middle + 1, high)
        return low


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and store the ids, by ascending ``doc_id``, in ``path``.

    ``end_id`` follows every document. A null text counts as empty, a null id
    comes first, and rows with the same id are in the order of their texts' hashes.
    """
    spec = share_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)
        number = TaskContext.get().partitionId() << 24
        ids: list[bytes] = []
        doc_ids: list[pa.Array] = []
        held = 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), own.bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([matrix.size]),
                 pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(doc_ids[0].type)), pa.array([lengths]),
                 pa.array([[p.tobytes() for p in matrix.planes]], pa.list_(pa.binary()))],
                names=["shard", "n_ids", "doc_ids", "lengths", "planes"],
            )

        for batch in batches:
            begun = 0
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                ids.append(own.encode(text or "") + end)
                held += len(ids[-1]) // 4
                if held >= SHARD_TOKENS or i + 1 == len(texts):
                    doc_ids.append(batch.column("doc_id").slice(begun, i + 1 - begun))
                    begun = i + 1
                if held >= SHARD_TOKENS:
                    yield shard()
                    number, held = number + 1, 0
                    ids.clear()
                    doc_ids.clear()
        if ids:
            yield shard()

    kind = docs.schema["doc_id"].dataType.simpleString()
    tie = F.xxhash64("text").alias("tie")
    (
        docs.select("doc_id", "text", tie)
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(shards, f"shard long, n_ids long, doc_ids array<{kind}>, lengths array<long>, planes array<binary>")
        .write.option("compression", "zstd").parquet(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards;
    ``ids_crc32`` is of the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                planes = [np.frombuffer(p, np.uint8) for p in batch.column("planes")[i].as_py()]
                ids = WaveletMatrix(batch.column("n_ids")[i].as_py(), planes).decode().astype("<u4")
                lengths = batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("shard")[i].as_py()] * len(ends), pa.int64()), batch.column("doc_ids")[i].values,
                     pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["shard", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    # One row per shard, which holds millions of ids.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    documents = shards.select("shard", "n_ids", "doc_ids", "lengths", "planes").mapInArrow(
        decode, f"shard long, doc_id {kind}, inside long, n_tokens long, ids_crc32 long"
    )
    return documents.join(starts, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
