"""Packing tokenized documents into sequences of a fixed length, with little left empty.

Only the number of pieces of each length matters for a good packing, and there are
no more lengths than a sequence has places. The plan is therefore made over counts:
best fit, longest pieces first. It is a short list of runs such as "the next 5,000
pieces of length 700 go to sequences 90,000 and following, from place 1,348". Each
piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.frames import keep, type_of
from logpulse.llm.tokens import encoder, share_tokenizer


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``, with ``part, place``.

    A document is its text's ids and ``end_id``. Only documents over ``length``
    are cut. ``place`` numbers a task's (``part``) pieces of equal length from 0.
    """
    spec = share_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        part, seen = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            doc, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    n = len(own) // 4
                    doc.append(i)
                    rows.append((piece, at // 4, n, zlib.crc32(own), seen[n]))
                    seen[n] += 1
            piece, start, n, crc, place = map(list, zip(*rows)) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(n, pa.int64()), pa.array(crc, pa.int64()), pa.array([part] * len(n), pa.int64()), pa.array(place, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        pieces,
        f"doc_id {type_of(docs, 'doc_id')}, piece int, start long, length long, ids_crc32 long, part long, place long",
    )


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over the number of pieces of each length.

    Returns runs ``(length, first, number, each, sequence, offset)``: pieces
    ranked from ``first`` on, ``number`` of them, fill sequences from
    ``sequence`` on, ``each`` to a sequence, from place ``offset``.
    """
    runs = []
    free: dict[int, list[tuple[int, int]]] = {}  # sequences (first, number) by places left
    rooms: list[int] = []
    used = 0
    for size in sorted(counts, reverse=True):
        first, left = 0, counts[size]
        tight = []
        while left:
            while rooms and rooms[0] < size:  # too small for this length, maybe not for a shorter one
                tight.append(heappop(rooms))
            room = rooms[0] if rooms else capacity
            each = room // size
            if rooms:
                sequence, number = free[room].pop()
                if not free[room]:
                    del free[room]
                    heappop(rooms)
            else:
                sequence, number = used, -(-left // each)
                used += number
            full = min(number, left // each)
            more = left - full * each if full < number else 0  # the last sequence may get fewer
            more = min(more, each)
            taken = full * each + more
            runs.append((size, first, taken, each, sequence, capacity - room))
            for start, n, rest in ((sequence, full, room - each * size), (sequence + full, 1 if more else 0, room - more * size),
                                   (sequence + full + bool(more), number - full - bool(more), room)):
                if n and rest:
                    if rest not in free:
                        free[rest] = []
                        heappush(rooms, rest)
                    free[rest].append((start, n))
            first, left = first + taken, left - taken
        for room in tight:
            heappush(rooms, room)
    return runs


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Pieces of a sequence follow one another without gaps
    from place 0. A null or empty text is a document of the end id alone;
    repeated rows are packed as often as they come; no rows give no sequences;
    other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = keep(cut_documents(docs, tokenizer, length, end_id))
    counts = keep(pieces.groupBy("part", "length").agg(F.count("*").alias("number")))
    # At most `length` rows, whatever the number of documents.
    totals = {r["length"]: r["number"] for r in counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    runs = spark.createDataFrame(
        plan_best_fit(totals, length), "run_length long, first long, number long, each long, sequence long, place_in long"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place")
    nth = F.col("rank") - F.col("first")
    return (
        pieces.join(ranks, ["part", "length"])
        .withColumn("rank", rank)
        .join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (nth >= 0) & (nth < F.col("number")))
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                (F.col("place_in") + F.pmod(nth, F.col("each")) * F.col("length")).cast("long").alias("offset"))
    )
