"""Exact duplicates by naming blocks.

Every text is cut into blocks of fixed size. Blocks are sorted, and each distinct
block gets an integer as its name. Then adjacent pairs of names get names in the
same way, and so on, until one name is left of every text. Names are given by
comparing values, never hashes, so two texts have the same last name exactly if
they are equal.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.frames import keep, type_of

#: Characters in a block. Most texts are a single block and need no second round.
BLOCK_CHARS = 8192
#: Bytes of distinct blocks that a task holds back to send equal ones only once.
COMBINED_BYTES = 32 << 20
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Distinct blocks of each task: ``block`` and the list ``of`` its places.

    A place has the row's own number ``row``, the block's number ``at`` and the
    text's number of blocks; the first place of a text also has its document's id and digest.
    """
    place = pa.struct([("row", pa.int64()), ("at", pa.int32()), ("blocks", pa.int32()), ("sha", pa.binary()), ("doc", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        found: dict[str, list] = defaultdict(list)
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = (text or "").translate(_TO_LOWER) if not (text or "").isascii() else (text or "").lower()
                n = max(1, -(-len(text) // block_chars))
                for at in range(n):
                    block = text[at * block_chars : (at + 1) * block_chars]
                    first = {"sha": hashlib.sha256(text.encode()).digest(), "doc": doc} if at == 0 else {"sha": None, "doc": None}
                    if block not in found:
                        held += len(block)
                    held += 64
                    found[block].append({"row": row, "at": at, "blocks": n, **first})
                row += 1
                if held > COMBINED_BYTES:
                    yield flush(found)
                    found.clear()
                    held = 0
        if found:
            yield flush(found)

    def flush(found: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.list_(place))], names=["block", "of"]
        )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "block string, of array<struct<row: long, at: int, blocks: int, sha: binary, doc: long>>"
    )


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of a sorted partition; all of a block's rows are in the same partition."""
    name = TaskContext.get().partitionId() << 40
    last = None
    for batch in batches:
        names = []
        for block in batch.column("block").to_pylist():
            if block != last:
                name, last = name + 1, block
            names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column("of")], names=["name", "of"])


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The identity of every row's text: ``row, doc, sha, blocks, name``.

    Texts are equal, but for the case of A-Z, exactly if ``blocks`` and ``name`` are.
    """
    places = "of array<struct<row: long, at: int, blocks: int, sha: binary, doc: long>>"
    blocks = _blocks(docs, block_chars)
    named = keep(
        blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_name_sorted, f"name long, {places}")
        .select("name", F.explode("of").alias("p")).select("name", "p.*")
    )
    done = [named.where("blocks = 1").drop("at")]
    level = named.where("blocks > 1")
    left = level.agg(F.max("blocks")).first()[0] or 1
    width = 1
    while width < left:
        width *= 2
        pairs = level.groupBy("row", F.expr("at div 2").cast("int").alias("at")).agg(
            F.max("blocks").alias("blocks"), F.max("sha").alias("sha"), F.max("doc").alias("doc"),
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = keep(pairs)
        names = keep(pairs.select("left", "right").distinct().withColumn("name", F.monotonically_increasing_id()))
        level = pairs.join(names, ["left", "right"]).drop("left", "right")
        done.append(level.where(F.col("blocks") <= width).drop("at"))
        level = level.where(F.col("blocks") > width)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z. The row with
    the largest ``doc_id`` stays (null is the smallest; of rows with that same id
    exactly one stays). A null text counts as empty. ``text_sha256`` is of the
    lower-cased text in UTF-8. Other columns are ignored.
    """
    texts = keep(name_texts(docs, block_chars))
    groups = texts.groupBy("blocks", "name").agg(
        F.max(F.struct("doc", "row")).alias("best"), F.count("*").alias("group_size")
    )
    return texts.join(groups, ["blocks", "name"]).select(
        F.col("doc").cast(type_of(docs, "doc_id")).alias("doc_id"),
        F.col("best.doc").cast(type_of(docs, "doc_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Of rows that also share their id, one stays.
    """
    kept = find_copies(docs, block_chars).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"))
    repeated = rows.groupBy("own_id").count().where("count > 1 or own_id is null").limit(1).count()
    if not repeated:
        return rows.join(kept, F.col("own_id") == F.col("kept_id"), "left_semi").select("doc.*")
    # Ids don't tell rows apart here, so the text decides as well.
    digest = F.sha2(F.translate(F.coalesce("doc.text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), 256)
    return (
        rows.withColumn("digest", digest)
        .join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
        .groupBy("own_id", "digest").agg(F.first("doc").alias("doc")).select("doc.*")
    )
