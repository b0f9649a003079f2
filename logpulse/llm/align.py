"""How two tokenizers cut the same text: which of their tokens end together, and how often.

Wherever tokens of both kinds end at the same byte, the two last ones are linked. The
index keeps, for each pair of ids, bitmaps of the documents that link them: one of all
such documents, and further ones whose bits tell how many more times each document
does. Counting the bits gives a pair's documents and links, and the same bitmaps bring
the pair's count back to its documents.

Bitmaps cover blocks of documents, so that not even the commonest pair gathers in one
task, and short ones are stored as lists of places.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.frames import keep_small, type_of

#: Documents that one bitmap covers, and words after which a block ends earlier.
BLOCK, BLOCK_WORDS = 1 << 15, 1_500_000

#: Texts with blanks that may form a token with their neighbours are encoded as a whole.
_LOOSE = re.compile(r"^ | \s|\s | \Z|[^\S \n]")
_LETTERS = re.compile("[A-Za-z]+")
_INDEX = "block long, place int, doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a int, b int, plane int, docs binary"


class Aligner:
    """Encodes words with both tokenizers and links the tokens that end together."""

    def __init__(self, spec_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(spec_a), SentencePieceProcessor(model_proto=model_b)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        # Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes as characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        self._bytes_a = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self._bytes_a[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self._bytes_b = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i) else self._b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._b.vocab_size())
        ]
        #: Whether no token of the second kind goes on after a blank that follows a word.
        self.by_word = not any(" " in self._b.id_to_piece(i).replace("▁", " ").lstrip(" ") for i in range(self._b.vocab_size()))

    def words(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one, each with the blank before it."""
        return text.split(" ") if self.by_word and not _LOOSE.search(text) else [text]

    def align(self, words: list[str]) -> Iterator[tuple[int, int, str, list[int]] | None]:
        """Tokens of either kind, groups as text, and linked pairs of each word; None if either kind loses bytes."""
        tokenize = self._a.model.tokenize
        for word, b in zip(words, self._b.encode(words, num_threads=1)):
            # The byte-level vocabulary writes a blank as this letter.
            a = [t.id for t in tokenize("Ġ" + word)] if _LETTERS.fullmatch(word) else self._a.encode(" " + word, add_special_tokens=False).ids
            parts_a, parts_b = [self._bytes_a[i] for i in a], [self._bytes_b[i] for i in b]
            whole = b" " + word.encode()
            if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
                yield None
                continue
            groups, pairs = [], []
            i = j = end_a = end_b = from_a = from_b = 0
            while i < len(a):
                end_a += len(parts_a[i])
                i += 1
                while end_b < end_a:
                    end_b += len(parts_b[j])
                    j += 1
                if end_a == end_b:
                    # Every token has a byte, so only these two end here.
                    groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                    pairs.append(a[i - 1] << 32 | b[j - 1])
                    from_a, from_b = i, j
            yield len(a), len(b), ";".join(groups), pairs


def _bitmaps(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
    """Bitmaps of one block's links, given as pairs and documents' places: pairs, plane and documents.

    Plane 0 has all documents of a pair; planes 1, 2, 3 ... have those whose further
    links number 1, 2, 4 ... in binary digits. Where a list of 16-bit places is shorter
    than a bitmap of ``size`` documents, it takes its place.
    """
    distinct, pair = np.unique(pairs, return_inverse=True)
    links, times = np.unique(pair * size + places, return_counts=True)
    pair, place, more, plane = links // size, (links % size).astype("<u2"), times - 1, 0
    chosen = np.ones(len(links), bool)
    while chosen.any():
        own, at = pair[chosen], place[chosen]
        ends = np.flatnonzero(np.diff(own, append=-1)) + 1
        begins = np.concatenate(([0], ends[:-1]))
        dense = ends - begins >= size // 16
        for i in np.flatnonzero(dense):
            bits = np.zeros(size, bool)
            bits[at[begins[i] : ends[i]]] = True
            yield distinct[own[begins[i : i + 1]]], plane, pa.array([np.packbits(bits).tobytes()], pa.binary())
        if not dense.all():
            short = ~np.repeat(dense, ends - begins)
            offsets = np.concatenate(([0], np.cumsum((ends - begins)[~dense]))) * 2
            docs = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(at[short].copy())])
            yield distinct[own[begins[~dense]]], plane, docs
        chosen = (more & 1) > 0
        more, plane = more >> 1, plane + 1
        while more.any() and not chosen.any():
            chosen, more, plane = (more & 1) > 0, more >> 1, plane + 1


def build_index(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align every text of ``docs`` and store the result: a row for each document, and each block's bitmaps.

    ``tokenizer`` is a byte-level vocabulary of the tokenizers library, which gets a blank
    before each text; ``pieces`` is a sentencepiece model that adds this blank itself. A text
    that is null, empty, or can't be put together again from either kind of tokens has none.
    """
    context, kind = docs.sparkSession.sparkContext, type_of(docs, "doc_id")
    with open(tokenizer, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = context.broadcast((a.read(), b.read()))
    schema = _INDEX.format(kind)
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        blocks = count(TaskContext.get().partitionId() << 32)
        ids: list[pa.Scalar] = []
        texts: list[list[str]] = []
        held = 0

        def block() -> Iterator[pa.RecordBatch]:
            number = next(blocks)
            numbers = defaultdict(count().__next__)
            lengths = np.array([len(t) for t in texts])
            words = np.fromiter((numbers[w] for t in texts for w in t), np.int32, lengths.sum())
            known = list(aligner.align(list(numbers)))
            lost = np.array([k is None for k in known], bool)
            ends = np.cumsum(lengths)
            before = np.concatenate(([0], np.cumsum(lost[words])))
            whole = before[ends] == before[ends - lengths]
            empty = (0, 0, "", [])
            known = [k or empty for k in known]
            per_word = np.array([(k[0], k[1], len(k[3])) for k in known], np.int64).reshape(-1, 3)
            sums = np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(per_word[words], axis=0)))
            n = np.where(whole[:, None], sums[ends] - sums[ends - lengths], 0)
            groups = [k[2] for k in known]
            digests = [
                hashlib.sha256(";".join([groups[w] for w in words[end - length : end].tolist()]).encode()).hexdigest() if length and ok else ""
                for end, length, ok in zip(ends.tolist(), lengths.tolist(), whole.tolist())
            ]
            rows = len(texts)
            yield batch_of(rows, block=pa.array([number] * rows), place=pa.array(range(rows), pa.int32()), doc_id=pa.concat_arrays(ids), n_a=pa.array(n[:, 0]),
                           n_b=pa.array(n[:, 1]), n_groups=pa.array(n[:, 2]), n_links=pa.array(n[:, 2]), groups_sha256=pa.array(digests, pa.string()))

            document = np.repeat(np.arange(rows), lengths)
            words, document = words[np.repeat(whole, lengths)], document[np.repeat(whole, lengths)]
            flat = np.array([p for k in known for p in k[3]], np.int64)
            links = per_word[:, 2]
            begins, own = (np.cumsum(links) - links)[words], links[words]
            at = np.repeat(begins - (np.cumsum(own) - own), own) + np.arange(own.sum())
            for pairs, plane, docs in _bitmaps(flat[at], np.repeat(document, own), BLOCK):
                yield batch_of(len(pairs), block=pa.array([number] * len(pairs)), a=pa.array((pairs >> 32).astype(np.int32)), b=pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                               plane=pa.array([plane] * len(pairs), pa.int32()), docs=docs)

        for batch in batches:
            begun, column = 0, batch.column("text").to_pylist()
            types["doc_id"] = batch.column("doc_id").type
            for i, text in enumerate(column):
                texts.append(aligner.words(text) if text else [])
                held += len(texts[-1])
                full = len(texts) == BLOCK or held >= BLOCK_WORDS
                if full or i + 1 == len(column):
                    ids.append(batch.column("doc_id").slice(begun, i + 1 - begun))
                    begun = i + 1
                if full:
                    yield from block()
                    ids, texts, held = [], [], 0
        if texts:
            yield from block()

    types = {"block": pa.int64(), "place": pa.int32(), "groups_sha256": pa.string(), "a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "docs": pa.binary()}

    def batch_of(rows: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(rows, types.get(c, pa.int64())) for c in names], names=names)

    return keep_small(docs.select("doc_id", "text").mapInArrow(index, schema))


def _documents_in(docs: str) -> Column:
    """Documents in a bitmap, or in the list of places that stands for it."""
    return F.when(F.octet_length(docs) == BLOCK // 8, F.bitmap_count(docs)).otherwise(F.expr(f"octet_length({docs}) div 2"))


def _weight() -> Column:
    """Links that a document's bit stands for."""
    return F.when(F.col("plane") == 0, F.lit(1).cast("long")).otherwise(F.expr("shiftleft(1L, plane - 1)"))


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_pair_links``: documents and links of every pair of ids that are linked anywhere."""
    n = _documents_in("docs")
    return index.where("plane is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, n).otherwise(0)).alias("n_docs"), F.sum(n * _weight()).alias("n_pair_links")
    )


def align_tokens(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """How well either tokenizer's tokens fit the other's in each text, one row per row of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of
    either kind; groups of tokens between common ends; links; links whose pair is the most
    frequent of all with the same second id; the pairs' counts, added up over the links; and a
    digest of the groups' ids. Texts without tokens (see :func:`build_index`) have zeros and an
    empty digest. Other columns are ignored.
    """
    index = build_index(docs, tokenizer, pieces)
    counts = keep_small(pair_counts(index))
    best = counts.groupBy("b").agg(F.max("n_pair_links").alias("most"))  # at most a row for each id of the vocabulary
    rated = counts.join(F.broadcast(best), "b").select("a", "b", "n_pair_links", (F.col("n_pair_links") == F.col("most")).alias("best"))

    def add_up(table: pa.Table) -> pa.Table:
        """Bring the counts of one block's pairs back to its documents."""
        sums, bests = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
        weight = table["weight"].to_numpy()
        value, is_best = table["n_pair_links"].to_numpy() * weight, table["best"].to_numpy() * weight
        docs = table["docs"].to_pylist()
        lengths = np.array([len(d) for d in docs])
        dense = lengths == BLOCK // 8
        for i in np.flatnonzero(dense):
            bits = np.unpackbits(np.frombuffer(docs[i], np.uint8)).astype(bool)
            sums[bits] += value[i]
            bests[bits] += is_best[i]
        places, n = np.frombuffer(b"".join([d for d, long in zip(docs, dense) if not long]), "<u2"), lengths[~dense] // 2
        np.add.at(sums, places, np.repeat(value[~dense], n))
        np.add.at(bests, places, np.repeat(is_best[~dense], n))
        place = np.flatnonzero(sums)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(place), pa.int64()), "place": place.astype(np.int32), "n_best": bests[place], "count_sum": sums[place]})

    returned = (
        index.where("plane is not null").select("block", "a", "b", _weight().alias("weight"), "docs").join(rated, ["a", "b"])
        .select("block", "weight", "docs", "n_pair_links", "best").groupBy("block").applyInArrow(add_up, "block long, place int, n_best long, count_sum long")
    )
    return index.where("place is not null").join(returned, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )
