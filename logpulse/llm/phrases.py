"""Phrases whose words come together far more often than by chance.

Counts are kept as stripes: each prefix has a counter of the words that follow it.
Tasks count the stripes of their texts, and equal entries are then added up. One such
structure holds how often every phrase occurs, how often its parts do, and whether a
longer phrase explains all of its occurrences. A stripe is stored one entry a row, so
that the stripe of a very common word is added up by many tasks.

A phrase is no more frequent than any part of it. Stripes are therefore built from short
prefixes to long ones, and phrases with a rare part are left out. A filter of bounded
size tells which parts are frequent; where it errs, a rare phrase is counted in vain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.frames import keep_small

#: Words that a task counts in one go.
CHUNK_WORDS = 4_000_000
#: Bytes of text that are cut into words in one go.
BLOCK = 1 << 19
#: Rows that a task hands over at once; larger batches would take much memory on both sides.
BATCH = 1 << 16
#: A prefix with more than one in so many words of the corpus is common: its stripe is split into parts.
COMMON, PARTS = 1000, 64
#: Bits of the filter of frequent phrases: so many for each phrase, up to a fixed number.
BITS_PER_PHRASE, MOST_BITS = 16, 1 << 28
#: Bits of one row of Spark's bitmaps.
MAP_BITS = 1 << 15

#: What a byte is.
_WORD, _BLANK, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x09, 0x20]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_STRIPES = "lang string, prefix string, word string, n long"


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + words


def _hashes(words: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(w.encode()) for w in words], np.uint64)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


class _Words:
    """The words of many texts in a row, numbered by their dictionary."""

    def __init__(self):
        self.lang_names: dict[str, int] = {}
        self._blocks: list[tuple] = []
        self._waiting: list[bytes] = []
        self._waiting_langs: list[int] = []
        self._bytes = 0
        self.n = 0

    def add(self, text: str | None, lang: str) -> None:
        self._waiting.append((text or "").encode().lower())  # bytes: A-Z only
        self._waiting_langs.append(self.lang_names.setdefault(lang, len(self.lang_names)))
        self._bytes += len(self._waiting[-1]) + 1
        if self._bytes > BLOCK:
            self._cut()

    def _cut(self) -> None:
        """Find the words of the waiting texts; small blocks stay in the processor's cache."""
        data = np.frombuffer(b"\n".join(self._waiting), np.uint8)
        kinds = _KINDS[data]
        inside = kinds == _WORD
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        last = np.flatnonzero(np.diff(np.cumsum(kinds == _BREAK)[starts], append=-1))
        room = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1
        begins = np.cumsum([0] + [len(t) + 1 for t in self._waiting[:-1]])
        langs = np.repeat(np.array(self._waiting_langs), np.diff(np.searchsorted(starts, begins), append=len(starts)))
        self._blocks.append((data[inside], ends - starts, room.astype(np.int32), langs.astype(np.int32)))
        self.n += len(starts)
        self._waiting, self._waiting_langs, self._bytes = [], [], 0

    def close(self) -> None:
        """Number the words; none can be added any more."""
        self._cut()
        data, lengths, self.room, self.langs = (np.concatenate(x) for x in zip(*self._blocks))  # room: words from each one to the end of its piece
        self._blocks = []
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), self.n, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        self.ids = words.indices.to_numpy()
        self.dictionary = words.dictionary.cast(pa.binary()).cast(pa.string())

    def frequent(self, length: int, bits: np.ndarray) -> np.ndarray:
        """Where phrases of ``length`` words begin whose first and last ``length - 1`` words pass the filter."""
        words = _hashes(self.dictionary.to_pylist())[self.ids]
        hashes = _extend(_hashes(list(self.lang_names))[self.langs], words)
        for i in range(1, length - 1):
            hashes = _extend(hashes[:-1], words[i:])
        places = _places(hashes, len(bits) * 8)
        passed = np.zeros(self.n + 1, bool)
        passed[: len(places)] = bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0
        return np.flatnonzero(passed[:-1] & passed[1:] & (self.room >= length))

    def stripes(self, at: np.ndarray, length: int) -> pa.RecordBatch:
        """The stripes of the phrases that begin at the given places: each different one with its count."""
        codes, limit = self.langs[at].astype(np.int64), len(self.lang_names)
        for i in range(length):
            if limit * len(self.dictionary) >= 1 << 62:
                distinct, codes = np.unique(codes, return_inverse=True)
                limit = len(distinct)
            codes, limit = codes * len(self.dictionary) + self.ids[at + i], limit * len(self.dictionary)
        _, first, counts = np.unique(codes, return_index=True, return_counts=True)
        own = at[first]
        words = [self.dictionary.take(pa.array(self.ids[own + i])) for i in range(length)]
        prefix = pc.binary_join_element_wise(*words[:-1], " ") if length > 1 else pa.array([""] * len(own), pa.string())
        langs = pa.array(list(self.lang_names), pa.string()).take(pa.array(self.langs[own]))
        return pa.RecordBatch.from_arrays([langs, prefix, words[-1], pa.array(counts, pa.int64())], names=["lang", "prefix", "word", "n"])


def _stripes(docs: DataFrame, length: int, known: DataFrame | None = None, common: DataFrame | None = None) -> DataFrame:
    """Entries of all stripes of phrases of ``length`` words, but for those with a part that ``known`` lacks.

    ``common`` has the few prefixes (``lang, prefix, common``) that begin a large share of all phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast(None if known is None else _filter(known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()

        def counted() -> Iterator[pa.RecordBatch]:
            words.close()
            entries = words.stripes(np.arange(words.n) if shared.value is None else words.frequent(length, shared.value), length)
            for start in range(0, entries.num_rows, BATCH):
                yield entries.slice(start, BATCH)
            del entries
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.add(text, lang)
                if words.n > CHUNK_WORDS:
                    yield from counted()
                    words = _Words()
        yield from counted()

    # Entries of one stripe stay together, which makes them small to send; those of a very common prefix are dealt out.
    entries = docs.mapInArrow(count, _STRIPES)
    part = F.crc32(F.col("word").cast("binary")) % PARTS
    if known is None:
        entries = entries.withColumn("part", F.crc32(F.col("word").cast("binary")))
    else:
        entries = entries.join(F.broadcast(common), ["lang", "prefix"], "left").withColumn("part", F.when(F.col("common"), part).otherwise(0)).drop("common")
    return entries.repartition("lang", "prefix", "part").groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n")).drop("part")


def _filter(known: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase of ``known`` (``lang, phrase``), in at most ``MOST_BITS`` bits."""
    bits = min(MOST_BITS, max(MAP_BITS, 1 << (known.count() * BITS_PER_PHRASE).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [p.split(" ") for p in batch.column("phrase").to_pylist()]
            hashes = _hashes(batch.column("lang").to_pylist())
            for i in range(max(map(len, phrases), default=0)):
                longer = np.array([len(p) > i for p in phrases])
                hashes = np.where(longer, _extend(hashes, _hashes([p[i] if len(p) > i else "" for p in phrases])), hashes)
            yield pa.RecordBatch.from_arrays([pa.array(_places(hashes, bits))], names=["place"])

    place = F.col("place") + 1  # Spark numbers bits and maps from 1
    maps = (
        known.mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number(place).alias("map"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    out = np.zeros((bits // MAP_BITS, MAP_BITS // 8), np.uint8)
    for row in maps.collect():
        out[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more, and the words of each language.

    Returns ``lang, phrase, words, n`` and ``lang, total``; ``docs`` has ``text`` and ``lang``.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = keep_small(_stripes(texts, 1))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "word")
    known = words.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), F.lit(1).alias("words"), "n")
    found = known
    all_words = totals.agg(F.sum("total")).first()[0] or 0
    for length in range(2, longest + 1):
        if not known.limit(1).count():
            break
        common = known.where(F.col("n") * COMMON > all_words).select("lang", F.col("phrase").alias("prefix"), F.lit(True).alias("common"))
        known = keep_small(
            _stripes(texts, length, known.select("lang", "phrase"), common).where(F.col("n") >= least)
            .select("lang", phrase.alias("phrase"), F.lit(length).alias("words"), "n")
        )
        found = found.unionByName(known)
    return found, totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, explained: int = 100) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and
    pieces into words at blanks and tabs; phrases lie within a piece. ``a`` is how often
    a phrase occurs, ``l`` and ``r`` how often its two parts do at the cut that scores
    lowest (the earliest such cut), and ``n`` counts the language's words. The score is
    1000 * a * n / (l * r), rounded down. A phrase is left out if a longer one, also
    ``least`` times frequent, covers ``explained`` per cent of its occurrences.

    Null texts count as empty and a null ``lang`` as ``und``; repeated rows count each
    time; other columns are ignored. Without frequent phrases the result is empty.
    """
    return rank_phrases(*frequent_phrases(docs, longest, least), most, explained)


def rank_phrases(found: DataFrame, totals: DataFrame, most: int = 2000, explained: int = 100) -> DataFrame:
    """:func:`collocations` from the two tables that :func:`frequent_phrases` returns."""
    counts = found.select("lang", "phrase", "n")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    inner = F.array(
        F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"),
        F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"),
    )
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * explained, F.lit(True)))

    cuts = (
        phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
        .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
    )
    whole = "decimal(19, 0)"
    score = F.expr(f"(cast(1000 * cast(a as {whole}) as decimal(23, 0)) * cast(n as decimal(15, 0))) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = (
        cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
    return (
        scored.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)"))
        .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
