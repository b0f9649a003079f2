"""Encoding texts with a fixed ``tokenizers`` vocabulary file, fast enough for a scan.

The tokenizers library spends most of its time on normalising and splitting.
Both vocabularies in use never merge across a blank, so a text is encoded word
by word and each distinct word's ids are kept in a bounded cache of the worker
process. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from logpulse.llm.worker import keep_in_worker

#: Words whose ids a worker process keeps at most, in two generations of half as many.
CACHED_WORDS = 700_000
#: Longer words hardly ever come again; they are encoded each time.
CACHED_LENGTH = 12

_ACCENTED = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: Words of plain and accented Latin letters, which every Unicode version lower-cases and composes alike.
_PLAIN_WORD = re.compile(f"[A-Za-z{_ACCENTED}]+")
#: Such a word and the marks after it; marks that may begin a contraction or a special string are left out.
_WORD_AND_MARKS = re.compile(f"([A-Za-z{_ACCENTED}]+)([][.,;:!?$%&*#/()\"-]+)")
_STRANGE_BLANK = re.compile(r"[^\S \n]")
#: Newlines that form one piece, which may have a token of its own; the last one before a word stands alone.
_JOINED_NEWLINES = re.compile(r"\n\n(?:\n|\Z)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send one vocabulary file's text (a few MB) to all executors, which may not see the driver's disk."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class _Words(dict):
    """Ids by word, computed when first asked for; words not asked for in a long while go."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_LENGTH:
            return self.encode(word)
        ids = self.before.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= CACHED_WORDS // 2:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts to the bytes of their ids as little-endian unsigned 32-bit integers.

    Special strings in a text get the library's default treatment; no begin or
    end ids are added, and nothing is cut or padded.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        config = json.loads(spec)
        self._whole = Tokenizer.from_str(spec)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model = self._whole.model
        to_chars = ByteLevel(add_prefix_space=False, use_regex=False)
        self._chars = {ord(c): to_chars.pre_tokenize_str(c)[0][0] for c in _ACCENTED}
        self._packed = [i.to_bytes(4, "little") for i in range(self._whole.get_vocab_size())]
        #: Binary digits that hold every id.
        self.bits = max(1, (self._whole.get_vocab_size() - 1).bit_length())
        self._lower = config.get("normalizer") is not None
        self._words = _Words(self._word)
        self._spaced = _Words(self._spaced_word)
        self._lines = _Words(lambda word: self._text("\n" + word))
        self._marks = _Words(self._text)
        self.encode = {"dropped": self._by_word, "leading": self._by_spaced_word}.get(_blanks(config), self._text)

    def _text(self, text: str) -> bytes:
        return _packed(self._whole.encode(text, add_special_tokens=False).ids)

    def _plain(self, word: str, before: str = "") -> bytes:
        """Ids of a run of Latin letters: one piece for the merges."""
        word = word.lower() if self._lower else word
        if not word.isascii():
            word = word.translate(self._chars)
        packed = self._packed
        return b"".join([packed[t.id] for t in self._model.tokenize(before + word)])

    # Vocabularies that drop blanks: every word stands alone.
    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split(" ")))

    def _word(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            return self._plain(word)
        if "\n" in word:
            return b"".join(map(self._words.__getitem__, word.split("\n")))
        if parts := _WORD_AND_MARKS.fullmatch(word):
            return self._words[parts[1]] + self._marks[parts[2]]
        return self._text(word)

    # Vocabularies whose words carry the blank before them.
    def _by_spaced_word(self, text: str) -> bytes:
        if "  " in text or " \n" in text or "\n " in text or text[-1:] == " " or _JOINED_NEWLINES.search(text) or _STRANGE_BLANK.search(text):
            return self._text(text)
        first, *rest = text.split(" ")
        return self._text(first) + b"".join(map(self._spaced.__getitem__, rest))

    def _spaced_word(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            return self._plain(word, "Ġ")  # how byte-level vocabularies write a blank
        if "\n" in word:
            first, *rest = word.split("\n")
            return self._spaced[first] + b"".join([self._lines[w] for w in rest])
        if parts := _WORD_AND_MARKS.fullmatch(word):
            return self._spaced[parts[1]] + self._marks[parts[2]]
        return self._text(" " + word)


def _blanks(config: dict) -> str:
    """How a vocabulary treats blanks: 'dropped', 'leading', or 'other' where words can't be told apart safely."""
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
        return "other"
    split, normalizer = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not normalizer:
        return "leading"
    first = (split.get("pretokenizers") or [{}])[0]
    steps = [n["type"] for n in (normalizer or {}).get("normalizers", [])]
    if first.get("behavior") == "Removed" and first.get("invert") and steps == ["NFC", "Replace", "Lowercase"]:
        return "dropped"
    return "other"


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def encoder(spec: str) -> Encoder:
    """The worker process's encoder for a vocabulary; its cache of words lives on between tasks."""
    return keep_in_worker(("encoder", hash(spec)), lambda: Encoder(spec))
