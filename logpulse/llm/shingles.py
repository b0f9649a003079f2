"""Sets of word shingles as 64-bit numbers, computed for many texts at a time."""

from __future__ import annotations

import hashlib

import numpy as np

from logpulse.llm.worker import keep_in_worker

#: Bytes of text that are hashed in one go.
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread a number's information over all of its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    size = max(_CHUNK, 1 << (n - 1).bit_length()) + 1
    return keep_in_worker(
        ("powers", size), lambda: tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64)))) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    )


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a text in UTF-8; A-Z count as a-z."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True]))))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_up_to(len(data) + 1)
    lower = data.astype(np.uint64) + np.uint64(1) + np.where((data >= 65) & (data <= 90), np.uint64(32), np.uint64(0))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lower * up[: len(data)])))
    return starts, mix_bits((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, ascending.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    sets: list[np.ndarray] = []
    encoded = [(t or "").encode() for t in texts]
    begin = 0
    while begin < len(encoded):
        end, size = begin, 0
        while end < len(encoded) and (end == begin or size + len(encoded[end]) < _CHUNK):
            size += len(encoded[end]) + 1
            end += 1
        own = encoded[begin:end]
        starts, words = _word_hashes(np.frombuffer(b" ".join(own), np.uint8))
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in own])))
        cuts = np.searchsorted(starts, offsets)
        long = words[: max(0, len(words) - width + 1)] * np.uint64(3)
        for i in range(1, width):
            long = mix_bits(long) + words[i : i + len(long)]
        long = mix_bits(long)
        for first, last in zip(cuts[:-1], cuts[1:]):
            n = last - first
            if n >= width:
                sets.append(np.unique(long[first : last - width + 1]))
            elif n:
                one = words[first : first + 1] * np.uint64(5 + 2 * n)
                for word in words[first + 1 : last]:
                    one = mix_bits(one) + word
                sets.append(mix_bits(one))
            else:
                sets.append(np.zeros(0, np.uint64))
        begin = end
    return sets


def set_name(shingles: np.ndarray) -> int:
    """A number for a set of shingles; equal sets have equal numbers."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
