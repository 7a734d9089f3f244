"""Hashes of all words of a text at once, without a Python loop over words.

A text's bytes are split wherever their class changes. A running polynomial
sum over the bytes, modulo 2**64, then gives each word's hash as a difference
of two sums, so one pass of array operations hashes every word.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_ORDER = np.uint64(0xD6E8FEB86659FD93)

#: Class of each byte value: 0 between words, other classes form words of their own.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
WORDS_AND_SYMBOLS = WORDS.copy()
WORDS_AND_SYMBOLS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every bit depends on all bits (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(data: np.ndarray, classes: np.ndarray, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    kind = classes[data]
    edge = np.flatnonzero(np.diff(kind)) + 1
    edges = np.concatenate(([0], edge, [len(data)]))
    word = kind[edges[:-1]] > 0
    first, last = edges[:-1][word], edges[1:][word]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    found = [mix((sums[last] - sums[first]) * _DOWN[first])]
    for size in beginnings:
        longer = first[last - first > size]
        found.append(mix((sums[longer + size] - sums[longer]) * _DOWN[longer] + np.uint64(size)))
    return np.concatenate(found) if beginnings else found[0]


def word_hashes(text: str, classes: np.ndarray = WORDS, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """64-bit hash of each word, in text order. Long texts are taken in blocks
    that end between words, so memory beyond the hashes stays small.

    ``beginnings`` adds the hashes of the first so many bytes of each longer
    word; the order is then by block and kind."""
    raw = text.encode("utf-8", "surrogatepass")
    if len(raw) <= _BLOCK:
        return _block_hashes(np.frombuffer(raw, np.uint8), classes, beginnings) if raw else np.zeros(0, np.uint64)
    out, at = [], 0
    while at < len(raw):
        end = min(at + _BLOCK, len(raw))
        if end < len(raw):
            space = max(raw.rfind(b" ", at + 1, end), raw.rfind(b"\n", at + 1, end))
            end = space if space > at else end  # a single word longer than a block is hashed in parts
        out.append(_block_hashes(np.frombuffer(raw[at:end], np.uint8), classes, beginnings))
        at = end
    return np.concatenate(out)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty for shorter texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out = out * _ORDER + words[i:i + n]
    return mix(out)
