"""Text columns as flat UTF-8 byte arrays, cut into hashed words without a Python loop over words.

Separators are ASCII throughout, so cutting bytes gives the same words as cutting characters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
#: Longer words get a cryptographic hash, as sums modulo 2^64 agree for some long words that differ.
LONG_WORD = 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words made of ASCII digits, lower-case letters and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[ord("0") : ord("9") + 1] = ALNUM[ord("a") : ord("z") + 1] = ALNUM[128:] = True

#: Bytes of words separated by white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base^2 and so on. Made anew for each slice: kept tables would add up in idle workers."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts in order: byte spans, index of the text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    code: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes back to back and the n + 1 offsets of its texts; null is an empty text."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes each; a longer text is a range of its own.
    Memory of the work per range is bounded by that size or the longest text, and what Arrow
    no longer uses goes back to the system at the end, as workers outlive their tasks."""
    _, offsets = utf8(column)
    at, n = 0, len(column)
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(to, n)
        at = to
    pa.default_memory_pool().release_unused()


def cut_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` within each text."""
    n = len(data)
    inside = word_bytes[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges], after[edges - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_STEP, n), out=sums[1:])
    code = mix((sums[end] - sums[start]) * _powers_of(_STEP_INVERSE, n + 1)[start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        code[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, code)


def lower_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """The column's words with A-Z lower-cased."""
    data, offsets = utf8(column)
    return cut_words(LOWER[data], offsets, word_bytes)


def word_codes(word: str) -> int:
    """The hash that one word has in a text."""
    return int(cut_words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]), np.ones(256, bool)).code[0])


def runs(code: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``length`` consecutive words of one text, and the index of its first word."""
    n = len(code) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = code[:n].copy()
    for i in range(1, length):
        joined = mix(joined * np.uint64(_STEP) + code[i : i + n])
    first = np.flatnonzero(text[:n] == text[length - 1 :])
    return joined[first], first


def distinct(code: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct codes, sorted, and the bounds of the texts among them."""
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return code[new], np.searchsorted(text[new], np.arange(texts + 1))
