"""Vectorised hashing of one text at a time: words, word shingles and byte substrings.

A text's prefix hashes ``P[i] = sum(byte[j] * B^j, j < i)`` (modulo 2^64, ``B`` odd) give the hash
of any substring in constant time: ``(P[end] - P[start]) * B^-start``.  Words, shingles and fixed
windows are all hashed from them without a Python loop over characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII letters lower-cased, everything else as it is; and the bytes that separate words.
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=np.int8)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = 1

_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base^0 .. base^(n-1)`` modulo 2^64, from a table that doubles when a longer text comes."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, int(n).bit_length())
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64)
        table = _tables[base]
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """Prefix hashes of ``data``: one more value than it has bytes."""
    return prefix_hashes_of((_FOLDED if fold_case else _PLAIN)[np.frombuffer(data, dtype=np.uint8)])


def prefix_hashes_of(values: np.ndarray) -> np.ndarray:
    """Prefix hashes of any sequence of 64-bit values."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each substring ``[start, end)``; equal substrings have equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words: runs without space, tab, LF, VT, FF or CR."""
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = _IS_SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(space))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, ASCII letters compared without case."""
    starts, ends = word_spans(data)
    return substring_hashes(prefix_hashes(data, fold_case=True), starts, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; a shorter text is one run, an empty one none."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for j in range(size):
        total += mix(words[j:n - size + 1 + j] + np.uint64((j + 1) * _BASE % (1 << 64)))
    return mix(total + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text (null counts as empty)."""
    return np.unique(shingles(word_hashes((text or "").encode()), size))


def letter_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of letters, lower-cased and dictionary-encoded, and where each text's runs begin.

    A text without letters, or a null, has one empty run.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")
    words = pc.split_pattern(pc.utf8_trim(spaced, " "), " ")
    return words.flatten().dictionary_encode(), np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
