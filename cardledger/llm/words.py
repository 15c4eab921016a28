"""Hashes of the words and word shingles of whole Arrow text columns, in numpy.

A word is a maximal run of bytes other than space and \\x09-\\x0D (or, with ``bare``, other than any ASCII mark that is
no letter or digit), with A-Z lower-cased. Work goes in blocks of
about a megabyte cut between words, so memory follows the block and not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on every bit given."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins in them, with the end last; null texts are empty."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def pieces(column: pa.Array, limit: int = 4 * BLOCK) -> Iterator[slice]:
    """Row ranges of a column that hold about ``limit`` bytes of text each, and one row at least."""
    at, sizes = 0, np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    while at < len(column):
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield slice(at, stop)
        at = stop


def _grown(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def _block_words(part: np.ndarray, new_text: np.ndarray, gap: np.ndarray, stems: tuple[int, ...], values: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (a row for words and one for each stem length) and start positions of the words of one block.

    new_text: positions where another text begins. values: a number for each byte.
    """
    inside = ~gap[part]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    new_text = new_text[new_text < len(part)]
    first[new_text] = inside[new_text]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * _grown("up", _BASE, len(part)), out=sums[1:])
    back = _grown("down", _INVERSE, len(part))[starts]
    hashes = np.empty((1 + len(stems), len(starts)), np.uint64)
    hashes[0] = mix((sums[ends + 1] - sums[starts]) * back)
    for i, length in enumerate(stems, 1):
        hashes[i] = mix((sums[np.minimum(ends + 1, starts + length)] - sums[starts]) * back + np.uint64(length))
    return hashes, starts


def word_hashes(column: pa.Array, bare: bool = False, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in order, and for each text the position of its first word, with the end last.

    With ``cased``, A-Z differ from a-z.
    """
    hashes, firsts = stem_hashes(column, (), bare, cased)
    return hashes[0], firsts


def stem_hashes(column: pa.Array, stems: tuple[int, ...], bare: bool = True, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with further rows of hashes for the first so many bytes of each word."""
    gap = _MARK if bare else _SPACE
    data, offsets = text_bytes(column)
    hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + BLOCK, end)
        while stop < end and not gap[data[stop - 1]]:  # cut after white space; a longer word makes a longer block
            gaps = np.flatnonzero(gap[data[stop : stop + BLOCK]])
            stop = stop + int(gaps[0]) + 1 if len(gaps) else min(stop + BLOCK, end)
        new_text = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        h, s = _block_words(data[at:stop], new_text, gap, stems, _CASED if cased else _BYTE)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    if not hashes:
        return np.zeros((1 + len(stems), 0), np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes, axis=1), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its k-word shingles; a shorter text counts as one shingle."""
    hashes, firsts = word_hashes(column)
    odd = [np.uint64(pow(_BASE, 2 * i + 3, 2**64) | 1) for i in range(k)]
    n = len(hashes)
    rolled = np.zeros(max(n - k + 1, 0), np.uint64)
    for i in range(k):
        rolled += hashes[i : i + len(rolled)] * odd[i]
    rolled = mix(rolled)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= k:
            yield np.unique(rolled[a : b - k + 1])
        elif b > a:
            places = np.arange(b - a, dtype=np.uint64) * np.uint64(2) + np.uint64(2 * (b - a) + 2 * k + 1)
            yield mix(np.sum(mix(places) * hashes[a:b], keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
