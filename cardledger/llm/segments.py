"""Partition keys under which similar shingle sets must meet.

The universe of shingle hashes is cut into equal ranges, the segments. Two sets with Jaccard similarity of at least
``percent`` differ in at most H elements, so of any segments worth H + 1 units one is near enough: a segment counts one
unit if equal segments share a key, and two if the keys of its one-deletion neighbourhood are there as well. Each set
walks the segments in a fixed order and stops as soon as it has its own H + 1 units. Segments with fewer elements than
the band's least are worth nothing and get no key, as unrelated sets share those; a set left short of units by them walks
on through a freshly hashed universe. All of this is exact: a pair that is similar enough always shares a key.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from cardledger.llm.words import mix

WIDTH = 1.5
SMALL = 4
SMALL_COST = 6.0
LEVELS = 12


class Plan(NamedTuple):
    """How the sets of a size band are cut: segments, how many of them get deletion keys, least elements of a key."""

    segments: int
    deletions: int
    least: int


@lru_cache(maxsize=None)
def band(index: int) -> tuple[int, int]:
    """The set sizes of a band: from the first, to below the second."""
    low = 1 if index == 0 else band(index - 1)[1]
    return low, max(low + 1, int(low * WIDTH))


def units_needed(size: int, high: int, percent: int) -> int:
    """One more than the most elements in which a set can differ from a similar one smaller than ``high``."""
    partner = max(size, min(high - 1, 100 * size // percent))
    return (100 - percent) * (size + partner) // (100 + percent) + 1


def _below(mean: float, most: int) -> float:
    """Share of segments with at most so many elements."""
    return sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(most + 1))


def _cost(plan: Plan, size: int, units: int) -> float:
    """Expected keys of a set, dear ones (of few elements, which unrelated sets may share) at SMALL_COST more."""
    m, k, least = plan
    mean = size / m
    if m == 1:
        kept = two = float(size >= least)
        kept2 = float(size > least)
        small = float(size <= SMALL)
    else:
        kept, kept2 = 1 - _below(mean, least - 1), 1 - _below(mean, least)
        two, small = kept, max(0.0, _below(mean, SMALL) - _below(mean, least - 1)) / max(kept, 1e-9)
    worth = k * (two + kept2) + (m - k) * kept
    spread = math.sqrt(k * 4 * kept2 * (1 - kept2) + (m - k) * kept * (1 - kept)) + 1e-6
    enough = 0.5 * (1 + math.erf((worth - units + 0.5) / spread / math.sqrt(2)))
    if enough < 0.3:
        return math.inf
    keys = min(units, 2 * k) / 2 * (1 + mean) + max(0, units - 2 * k)
    return keys * (1 + SMALL_COST * small) / enough


@lru_cache(maxsize=None)
def plan(index: int, percent: int) -> Plan:
    """The cheapest way to cut a band, by the cost of its smallest, middle and largest sets."""
    low, high = band(index)
    sizes = {low, (low + high) // 2, high - 1}
    units = {size: units_needed(size, high, percent) for size in sizes}
    top = max(units.values())
    if top == 1:
        return Plan(1, 0, 1)
    counts = sorted({max(1, round(top * x / 20)) for x in range(10, 41)})
    options = [Plan(m, k, least) for m in counts for k in range(min(m, 4) + 1) if m + k >= top for least in (1, 2, 3)]
    return min(options, key=lambda p: sum(_cost(p, size, units[size]) for size in sizes))


@lru_cache(maxsize=None)
def _edges(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(1, segments)], np.uint64)


def _walk(elements: np.ndarray, cut: Plan, units: int, salt: int, last: bool) -> tuple[np.ndarray, bool]:
    """Keys of one set in one universe, and whether they are worth enough units."""
    bounds = np.concatenate(([0], np.searchsorted(elements, _edges(cut.segments)), [len(elements)]))
    sizes = np.diff(bounds)
    worth = (sizes >= cut.least).astype(np.int64)
    worth[: cut.deletions] += sizes[: cut.deletions] > cut.least
    total = np.cumsum(worth)
    enough = total[-1] >= units
    stop = int(np.searchsorted(total, units)) + 1 if enough else cut.segments
    scrambled = mix(elements)
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(scrambled, out=sums[1:])
    places = mix(np.arange(stop, dtype=np.uint64) + np.uint64(salt))
    whole = sums[bounds[1 : stop + 1]] - sums[bounds[:stop]]
    least = 0 if last and not enough else cut.least
    keys = [(whole + places)[sizes[:stop] >= least]]
    for i in range(min(cut.deletions, stop)):
        if sizes[i] > least:
            keys.append(whole[i] - scrambled[bounds[i] : bounds[i + 1]] + places[i])
    return mix(np.concatenate(keys)), bool(enough)


def keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set given as sorted distinct hashes; an empty set has none."""
    size, found = len(elements), []
    index = 0
    while index < 200 and band(index)[1] <= size:
        index += 1
    while size and percent * band(index)[0] <= 100 * size:
        cut = plan(index, percent)
        units = units_needed(size, band(index)[1], percent)
        here, enough, level = elements, False, 0
        while not enough:
            part, enough = _walk(here, cut, units, (index << 40) + (level << 32), level == LEVELS)
            found.append(part)
            level += 1
            if level > LEVELS:
                break
            if not enough:
                here = np.sort(mix(elements ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)))
        index += 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
