"""BagMinHash signatures of word shingles, computed for many texts at once.

Every shingle of a text has a weight: how often it occurs.  The weights are cut at 1, 2, 4, 8,
..., and each (shingle, interval of weights) carries a Poisson process whose points follow from
a hash alone, at a rate equal to the interval's width.  A point counts for a text if it lies below the
shingle's weight in that text.  Every point falls into one of ``m`` slots and the signature keeps the
earliest point of each slot.  Two texts agree in a slot with a probability equal to the weighted
Jaccard similarity of their shingle multisets.

Points are drawn round by round, and a process stops once its next point comes after
the latest point that its text still keeps, so a text costs about as many points as it has shingles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidemark.llm.word_hashes import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(rows: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words; a shorter text is one shingle by itself."""
    if not len(rows):
        return rows, words
    starts = np.flatnonzero(np.diff(rows, prepend=rows[0] - 1))
    lengths = np.diff(np.append(starts, len(rows)))
    value = np.zeros(len(rows), np.uint64)
    for k in range(width):  # a word beyond the end of its text adds nothing
        inside = np.arange(len(rows)) + k < np.repeat(starts + lengths, lengths)
        shifted = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
        value = mix(value * np.uint64(31) + np.where(inside, shifted, np.uint64(0)))
    position = np.arange(len(rows)) - np.repeat(starts, lengths)
    whole = position <= np.repeat(np.maximum(lengths - width, 0), lengths)
    return rows[whole], value[whole]


def counted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of each text's distinct shingles, ordered by row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def signatures(n: int, rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, m: int) -> np.ndarray:
    """The signature of each of ``n`` texts as ``m`` 16-bit values; a text without shingles has zeros."""
    earliest = np.full(n * m, np.inf)
    # one process for each interval (0,1], (1,2], (2,4], ... that begins below the weight
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    row, limit = rows[of], weights[of]
    state = mix(hashes[of] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(of))
    latest = np.full(n, np.inf)
    while len(row):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        alive = time <= latest[row]
        row, limit, low, width, state, time = (x[alive] for x in (row, limit, low, width, state, time))
        other = mix(state ^ _STEP)
        slot = (other % np.uint64(m)).astype(np.int64)
        height = low + width * ((other >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        counts = height < limit
        np.minimum.at(earliest, row[counts] * m + slot[counts], time[counts])
        active = np.unique(row)
        latest[active] = earliest.reshape(n, m)[active].max(axis=1)
    bits = mix(np.where(np.isinf(earliest), 0.0, earliest).view(np.uint64)) & np.uint64(0xFFFF)
    return bits.astype(np.uint16).reshape(n, m)


def bag(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A multiset as a sorted set: the k-th occurrence of a hash gets a value of its own."""
    occurrence = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.sort(mix(np.repeat(hashes, weights) + occurrence.astype(np.uint64) * _STEP))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets in the form of :func:`bag`."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def similarities(bags: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the :func:`similarity` of a multiset to each of ``bags``, none of them empty."""
    sizes = np.array([len(b) for b in bags])
    starts = np.cumsum(sizes) - sizes
    values, ids = np.unique(np.concatenate(bags), return_inverse=True)

    def to_each(one: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(values, one), len(values) - 1)
        held = np.zeros(len(values), bool)
        held[at[values[at] == one]] = True
        shared = np.add.reduceat(held[ids], starts, dtype=np.int64)
        return shared / (sizes + len(one) - shared)

    return to_each
