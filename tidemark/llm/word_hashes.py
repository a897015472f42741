"""Hashes of all words of an Arrow text column, computed over the raw bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15 | 1
_CHUNK = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _byte_table(lower: bool) -> np.ndarray:
    """A positive value for each byte of a word, 0 for ASCII white space."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def row_slices(column: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of successive slices with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(column):
        upto = (ends[first - 1] if first else 0) + size
        last = max(first + 1, int(np.searchsorted(ends, upto, "right")))
        yield first, last - first
        first = last


class WordHasher:
    """Hashes words, and optionally their first bytes, of whole texts in bounded memory.

    A word is a run of anything but ASCII white space.  ``prefixes`` are lengths in bytes; a
    word shorter than a length gives its own hash there.
    """

    def __init__(self, lower: bool = False, prefixes: tuple[int, ...] = ()):
        self.table = _byte_table(lower)
        self.prefixes = prefixes
        self.up = _powers(_FACTOR, _CHUNK + 1)
        self.down = _powers(pow(_FACTOR, -1, 1 << 64), _CHUNK + 1)

    def _grow(self, n: int) -> None:
        if n > len(self.up):
            self.up = _powers(_FACTOR, n)
            self.down = _powers(pow(_FACTOR, -1, 1 << 64), n)

    def chunks(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields (row number, hashes) of successive words; hashes has a column for the word and each prefix.

        A null text has no words.  Long texts are cut between words into several chunks.
        """
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        if not len(column) or offsets[0] == offsets[-1]:
            return
        data = np.frombuffer(column.buffers()[2], np.uint8)
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = min(at + _CHUNK, end)
            while stop < end:  # do not cut a word: go back to a blank or the start of a row, else take more
                row = int(np.searchsorted(offsets, stop, "right")) - 1
                low = max(at, int(offsets[row]))
                blanks = np.flatnonzero(self.table[data[max(low, stop - 4096) : stop]] == 0)
                if len(blanks):
                    stop = max(low, stop - 4096) + int(blanks[-1]) + 1
                    break
                if low > at:
                    stop = low
                    break
                stop = min(stop + _CHUNK, end)
            yield self._hash(data[at:stop], offsets, at)
            at = stop

    def _hash(self, data: np.ndarray, offsets: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        self._grow(len(data) + 1)
        values = self.table[data]
        inside = values > 0
        breaks = offsets[(offsets > at) & (offsets < at + len(data))] - at
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        start[breaks] = inside[breaks]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[breaks - 1] = inside[breaks - 1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * self.up[: len(data)], out=sums[1:])
        columns = [ends] + [np.minimum(starts + n, ends) for n in self.prefixes]
        hashes = np.stack([mix((sums[e] - sums[starts]) * self.down[starts]) for e in columns], axis=1)
        rows = np.searchsorted(offsets, starts + at, "right") - 1
        return rows, hashes

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row number, hash) of all words at once."""
        parts = list(self.chunks(column))
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        return np.concatenate([r for r, _ in parts]), np.concatenate([h[:, 0] for _, h in parts])
