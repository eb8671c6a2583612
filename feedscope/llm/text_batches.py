"""NumPy views of Arrow text batches: bounded chunks, words, lines and their 64-bit hashes.

Every function works on the UTF-8 bytes of many texts at once, so that the
cost per byte is a few array operations. Words are runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
U64 = np.uint64
_ODD = U64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, U64), _BASE_INVERSE: np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the SplitMix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * _ODD)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, U64)
        table[0] = 1
        table = np.cumprod(table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


class Texts:
    """Some whole texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.edge = np.zeros(len(data) + 1, bool)
        self.edge[offsets] = True

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of true bytes, none crossing from one text to the next."""
        out_before = np.ones(len(inside) + 1, bool)
        np.logical_not(inside, out=out_before[1:])
        edge = self.edge
        starts = np.flatnonzero(inside & (out_before[:-1] | edge[:-1]))
        out_after = np.ones(len(inside), bool)
        np.logical_not(inside[1:], out=out_after[:-1])
        return starts, np.flatnonzero(inside & (out_after | edge[1:])) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text of all lines, split at line feeds; a text of k line feeds has k + 1 lines."""
        feeds = np.flatnonzero(self.data == 10)
        owner = np.concatenate([np.arange(len(self)), self.owner(feeds)])
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([self.offsets[1:], feeds])
        return starts[np.lexsort((starts, owner))], ends[np.lexsort((ends, owner))], np.sort(owner)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def firsts(self, starts: np.ndarray) -> np.ndarray:
        """For spans sorted by start: index of each text's first span, with the span count at the end."""
        return np.searchsorted(starts, self.offsets, side="left")

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
        """64-bit hashes of the byte spans, the same for equal bytes wherever they stand."""
        n = len(self.data)
        sums = np.zeros(n + 1, U64)
        np.cumsum(codes[self.data] * _power_table(_BASE, n), out=sums[1:])
        back = _power_table(_BASE_INVERSE, n + 1)
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(U64))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The array's texts in order, in chunks of about ``limit`` bytes; a null counts as an empty text.

    A text is never cut: one longer than the limit is a chunk of its own.
    """
    array = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(array):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(values: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive values inside one text, and where each run starts.

    ``firsts`` delimits the values of each text, as ``Texts.firsts`` returns it.
    """
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    total = np.zeros(n, U64)
    for k in range(size):
        total += values[k : k + n] * U64(pow(_BASE, k + 1, 1 << 64))
    left = np.repeat(firsts[1:], np.diff(firsts))[:n] - np.arange(n)
    inside = np.flatnonzero(left >= size)
    return mix(total[inside]), inside


def shingles(texts: Texts, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles, repeats included, and the text of each.

    A text of one to ``size`` - 1 words has one shingle, all its words; a text without words has none.
    """
    starts, ends = texts.words()
    firsts = texts.firsts(starts)
    words = texts.hashes(starts, ends)
    found, at = windows(words, firsts, size)
    owner = np.searchsorted(firsts, at, side="right") - 1
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), U64)
        for k in range(size - 1):
            more = counts[short] > k
            whole[more] += words[firsts[short][more] + k] * U64(pow(_BASE, k + 1, 1 << 64))
        found, owner = np.concatenate([found, mix(whole + counts[short].astype(U64))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner
