"""Whole batches of texts as flat numpy arrays.

The text operators work on one Arrow batch at a time.  A batch's texts are
laid end to end in one byte buffer, so that words, lines and windows of bytes
are found and hashed for all of its documents at once instead of one Python
call per word.  Every function here sees whole texts; nothing is cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd base of the polynomial hash, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: One random 64-bit value per byte value.
BYTE_VALUES = np.random.RandomState(20240229).randint(0, 2**64, 256, dtype=np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit values)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, start of each text plus the end) of an Arrow string column.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 20), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[int(base)] = table
    return table[:count]


class RollingHash:
    """Hashes of any stretches of a byte buffer, from one pass over it."""

    def __init__(self, raw: np.ndarray):
        n = len(raw)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw] * powers(BASE, n), out=self.prefix[1:])
        self.shift = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash for the bytes of each [start, end)."""
        return mix((self.prefix[end] - self.prefix[start]) * self.shift[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the `width` bytes from every position on where they fit."""
        count = max(0, len(self.prefix) - width)
        return mix((self.prefix[width:] - self.prefix[:count]) * self.shift[:count])


def stretches(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of True that never cross a text's end."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


class Words:
    """The words of a batch of texts: where they lie, whose they are, and their hashes."""

    def __init__(self, column: pa.Array):
        self.raw, self.bounds = text_bytes(column)
        self.start, self.end = stretches(~IS_SPACE[self.raw], self.bounds)
        self.first = np.searchsorted(self.start, self.bounds)  # of each text, and the count
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.count)), self.count)
        self.rolling = RollingHash(self.raw)
        self.hash = self.rolling.of(self.start, self.end)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of `width` words inside one text."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.doc[:n] == self.doc[width - 1:])
        h = np.zeros(len(first), np.uint64)
        for i in range(width):
            h = h * BASE + self.hash[first + i]
        return first, mix(h)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `values` (one per byte or word) over each text's range in `bounds`."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 19
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that one slice's texts hold about `most_bytes` at most.

    Work arrays take some forty times a slice's bytes; a single longer text
    still comes whole, in a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, size = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > most_bytes:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        if begin < batch.num_rows:
            yield batch.slice(begin)
