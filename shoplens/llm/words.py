"""Vectorised word hashing over Arrow text columns.

Words are runs of bytes other than space and the ASCII controls tab to carriage return, with A-Z
lowered. Every word gets a 64-bit hash from running sums over the column's UTF-8 bytes, so a batch
costs a few NumPy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 20  # bytes hashed at a time, which bounds the temporary arrays

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to one block and a margin for its last word."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        out = []
        for b in (_BASE, inverse):
            steps = np.full(_BLOCK + 1, b, dtype=np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a text column: row r holds words first[r] to first[r + 1] - 1, at raw[start:stop]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    raw: np.ndarray  # the UTF-8 bytes of all rows
    limits: np.ndarray  # where each row's bytes begin and end

    def begins_row(self) -> np.ndarray:
        """True for the first word of each row."""
        out = np.zeros(len(self.start), dtype=bool)
        at = self.first[:-1]
        out[at[at < self.first[1:]]] = True
        return out

    def capitalised(self) -> np.ndarray:
        """True for words that begin with A-Z or an accented Latin capital."""
        a = self.raw[self.start]
        b = self.raw[np.minimum(self.start + 1, len(self.raw) - 1)] if len(self.raw) else a
        return (a >= 65) & (a <= 90) | (a == 0xC3) & (b >= 0x80) & (b <= 0x9E)

    def after_break(self, marks: bytes = b".!?") -> np.ndarray:
        """True for words that follow a line break or a word ending in one of ``marks``, and at a row's start."""
        out = self.begins_row()
        if len(out) < 2:
            return out
        ends = np.zeros(256, dtype=bool)
        ends[[*marks]] = True
        lines = np.concatenate([[0], np.cumsum(self.raw == 10)])
        out[1:] |= ends[self.raw[self.stop[:-1] - 1]] | (lines[self.start[1:]] > lines[self.stop[:-1]])
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row limits of a text column; a null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[limits[0]:limits[-1]], limits - limits[0]


def slices(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = 4 << 20, rows: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``size`` bytes of text and at most ``rows`` rows, which bounds what a task
    holds in arrays. A text over ``size`` bytes is a piece of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part, run = np.cumsum(lengths, dtype=np.int64) // size, np.arange(len(batch)) // rows
        cuts = [0, *(np.flatnonzero(np.diff(part) | np.diff(run)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def range_hashes(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each byte range. Ranges are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    power, inverse = _powers()
    at = 0
    with np.errstate(over="ignore"):
        while at < len(start):
            base = start[at]
            end = max(at + 1, int(np.searchsorted(stop, base + _BLOCK, side="right")))
            a, b = start[at:end] - base, stop[at:end] - base
            if b[-1] > _BLOCK:  # one word longer than a block: fold it block by block
                h = np.uint64(0)
                for i in range(0, int(b[-1]), _BLOCK):
                    piece = _LOWER[raw[base + i:base + min(i + _BLOCK, int(b[-1]))]]
                    h = mix(np.array([h + (piece * power[:len(piece)]).sum(dtype=np.uint64)]))[0]
                out[at] = h
            else:
                piece = _LOWER[raw[base:base + b[-1]]]
                sums = np.zeros(len(piece) + 1, np.uint64)
                np.cumsum(piece * power[:len(piece)], out=sums[1:])
                out[at:end] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
            at = end
    return mix(out)


def words(column: pa.Array) -> Words:
    """Hash every word of every row."""
    raw, limits = text_bytes(column)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    change = np.diff(inside)
    start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a word never runs over the end of its row
    cuts = limits[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
    if len(cuts):
        split = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        if len(split):
            start, stop = np.sort(np.concatenate([start, split])), np.sort(np.concatenate([stop, split]))
    first = np.searchsorted(start, limits, side="left")
    return Words(range_hashes(raw, start, stop), first, start, stop, raw, limits)


def code_points(w: Words, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Byte positions ``at`` in rows ``row`` as code points from the row's start."""
    before = np.concatenate([[0], np.cumsum((w.raw & 0xC0) != 0x80)])
    return before[at] - before[w.limits[row]]


def shingles(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, with the row limits.

    A row with fewer words, but at least one, gives its whole sequence as a single shingle.
    """
    counts = np.diff(w.first)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    limits = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(counts)), made)
    at = w.first[row] + np.arange(limits[-1]) - limits[row]
    length = np.minimum(counts[row], size)
    out = length.astype(np.uint64)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * _BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(out), limits
