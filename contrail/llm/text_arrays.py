"""Words of many texts at once, as numpy arrays over the bytes that Arrow hands over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time. The arrays for them take about fifty times as much. A
#: longer text is cut between words for that; its words take about ten times its size.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random number for each byte.
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < length:
        up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers[0][:length], _powers[1][:length]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A string column without nulls, in runs of rows of about ``size`` bytes: first and
    last row, their bytes, and where each row starts and the last one ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    offsets, first = offsets.astype(np.int64), 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size)) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _pieces(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Where to cut ``data`` into pieces of about ``size`` bytes that end in white space; a
    longer word stays whole."""
    first = 0
    while first < len(data):
        last = first + size
        while last < len(data) and not _SPACE[data[last - 1]]:
            found = np.flatnonzero(_SPACE[data[last : last + size]])
            last = last + int(found[0]) + 1 if len(found) else last + size
        yield first, min(last, len(data))
        first = last


def word_hashes(
    data: np.ndarray, starts: np.ndarray, lower: bool = True, size: int = 2 * SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (bytes between white space) and the row it lies in. At most about
    ``size`` bytes are worked on at a time."""
    if len(data) <= size:
        return _word_hashes(data, starts, lower)
    parts = []
    for first, last in _pieces(data, size):
        row = int(np.searchsorted(starts, first, side="right")) - 1  # in which the piece begins
        own = starts[row : np.searchsorted(starts, last)] - first
        words, rows = _word_hashes(data[first:last], np.maximum(own, 0), lower)
        parts.append((words, rows + row))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.empty(len(data), bool)
    before[:1] = True
    np.logical_not(inside[:-1], out=before[1:])
    begins = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = True
    np.logical_not(inside[1:], out=after[:-1])
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[_LOWER[data] if lower else data] * up[:-1], out=sums[1:])
    rows = np.searchsorted(starts, begins, side="right") - 1
    return mix((sums[ends] - sums[begins]) * down[begins]), rows


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each ``width`` neighbouring words of a row, and the row. A row with fewer
    words has one shingle, all its words."""
    n = len(words)
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    hashes, full = words.copy(), np.ones(n, bool)
    for k in range(1, width):
        same = np.zeros(n, bool)
        same[: n - k] = rows[k:] == rows[: n - k]
        at = np.flatnonzero(same)
        hashes[at] = mix(hashes[at] + np.uint64(k)) * np.uint64(_BASE) + words[at + k]
        full &= same
    use = full | first
    return mix(hashes[use]), rows[use]


def distinct_in_rows(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row; ``rows`` must not decrease."""
    cuts = np.searchsorted(rows, np.arange(n_rows + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
