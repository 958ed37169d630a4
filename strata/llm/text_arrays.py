"""Texts of Arrow batches as byte arrays, and hashes of their words.

All work is done on whole arrays.  Texts are taken in blocks of about a
megabyte, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Bytes that separate words: space and the ASCII controls tab to carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    places = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mixed(places * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows holding at most ``limit`` bytes; a longer row is a run of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


_positions = constants(4096, seed=1)


def _position_multipliers(length: int) -> np.ndarray:
    global _positions
    if len(_positions) < length:
        _positions = constants(max(length, 2 * len(_positions)), seed=1)
    return _positions


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and the number of the first word of each row.

    Words are runs of other bytes than ASCII white space, with A-Z lower-cased.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    text = _LOWER[data[low:high]]
    bounds = offsets - low
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[text]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(text))]
    first[inner] = solid[inner]
    chars = np.flatnonzero(solid)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(first[chars])  # where each word begins among the solid bytes
    lengths = np.diff(np.append(at, len(chars)))
    place = np.arange(len(chars)) - np.repeat(at, lengths)
    values = (text[chars].astype(np.uint64) + np.uint64(1)) * _position_multipliers(int(lengths.max()))[place]
    hashes = mixed(np.add.reduceat(values, at) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's ``size``-word shingles, and each row's offset among them.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    factors = constants(size, seed=2)
    n = max(len(words) - size + 1, 0)
    combined = np.zeros(n, np.uint64)
    for k in range(size):
        combined += words[k : k + n] * factors[k]
    combined = mixed(combined)
    found, lengths = [], np.zeros(len(counts), np.int64)
    for row in np.flatnonzero(counts):
        a, b = first[row], first[row + 1]
        if b - a >= size:
            own = np.sort(combined[a : b - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        else:
            own = mixed((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        found.append(own)
        lengths[row] = len(own)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), ends


def sorted_runs(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[pa.Table]:
    """The rows of sorted batches, one combination of the named columns at a time."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(c).to_numpy() for c in names])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            mark = tuple(marks[:, a])
            if held and mark != last:
                yield pa.concat_tables(held)
                held = []
            held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
            last = mark
    if held:
        yield pa.concat_tables(held)
