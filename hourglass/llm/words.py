"""Vectorised word splitting and hashing over Arrow string columns.

The text operators work on flat numpy arrays: one entry per word, holding the word's document,
its byte range and a 64-bit hash of its bytes. Texts are taken in slices of a few megabytes, so
memory follows the slice and not the partition; a text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes and texts handled at once.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 1 << 15
#: Bytes for work that gains nothing from seeing many texts together. Idle Python workers keep the memory that they once took.
SMALL_SLICE_BYTES = 500_000

#: The byte classes of the two kinds of word. Bytes from 0x80 on belong to letters in UTF-8.
NOT_BLANK = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80
                         for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """The words of one slice of texts, in text order."""

    first_row: int      #: row of the slice's first text in its batch
    n_rows: int         #: texts in the slice
    row: np.ndarray     #: per word: its text's number within the slice
    start: np.ndarray   #: per word: first byte in ``data``
    end: np.ndarray     #: per word: byte after its last one
    hash: np.ndarray    #: per word: 64-bit hash (uint64)
    data: np.ndarray    #: the slice's UTF-8 bytes
    offsets: np.ndarray  #: per text: its first byte in ``data``, and the end


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, n + 1 offsets) of a string column without copying; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes and ``rows`` rows, or one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n, first + rows)
        yield first, last
        first = last


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, by doubling."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(size, np.uint64)
        done = 1
        while done < size:
            more = min(done, size - done)
            powers[done:done + more] = powers[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        out.append(powers)
    return out[0], out[1]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((salt * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array | pa.ChunkedArray, letters: np.ndarray = NOT_BLANK, lower: bool = False,
                limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Words]:
    """Words of every text: maximal runs of ``letters`` bytes; ``lower`` folds A-Z in the hashes."""
    data, offsets = utf8(texts)
    values = _byte_values(lower)
    for first, last in slices(offsets, limit, rows):
        part = data[offsets[first]: offsets[last]]
        at = offsets[first: last + 1] - offsets[first]
        inside = letters[part]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        full = at[:-1][at[1:] > at[:-1]]
        before[full] = False
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        after[full[1:] - 1] = False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        size = 1 << max(21, int(len(part)).bit_length())
        power, inverse = _powers(size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=total[1:])
        hashes = mix((total[end] - total[start]) * inverse[start])
        row = np.repeat(np.arange(last - first), np.diff(np.searchsorted(start, at)))
        yield Words(first, last - first, row, start, end, hashes, part, at)


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; windows that cross texts are the caller's to drop."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    base = 0xC2B2AE3D27D4EB4F
    done, total, block, width = 0, None, values, 1
    while True:
        if size & width:
            piece = block[done: done + len(values) - size + 1]
            total = piece.copy() if total is None else total * np.uint64(pow(base, width, 1 << 64)) + piece
            done += width
        width *= 2
        if width > size:
            return mix(total)
        half = width // 2
        block = block[:-half] * np.uint64(pow(base, half, 1 << 64)) + block[half:]


def window_starts(row: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text."""
    if len(row) < size:
        return np.empty(0, bool)
    return row[: len(row) - size + 1] == row[size - 1:]


def runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    if not len(values):
        return np.empty(0, np.int64)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def join_words(words: Words, keep: np.ndarray, letters: np.ndarray = NOT_BLANK) -> pa.Array:
    """Every text of the slice rebuilt from its kept words, joined by one space."""
    inside = letters[words.data]
    mask = np.zeros(len(words.data), bool)
    mask[inside] = np.repeat(keep, words.end - words.start)
    kept = np.flatnonzero(keep)
    joined = kept[:-1][words.row[kept[:-1]] == words.row[kept[1:]]]
    data = words.data.copy()
    data[words.end[joined]] = 0x20
    mask[words.end[joined]] = True
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return strings(data[mask], total[words.offsets])


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over packed bytes."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def ids_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Integer ids as int64; a null id counts as the smallest."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
