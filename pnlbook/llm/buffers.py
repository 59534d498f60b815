"""Whole columns of text as numpy arrays, for functions that run inside ``mapInArrow``.

The operators work on the bytes of many documents at once: a column becomes one byte
array with the place where each text starts, words and lines become pairs of positions
in it, and a span's 64-bit hash comes from running sums, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Functions need up to thirty times a piece's size in memory.
PIECE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Give freed memory back: Spark keeps its Python workers, and each would hold the most it ever used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def cut(batch: pa.RecordBatch, column: str, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold about ``piece_bytes`` of the column's text each, or one row.

    If the column holds lists, their items are counted instead of bytes.
    """
    ends = _boundaries(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(ends, ends[at] + piece_bytes, side="right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """All batches by ``cut``; freed memory is given back at the end."""
    for batch in batches:
        yield from cut(batch, column, piece_bytes)
    release_memory()


def _boundaries(column: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    return np.append(0, np.cumsum(lengths(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 text boundaries; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def binary_array(data: np.ndarray, ends: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow column over ``data`` cut at the n + 1 boundaries in ``ends``."""
    return pa.Array.from_buffers(kind or pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def spans_of(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``; no run crosses a text boundary."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(inside) + 1, bool)
    first[ends[:-1]] = True
    first[-1] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base & _MASK, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * PIECE_BYTES:
            _powers[base] = table
    return table[:n]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives data[start:end] a 64-bit hash for every span, equal for equal content anywhere.

    ``data`` holds bytes, or 64-bit hashes of which runs are to be hashed.
    """
    running = np.zeros(len(data) + 1, np.uint64)
    sums = running[1:]
    if data.dtype == np.uint8:
        # Any mode but the default one fills ``out`` without a copy; every byte has a value.
        np.take(_BYTE_VALUES, data, out=sums, mode="clip")
    else:
        sums[:] = data
    sums *= powers(_ODD, len(data))
    np.cumsum(sums, out=sums)
    back = powers(pow(_ODD, -1, 1 << 64), len(data) + 1)
    return lambda starts, ends: mix((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The spans' hashes by ``span_hasher``, for data that is asked once."""
    return span_hasher(data)(starts, ends)


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    out = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for k in range(width):
        out = out * np.uint64(_ODD) + values[k:k + len(out)]
    return mix(out)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of a start and a count, joined."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; np.sort is far quicker here than np.unique's hashing."""
    return groups(np.sort(values))[0]


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and the n + 1 boundaries of their runs."""
    if not len(values):
        return values, np.zeros(1, np.int64)
    at = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return values[at], np.append(at, len(values))


def lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in a sorted table, -1 where it isn't there."""
    if not len(table):
        return np.full(len(values), -1, np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)
