"""Vectorised text kernels for Arrow batches: byte buffers, words and their hashes.

Texts are handled as UTF-8 bytes in blocks of a quarter of a megabyte, so that a task's memory does not
depend on how many rows Spark puts into an Arrow batch. Hashes have 64 bits and are polynomial,
so the hash of any substring follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10
_KEPT_POWERS = 4 * BLOCK_BYTES + 1
SPACES = b" \t\n\x0b\x0c\r"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


class Texts(NamedTuple):
    """Texts of consecutive rows: ``buf[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    buf: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte ranges, hashes, and ``bounds[i]:bounds[i + 1]`` as the words of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of at most ``limit`` bytes, or one longer text. Null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(i, buf[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every output bit depends on every input bit."""
    h = h ^ (h >> _U(30))
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


@lru_cache(maxsize=2)
def _usual_powers(base: int) -> np.ndarray:
    return _powers(_KEPT_POWERS, base)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``. Only tables for blocks of usual size are kept."""
    return _usual_powers(base)[:n] if n <= _KEPT_POWERS else _powers(n, base)


def prefix_sums(buf: np.ndarray, symbols: np.ndarray = _SYMBOLS) -> np.ndarray:
    """Polynomial prefix sums of a byte buffer, one longer than the buffer."""
    out = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(symbols[buf] * powers(len(buf)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums), INVERSE)[start] + (end - start).astype(np.uint64))


def words(texts: Texts, gaps: np.ndarray = _IS_SPACE) -> Words:
    """Words are runs of bytes other than ``gaps``, white space by default; A-Z count as a-z in the hashes."""
    buf, offsets = texts.buf, texts.offsets
    inside = ~gaps[buf]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, range_hash(prefix_sums(LOWER[buf]), start, end), np.searchsorted(start, offsets))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The segment of each element, for segments given by their bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one after another."""
    if not len(start):
        return np.zeros(0, np.int64)
    ends = np.cumsum(length)
    return np.arange(ends[-1]) + np.repeat(start - (ends - length), length)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, weight, limit: int) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables of whole groups, each closed once it weighs ``limit``.

    ``weight`` gives the positive weight of every row of a batch. A group is never cut.
    """
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        new = np.append(bool(held) and keys[0] != last, keys[1:] != keys[:-1])
        border = np.flatnonzero(new)
        total = np.append(0, np.cumsum(weight(batch)))
        start = 0
        while (i := int(np.searchsorted(total[border], total[start] + limit - size))) < len(border):
            held.append(batch.slice(start, border[i] - start))
            yield pa.Table.from_batches(held)
            held, size, start = [], 0, int(border[i])
        held.append(batch.slice(start))
        size += int(total[-1] - total[start])
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def binary_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary or string column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]
