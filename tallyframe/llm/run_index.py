"""Run-length Burrows-Wheeler index over short strings, with text samples at the ends of its runs.

Repetitive strings give long runs of equal symbols in the transform. Within a run, the match of a
position with its neighbour in suffix order is one shorter than that of the position before it,
so match lengths need comparing only at the run ends; all others follow in one pass over the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_SYMBOLS = 1 << 21
_POS = np.uint64(MAX_SYMBOLS - 1)
_FIRST_DEPTH = 4


class RunIndex(NamedTuple):
    """Symbols of the runs, and the text positions on both sides of each border between runs."""

    heads: np.ndarray
    above: np.ndarray
    below: np.ndarray
    ranks: list[np.ndarray]
    text: np.ndarray


def join_strings(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All strings as one text of symbols 1-256, each closed by a 0; and where each begins."""
    n = len(offsets) - 1
    text = np.zeros(len(buf) + n, dtype=np.int16)
    starts = offsets[:-1] + np.arange(n)
    text[np.arange(len(buf)) + np.repeat(np.arange(n), np.diff(offsets))] = buf.astype(np.int16) + 1
    return text, starts


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sort packed keys; the suffix order, the rank of every position, and whether all ranks differ."""
    keys.sort()
    order = (keys & _POS).astype(np.int64)
    keys >>= np.uint64(21)
    new = np.empty(len(keys), dtype=bool)
    new[:1] = False
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    rank = np.empty(len(keys), dtype=np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32)
    return order, rank, bool(new[1:].all())


def build(text: np.ndarray, longest: int) -> RunIndex:
    """Index a text of strings closed by 0, none longer than ``longest`` symbols.

    Suffixes are sorted by doubling the compared depth. Strings that end alike keep text order.
    """
    n = len(text)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    at = np.arange(n, dtype=np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    open_ = np.ones(n, dtype=bool)
    for i in range(_FIRST_DEPTH):
        keys <<= np.uint64(9)
        symbols = np.zeros(n, dtype=np.uint64)
        symbols[: max(n - i, 0)] = text[i:]
        keys += np.where(open_, symbols, 0)
        open_ &= symbols != 0
    order, rank, distinct = _ranked((keys << np.uint64(21)) | at)
    ranks, depth = [rank], _FIRST_DEPTH
    left = _to_end(text)
    while depth <= longest and not distinct:
        later = np.zeros(n, dtype=np.uint64)
        later[: max(n - depth, 0)] = rank[depth:].astype(np.uint64) + np.uint64(1)
        later[left < depth] = 0
        order, rank, distinct = _ranked((rank.astype(np.uint64) << np.uint64(42)) | (later << np.uint64(21)) | at)
        ranks.append(rank)
        depth *= 2
    before = text[order - 1]
    before[order == 0] = 0
    border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    return RunIndex(before[np.append(0, border)], order[border - 1], order[border], ranks, text)


def _to_end(text: np.ndarray) -> np.ndarray:
    """Symbols from each position to the end of its string."""
    ends = np.flatnonzero(text == 0)
    return np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(len(text))


def matching_statistics(index: RunIndex) -> np.ndarray:
    """For each text position, the longest string from there that also starts at another position."""
    n, left = len(index.text), _to_end(index.text)
    a, b = index.above.copy(), index.below.copy()
    for level in reversed(range(len(index.ranks))):
        rank, depth = index.ranks[level], _FIRST_DEPTH << level
        same = (np.maximum(a, b) < n) & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        a[same] += depth
        b[same] += depth
    for _ in range(_FIRST_DEPTH - 1):
        same = (np.maximum(a, b) < n) & (index.text[np.minimum(a, n - 1)] == index.text[np.minimum(b, n - 1)])
        a += same
        b += same
    length = np.minimum(a - index.above, np.minimum(left[index.above], left[index.below]))
    reach = np.zeros(n, dtype=np.int64)
    np.maximum.at(reach, index.above, index.above + length)
    np.maximum.at(reach, index.below, index.below + length)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
