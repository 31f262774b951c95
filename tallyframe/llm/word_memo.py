"""Token ids of words, each distinct word encoded once per worker process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyframe.llm.arrays import spread

CAPACITY = 600_000


class WordMemo:
    """Remembers the ids of up to ``CAPACITY`` words and starts afresh beyond, so memory is bounded."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, keys: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        """Ids of all words one after another, and how many each has.

        ``keys`` are the words' hashes. ``encode`` gets the places of words not seen before and
        returns their ids in one array and the number of ids of each.
        """
        distinct, place, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CAPACITY:
            self._clear()
        slot = np.array([self.known.get(k, -1) for k in distinct.tolist()], dtype=np.int64)
        new = np.flatnonzero(slot < 0)
        if len(new):
            ids, length = encode(place[new])
            slot[new] = np.arange(len(self.start), len(self.start) + len(new))
            self.known.update(zip(distinct[new].tolist(), slot[new].tolist(), strict=True))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
            self.length = np.append(self.length, length)
            self.ids = np.append(self.ids, ids.astype(np.int32))
        slot = slot[back]
        return self.ids[spread(self.start[slot], self.length[slot])], self.length[slot]
