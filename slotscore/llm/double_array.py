"""A trie over short sequences of dense ids, packed into two arrays.

A node is a slot.  Its child along id ``i`` is slot ``base[node] + i``, and
``check`` holds each slot's parent, so a step down is one addition and one
comparison, and all sequences can take their next step at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FREE = -1


@dataclass
class Sequences:
    """Sequence i holds ids[first[i]] to ids[first[i + 1]]."""

    ids: np.ndarray
    first: np.ndarray

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The sequences longer than ``depth``, and where their id of that depth stands."""
        rows = np.flatnonzero(np.diff(self.first) > depth)
        return rows, self.first[rows] + depth

    @property
    def depth(self) -> int:
        return int(np.diff(self.first).max(initial=0))


class DoubleArrayTrie:
    """The trie of all prefixes of ``sequences``; slot 0 is its root."""

    def __init__(self, sequences: Sequences):
        self.sequences = sequences
        room = 2 * len(sequences.ids) + int(sequences.ids.max(initial=0)) + 2
        self.base = np.zeros(room, np.int64)
        self.check = np.full(room, FREE, np.int64)
        self.check[0] = 0
        self._lowest_free = 1
        self._pack()

    def _free_slots(self, count: int) -> np.ndarray:
        """The ``count`` lowest free slots."""
        width = 2 * count + 64
        while True:
            free = np.flatnonzero(self.check[self._lowest_free : self._lowest_free + width] == FREE) + self._lowest_free
            if len(free) >= count:
                self._lowest_free = int(free[0])
                return free[:count]
            if self._lowest_free + width >= len(self.check):
                self._grow(width)
            width *= 2

    def _grow(self, more: int) -> None:
        more = max(more, len(self.check))
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _fit(self, ids: np.ndarray) -> int:
        """A base under which the slots of all ``ids`` (ascending) are free."""
        offsets = ids - ids[0]
        passed, tried = 0, 16
        while True:
            for slot in self._free_slots(tried)[passed:].tolist():
                if slot + offsets[-1] >= len(self.check):
                    self._grow(int(offsets[-1]) + 1)
                if (self.check[slot + offsets] == FREE).all():
                    return slot - int(ids[0])
            passed, tried = tried, 2 * tried

    def _pack(self) -> None:
        at = np.zeros(len(self.sequences.first) - 1, np.int64)
        width = int(self.sequences.ids.max(initial=0)) + 1
        for depth in range(self.sequences.depth):
            rows, places = self.sequences.level(depth)
            ids = self.sequences.ids[places]
            edges = np.unique(at[rows] * width + ids)
            parents, children = np.divmod(edges, width)
            start = np.flatnonzero(np.diff(parents, prepend=-1))
            count = np.diff(start, append=len(parents))
            for i in np.flatnonzero(count > 1).tolist():
                own = children[start[i] : start[i] + count[i]]
                base = self._fit(own)
                self.base[parents[start[i]]] = base
                self.check[base + own] = parents[start[i]]
            single = start[count == 1]
            if len(single):
                slots = self._free_slots(len(single))
                self.base[parents[single]] = slots - children[single]
                self.check[slots] = parents[single]
            at[rows] = self.base[at[rows]] + ids

    def walk(self):
        """For each depth: the sequences that reach it, where their id stands,
        and the slots they step to."""
        at = np.zeros(len(self.sequences.first) - 1, np.int64)
        for depth in range(self.sequences.depth):
            rows, places = self.sequences.level(depth)
            slots = self.base[at[rows]] + self.sequences.ids[places]
            if (self.check[slots] != at[rows]).any():
                raise AssertionError("a sequence leaves the trie that was packed from it")
            at[rows] = slots
            yield rows, places, slots
