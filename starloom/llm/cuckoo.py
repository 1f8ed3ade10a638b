"""A cuckoo filter that grows by layers: insert, delete and look up 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_KICKS = 200


class CuckooFilter:
    """Approximate set of hashes.  It never misses a member, and wrongly
    reports about one absent hash in 8,000 per layer.

    A layer is a table of buckets with four 16-bit marks each.  When a hash
    finds no room a layer is added, so the filter holds any number.
    """

    def __init__(self, seats: bytes | None = None, buckets: int = 1 << 12):
        self.buckets = buckets
        self.layers = (np.frombuffer(seats, dtype=np.uint16).reshape(-1, buckets, SLOTS).copy() if seats
                       else np.zeros((1, buckets, SLOTS), dtype=np.uint16))

    def to_bytes(self) -> bytes:
        return self.layers.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes % np.uint64(self.buckets)).astype(np.int64)
        return mark, first, first ^ self._shift(mark)

    def _shift(self, mark):
        return (mark.astype(np.int64) * 0x5BD1) % self.buckets

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        found = np.zeros(len(hashes), dtype=bool)
        for layer in self.layers:
            found |= (layer[first] == mark[:, None]).any(axis=1) | (layer[second] == mark[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(hashes)):
            if not any(self._seat(layer, mark, first, second) for layer in self.layers[:-1]):
                self._settle(mark, int(first), int(second))

    @staticmethod
    def _seat(layer, mark, *places) -> bool:
        for at in places:
            free = np.flatnonzero(layer[at] == 0)
            if len(free):
                layer[at, free[0]] = mark
                return True
        return False

    def _settle(self, mark, first: int, second: int) -> None:
        """Seat a mark in the last layer, moving others to their second bucket."""
        layer, at, moves = self.layers[-1], first, []
        if self._seat(layer, mark, first, second):
            return
        for kick in range(_KICKS):
            slot = kick % SLOTS
            moves.append((at, slot, layer[at, slot]))
            mark, layer[at, slot] = layer[at, slot], mark
            at = int(at ^ self._shift(mark))
            if self._seat(layer, mark, at):
                return
        for at, slot, old in reversed(moves):  # undo, and seat the newcomer in a fresh layer
            mark, layer[at, slot] = layer[at, slot], old
        self.layers = np.concatenate([self.layers, np.zeros_like(self.layers[:1])])
        self._seat(self.layers[-1], mark, first)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for mark, first, second in zip(*self._places(hashes)):
            for layer, at in ((layer, at) for layer in self.layers for at in (first, second)):
                held = np.flatnonzero(layer[at] == mark)
                if len(held):
                    layer[at, held[0]] = 0
                    break
