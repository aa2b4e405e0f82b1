"""A cuckoo filter: approximate set membership with deletion, in about two bytes a key."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500


class CuckooFilter:
    """Each 64-bit key leaves a 16-bit fingerprint in one of two buckets of four slots.

    ``contains`` never misses a key that was added; it wrongly reports about 1 key in 8,000.
    """

    def __init__(self, capacity: int = 0, slots: bytes | None = None):
        if slots is None:
            buckets = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.8))))
            self.slots = [0] * (buckets * SLOTS)
        else:
            self.slots = np.frombuffer(slots, np.uint16).tolist()
        self.mask = len(self.slots) // SLOTS - 1

    def to_bytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Put ``new`` where the bucket holds ``old``."""
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def add(self, key: int) -> bool:
        """False if the filter is full; it then holds every key but one and must be rebuilt larger."""
        mark, a, b = self._places(key)
        if self._swap(a, 0, mark) or self._swap(b, 0, mark):
            return True
        for n in range(KICKS):
            i = b * SLOTS + n % SLOTS
            mark, self.slots[i] = self.slots[i], mark
            b = self._other(b, mark)
            if self._swap(b, 0, mark):
                return True
        return False

    def contains(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return mark in self.slots[a * SLOTS : a * SLOTS + SLOTS] or mark in self.slots[b * SLOTS : b * SLOTS + SLOTS]

    def remove(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return self._swap(a, mark, 0) or self._swap(b, mark, 0)


def filter_of(keys: list[int]) -> CuckooFilter:
    """A filter that holds all ``keys``, doubled in size until they fit."""
    capacity = len(keys)
    while True:
        made = CuckooFilter(capacity)
        if all(made.add(k) for k in keys):
            return made
        capacity = 2 * capacity + 8
