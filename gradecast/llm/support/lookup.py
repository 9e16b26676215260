"""A hash table with vectorized lookups, backed by two flat arrays so it is cheap to broadcast."""

import numpy as np

MISSING = -1


class HashTable:
    """Maps uniformly distributed 64-bit keys to non-negative integers using linear probing."""

    def __init__(self, capacity: int, value_dtype=np.int32):
        n_slots = 2 << max(capacity - 1, 1).bit_length()
        self.capacity = n_slots // 2
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.full(n_slots, MISSING, value_dtype)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys. The caller must keep the total key count within `capacity`."""
        slots = self._wrap(keys.view(np.int64))
        while len(keys):
            is_empty = self._values[slots] == MISSING
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._wrap(slots[~inserted] + 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `MISSING` if the key is absent."""
        slots = self._wrap(keys.view(np.int64))
        result = self._values[slots]
        pending = np.flatnonzero((result != MISSING) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._wrap(slots + 1)
            result[pending] = values = self._values[slots]
            is_collision = (values != MISSING) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._keys) - 1)


def build_hash_index(keys: np.ndarray) -> HashTable:
    """Build a hash table that maps each key to its index. `keys` must be distinct."""
    table = HashTable(len(keys))
    table.add(keys, np.arange(len(keys)))
    return table
