"""A minimal perfect hash over a set of 64-bit keys, built and read with numpy.

Each level holds about two bits per key. A key whose bit no other key shares
ends there; the rest go on to the next level. The number of set bits before a
key's bit is its slot, so n keys get the slots 0 to n - 1 and a lookup costs a
constant number of reads.
"""

from __future__ import annotations

import numpy as np

from dwell.llm.shingles import mix


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.full(1, level + 1, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(keys + salt) % np.uint64(size)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A55A5A5A5A)) >> np.uint64(32)).astype(np.uint32)


class HashIndex:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._first = np.concatenate(([0], np.cumsum(sizes))).astype(np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> HashIndex:
        """``keys``: distinct, as unsigned 64-bit numbers."""
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = _place(keys, len(sizes), size).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.empty(0, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not indexed any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            bit = self._first[level] + _place(keys[left], level, size)
            word, place = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            held = self.bits[word]
            hit = (held >> place) & np.uint64(1) == 1
            below = np.bitwise_count(held & ((np.uint64(1) << place) - np.uint64(1)))
            found[left[hit]] = (self._before[word] + below)[hit]
            left = left[~hit]
        return found
