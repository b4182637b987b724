"""A minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n - 1, in about 4 bits a key.

Each level has a bit for every place; a key alone at its place sets the bit and is done, the others go
on to the next, smaller level. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

PLACES_PER_KEY = 2


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Another well-spread 64-bit number for each key at each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for the keys it was built from; other keys get any number, or -1."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        bits = np.concatenate([*levels, [False]])
        self.ranks = np.cumsum(bits) - bits
        self.offsets = np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the keys are not distinct")
            size = len(keys) * PLACES_PER_KEY + 1
            places = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = (mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places]
            numbers[open_[hit]] = self.ranks[self.offsets[level] + places[hit]]
            open_ = open_[~hit]
        return numbers

    def sizes(self) -> np.ndarray:
        return np.array([len(bits) for bits in self.levels], np.int64)

    def packed(self) -> bytes:
        return b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def unpacked(cls, sizes: np.ndarray, data: bytes) -> PerfectHash:
        levels, at = [], 0
        for size in sizes.tolist():
            n = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(data[at : at + n], np.uint8), count=size).astype(bool))
            at += n
        return cls(levels)
