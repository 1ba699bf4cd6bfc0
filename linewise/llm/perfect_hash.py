"""A minimal perfect hash: n known keys get the numbers 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np

from linewise.llm.hashing import mix

SPREAD = 1.5  # bits per remaining key and level


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mix(keys.astype(np.uint64) + salt) % np.uint64(size)


class PerfectHash:
    """Levels of bits: a key is numbered by its bit on the first level where it had a bit to itself.

    Other values get some number too, so callers keep the keys in that order and compare."""

    def __init__(self, keys: np.ndarray):
        """``keys`` must be distinct integers."""
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            size = int(len(left) * SPREAD) + 1
            at = _places(left, len(self.levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self._rank()

    def _rank(self) -> None:
        firsts = np.cumsum([0, *(np.count_nonzero(bits) for bits in self.levels)])
        self._numbers = [first + np.cumsum(bits, dtype=np.int32) - 1 for first, bits in zip(firsts, self.levels)]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        numbers = np.zeros(len(values), dtype=np.int64)
        left = np.arange(len(values))
        for level, (bits, ranks) in enumerate(zip(self.levels, self._numbers)):
            at = _places(values[left], level, len(bits))
            found = bits[at]
            numbers[left[found]] = ranks[at[found]]
            left = left[~found]
        return numbers

    def __getstate__(self) -> list[tuple[int, bytes]]:
        return [(len(bits), np.packbits(bits).tobytes()) for bits in self.levels]

    def __setstate__(self, state: list[tuple[int, bytes]]) -> None:
        self.levels = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n).astype(bool) for n, b in state]
        self._rank()


class KeyedNumbers:
    """Numbers of known integer keys, found by their perfect hash."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray | None = None):
        self.hash = PerfectHash(keys)
        order = self.hash(keys)
        self.keys = np.empty(len(keys), dtype=np.int64)
        self.keys[order] = keys
        if numbers is not None:
            self.numbers = np.empty(len(keys), dtype=np.int64)
            self.numbers[order] = numbers

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each value, and whether it is one of the keys."""
        if not len(self.keys):
            return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
        at = self.hash(values)
        return at, self.keys[at] == values
