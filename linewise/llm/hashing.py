"""Hashes of stretches of text for whole batches at once, and groups of sorted Arrow rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE: np.ones(1, dtype=np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


class HashedBytes:
    """The bytes of several texts in one array, with the hash of any stretch of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(BASE, len(data) + 1)[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal bytes, wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * _powers_of(INVERSE, len(self._sums))[starts])


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of texts (null: none) in chunks of whole texts: the number of the first
    text, the bytes, and the bounds of each text in them. Only a longer text has a longer chunk."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by integer ``keys``, in tables that hold only whole groups, with the bounds
    of the groups. Memory holds one batch and the group that it ends in."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting:
            same = all(waiting[-1][k][waiting[-1].num_rows - 1] == batch[k][batch.num_rows - 1] for k in keys)
            if same and all(waiting[0][k][0] == batch[k][0] for k in keys):
                waiting.append(batch)
                continue
        table = pa.Table.from_batches([*waiting, batch])
        bounds = _group_bounds(table, keys)
        if bounds[-2] > 0:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        waiting = table.slice(bounds[-2]).combine_chunks().to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, _group_bounds(table, keys)


def _group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)
