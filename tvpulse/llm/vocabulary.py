"""Token ids of distinct text units, looked up for whole columns at once.

Corpora repeat their words, so a worker encodes each distinct unit once and
reads the rest from a table keyed by the unit's hash. The table lives as long
as the worker and starts afresh beyond ``MAX_UNITS``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tvpulse.llm.wordhash import hash_ranges

MAX_UNITS = 1_500_000


class UnitTable:
    """Maps byte ranges to the values (token ids) that ``encode`` gives their texts."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # sorted; a dict would take ten times as much
        self.slots = np.zeros(0, dtype=np.int32)
        self.begins = np.zeros(1 << 16, dtype=np.int64)
        self.sizes = np.zeros(1 << 16, dtype=np.int32)
        self.pool = np.zeros(1 << 18, dtype=np.uint32)
        self.used = 0

    def _store(self, values: list[list[int]]) -> None:
        first, sizes = len(self.slots), np.fromiter(map(len, values), dtype=np.int64, count=len(values))
        flat = np.fromiter((x for v in values for x in v), dtype=np.uint32, count=int(sizes.sum()))
        while first + len(values) > len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.begins[first : first + len(values)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[first : first + len(values)] = sizes
        self.pool[self.used : self.used + len(flat)] = flat
        self.used += len(flat)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each unit in ``begins`` and ``sizes``, valid until the next lookup."""
        if len(self.slots) > MAX_UNITS:
            self._reset()
        distinct, example, back = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == distinct[known]
        slots = np.zeros(len(distinct), dtype=np.int64)
        slots[known] = self.slots[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)]
            slots[new] = len(self.slots) + np.arange(len(new))
            self._store(self.encode(texts))
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], slots[new])
        return slots[back]

    def concatenated(self, slots: np.ndarray) -> np.ndarray:
        """All token ids of the given units, in order."""
        sizes = self.sizes[slots].astype(np.int64)
        ahead = np.cumsum(sizes) - sizes
        return self.pool[np.repeat(self.begins[slots] - ahead, sizes) + np.arange(int(sizes.sum()))]
