"""A minimal perfect hash index with fingerprints (based on Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstar.llm.arrays import lengths_to_bounds, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
_ONE = np.uint64(1)


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(keys[:, 0], seed) + keys[:, 1])


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return _hash(keys, _MAX_LEVELS).astype("<u4")


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to distinct slots in [0, n), using about 3.3 bits per key and without storing the keys.

    A key is a row of two unsigned 64-bit integers. Each level is a bitmap: keys that hash without a collision set
    their bit, and colliding keys move to the next level. A key's slot is the rank of its bit (the number of set bits
    before it), and a lookup takes 1.6 probes on average. A 32-bit fingerprint per slot rejects unknown keys.
    """

    level_bounds: np.ndarray
    bitmap: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, pending_keys = [], keys
        while len(pending_keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-_BITS_PER_KEY * len(pending_keys) // 64) * 64
            positions = (_hash(pending_keys, len(levels)) % np.uint64(size)).view(
                np.int64
            )
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending_keys = pending_keys[~levels[-1][positions]]
        bitmap = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        index = cls(
            lengths_to_bounds(np.array([len(level) for level in levels], np.int64)),
            bitmap,
            np.empty(len(keys), "<u4"),
        )
        index.fingerprints[index._probe(keys)] = _compute_fingerprints(keys)
        return index

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return lengths_to_bounds(np.bitwise_count(self.bitmap))

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        for level, (start, end) in enumerate(
            zip(self.level_bounds, self.level_bounds[1:])
        ):
            positions = np.uint64(start) + _hash(keys[pending_idx], level) % np.uint64(
                end - start
            )
            word_idx = positions >> np.uint64(6)
            bit_mask = _ONE << (positions & np.uint64(63))
            is_set = self.bitmap[word_idx] & bit_mask != 0
            rank = self._bits_before[word_idx] + np.bitwise_count(
                self.bitmap[word_idx] & bit_mask - _ONE
            )
            slots[pending_idx[is_set]] = rank[is_set]
            pending_idx = pending_idx[~is_set]
            if not len(pending_idx):
                break
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for unknown keys. The false positive rate is about one in four billion."""
        slots = self._probe(keys)
        hit_idx = np.flatnonzero(slots >= 0)
        slots[
            hit_idx[
                self.fingerprints[slots[hit_idx]]
                != _compute_fingerprints(keys[hit_idx])
            ]
        ] = -1
        return slots
