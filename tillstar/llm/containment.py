"""Size-partitioned MinHash containment search (based on Zhu, Nargesian, Pu and Miller, 2016).

MinHash estimates Jaccard similarity, which is very low between a short item and a long text even if the text fully
contains it. Items are therefore partitioned by size, and each partition splits texts into passages no larger than
its maximum item size. This bound converts the containment threshold into a Jaccard threshold, which determines
the number of hash functions the partition needs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    KeyLookupTable,
    lengths_to_bounds,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    slice_by_weight,
)
from tillstar.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    Words,
    build_shingle_sets,
    shingles,
)

_MISS_PROBABILITY = 1e-6
_SHINGLES_PER_STEP = 1 << 20


class _SizePartition(NamedTuple):
    """Items with a shingle count in ``(size / 2, size]``, indexed by one lookup table per hash function."""

    size: int
    items: np.ndarray
    tables: list[KeyLookupTable]


def _permute(values: np.ndarray, hash_index: int) -> np.ndarray:
    """Apply the hash function selected by ``hash_index``, a permutation of the 32-bit integers."""
    return values * (
        mix64(np.array([hash_index], np.uint64)).astype(np.uint32) | np.uint32(1)
    )


def compute_num_hashes(threshold: float, item_size: int, passage_size: int) -> int:
    """Return the number of MinHashes needed to keep the false negative rate within ``_MISS_PROBABILITY``.

    For one hash function, each item shingle is the minimum over the item and its passage with probability at least
    ``1 / (item_size + passage_size)``. These events are mutually exclusive, so the probabilities of the shared
    shingles (at least a ``threshold`` fraction of the item) add up.
    """
    return math.ceil(
        math.log(_MISS_PROBABILITY)
        / math.log1p(-threshold * item_size / (item_size + passage_size))
    )


class ContainmentIndex:
    """Index for finding items with at least a ``threshold`` fraction of their distinct shingles present in a text.

    Shingles are ``width`` words long, and every item must have at least that many words. The false negative rate is
    below one in a million, regardless of text length or how the shingles are distributed within the text.
    """

    def __init__(self, items: pa.Array, width: int, threshold: float):
        self._width, self._threshold = width, threshold
        self._shingles, self._bounds = build_shingle_sets(
            Words.of(items, LOWER_CASE_NO_PUNCTUATION), width
        )
        self._sizes = np.diff(self._bounds)
        size_limits = 1 << np.frexp(self._sizes - 1)[1].astype(np.int64)
        self._partitions = [
            self._partition(int(size), np.flatnonzero(size_limits == size))
            for size in np.unique(size_limits)
        ]

    def _partition(self, max_size: int, item_ids: np.ndarray) -> _SizePartition:
        sizes = self._sizes[item_ids]
        shingle_hashes = self._shingles[
            concat_ranges(self._bounds[item_ids], sizes)
        ].astype(np.uint32)
        starts = lengths_to_bounds(sizes)[:-1]
        hash_indices = range(
            compute_num_hashes(self._threshold, int(sizes.min()), max_size)
        )
        return _SizePartition(
            max_size,
            item_ids,
            [
                KeyLookupTable(np.minimum.reduceat(_permute(shingle_hashes, i), starts))
                for i in hash_indices
            ],
        )

    def search(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Verify candidates against each text's full shingle set; yield (text ID, matched item IDs, containments)."""
        shingle_hashes, bounds = shingles(words, self._width)
        text_ids, item_ids = np.divmod(
            self._candidates(shingle_hashes.astype(np.uint32), bounds), len(self._sizes)
        )
        run_starts = np.flatnonzero(mark_run_starts(text_ids))
        for text_id, candidates in zip(
            text_ids[run_starts].tolist(), np.split(item_ids, run_starts[1:])
        ):
            text_shingles = np.sort(
                shingle_hashes[bounds[text_id] : bounds[text_id + 1]]
            )
            for chunk in slice_by_weight(self._sizes[candidates], _SHINGLES_PER_STEP):
                sizes = self._sizes[candidates[chunk]]
                item_shingles = self._shingles[
                    concat_ranges(self._bounds[candidates[chunk]], sizes)
                ]
                is_in_text = (
                    text_shingles.take(
                        np.searchsorted(text_shingles, item_shingles), mode="clip"
                    )
                    == item_shingles
                )
                containments = (
                    segment_sums(is_in_text, lengths_to_bounds(sizes)) / sizes
                )
                is_match = containments >= self._threshold
                yield text_id, candidates[chunk][is_match], containments[is_match]

    def _candidates(self, shingle_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return sorted ``text_id * num_items + item_id`` keys for pairs where a passage and item share a MinHash."""
        passages = [
            _split_passages(bounds, partition.size) for partition in self._partitions
        ]
        pair_keys = np.empty(0, np.int64)
        for hash_index in range(
            max(len(partition.tables) for partition in self._partitions)
            if len(shingle_hashes)
            else 0
        ):
            permuted = _permute(shingle_hashes, hash_index)
            key_arrays = [pair_keys]
            for (_, item_ids, tables), (text_ids, starts) in zip(
                self._partitions, passages
            ):
                if hash_index < len(tables):
                    passage_indices, item_indices = tables[hash_index].matches(
                        np.minimum.reduceat(permuted, starts)
                    )
                    key_arrays.append(
                        text_ids[passage_indices] * len(self._sizes)
                        + item_ids[item_indices]
                    )
            pair_keys = np.unique(np.concatenate(key_arrays))
        return pair_keys


def _split_passages(bounds: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into passages of at most ``max_size`` shingles; return each passage's text ID and start offset."""
    passage_counts = -(-np.diff(bounds) // max_size)
    text_ids = lengths_to_segment_ids(passage_counts)
    return (
        text_ids,
        bounds[text_ids]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts) * max_size,
    )
