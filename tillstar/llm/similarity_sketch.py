"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH band keys derived from the sketches."""

import numpy as np

from tillstar.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_segment_ids

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def compute_similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute one sketch of ``sketch_size`` coordinates per set.

    Two sketches match at a coordinate with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from the earliest
    round that hit it. A set is finished once all its bins are filled, which takes one round for a large set.
    The first ``sketch_size`` rounds choose bins at random; round ``sketch_size + b`` assigns every element to bin
    ``b``, so no bin of a non-empty set stays empty. The number of matching coordinates satisfies Chernoff bounds
    for any set size.
    """
    if not 0 < 2 * sketch_size < 1 << 64 - _VALUE_BITS:
        raise ValueError(f"a sketch cannot have {sketch_size} coordinates")
    set_sizes = np.diff(bounds)
    sketches = np.full((len(set_sizes), sketch_size), _EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = lengths_to_segment_ids(set_sizes) * sketch_size
    for round_index in range(2 * sketch_size):
        if not len(active_sets):
            break
        hashes = mix64(elements, round_index)
        bins = (
            ((hashes >> np.uint64(32)).view(np.int64) * sketch_size) >> 32
            if round_index < sketch_size
            else round_index - sketch_size
        )
        values = hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            keep_mask = np.repeat(has_empty_bins, set_sizes[active_sets])
            elements = elements[keep_mask]
            row_offsets = row_offsets[keep_mask]
            active_sets = active_sets[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each sketch to a 64-bit LSH key, seeded by band index so that keys differ across bands."""
    coordinates = sketches.reshape(
        len(sketches), num_bands, sketches.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(coordinates.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + coordinates[:, :, row])
    return keys.view(np.int64)
