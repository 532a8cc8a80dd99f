"""Vectorized word splitting, hashing and shingling that operate directly on UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)

SPACE = ord(" ")

# Byte translation tables that map every separator to a space. NORMALIZE_WHITESPACE splits on ASCII whitespace,
# LOWER_CASE also lowercases A-Z, and LOWER_CASE_NO_PUNCTUATION also splits on ASCII punctuation.
NORMALIZE_WHITESPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = NORMALIZE_WHITESPACE.lower()
LOWER_CASE_NO_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    In ``data``, text ``t`` begins at ``text_starts[t]`` and is followed by one separator.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = NORMALIZE_WHITESPACE
    ) -> "Words":
        """Split texts into words. Null texts produce no words."""
        raw, text_starts = to_terminated_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def code_points(self, text_index: int, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the text that contains them."""
        start, end = self.text_starts[text_index : text_index + 2]
        continuations = np.flatnonzero(self.data[start:end] & 0xC0 == 0x80)
        return offsets - start - np.searchsorted(continuations, offsets - start)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and word offsets that include the space."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask], lengths_to_bounds(self.ends - self.starts + 1)


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the newline-terminated texts and their offsets. Nulls count as empty."""
    return from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading spans of any length in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    positions = np.repeat(starts[long_spans], extra_blocks) + 8 * concat_ranges(
        np.ones_like(extra_blocks), extra_blocks
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], extra_blocks) - positions
    )
    hashes[long_spans] += segment_sums(
        tail_hashes, lengths_to_bounds(extra_blocks), np.uint64
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every full sliding window of ``width`` words."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = mix64(
            hashes[:-step] * GOLDEN_GAMMA + hashes[step:], seed=current_width
        )
    return hashes


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles in text order, and per-text offsets."""
    counts = np.maximum(words.counts - width + 1, 0)
    return hash_windows(words.hashes(), width)[
        concat_ranges(words.bounds[:-1], counts)
    ], lengths_to_bounds(counts)


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle of all its words, or none if it has no words.
    """
    hashes, word_counts = words.hashes(), words.counts
    window_hashes = np.zeros(len(hashes), np.uint64)
    window_hashes[: max(len(hashes) - width + 1, 0)] = hash_windows(hashes, width)
    for length in range(1, width):
        starts = words.bounds[:-1][word_counts == length]
        window_hashes[starts] = hash_windows(
            hashes[concat_ranges(starts, np.full(len(starts), length))], length
        )[::length]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingle_hashes = window_hashes[concat_ranges(words.bounds[:-1], shingle_counts)]
    bounds = lengths_to_bounds(shingle_counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingle_hashes[start:end].sort()
    distinct_mask = mark_run_starts(shingle_hashes)
    distinct_mask[bounds[:-1][shingle_counts > 0]] = True
    return shingle_hashes[distinct_mask], lengths_to_bounds(
        segment_sums(distinct_mask, bounds)
    )
