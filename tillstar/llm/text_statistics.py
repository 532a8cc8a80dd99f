"""Per-document character, word and line statistics for quality filtering in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)
from tillstar.llm.words import LOWER_CASE, Words, to_terminated_bytes, hash_windows

# Every non-ASCII character counts as a letter, detected by its UTF-8 leading byte.
_CHARACTER_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CHARACTER_FLAGS = {
    name: bytes(byte in members for byte in range(256))
    for name, members in _CHARACTER_CLASSES.items()
}
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)
_HASH_BITS = 44

STATISTICS = (
    *_CHARACTER_CLASSES,
    "words",
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per entry in ``STATISTICS``. Ratios with a zero denominator are 0, so empty text is all zeros."""
    text_bytes, byte_bounds = to_terminated_bytes(texts)
    words = Words.of(texts, LOWER_CASE)
    hashes = words.hashes()
    statistics = {
        **_compute_character_statistics(text_bytes, byte_bounds),
        **_compute_word_statistics(words, hashes),
        **_compute_line_statistics(
            words, hashes, np.flatnonzero(text_bytes == ord("\n"))
        ),
    }
    return [statistics[name].astype(np.float64) for name in STATISTICS]


def _compute_character_statistics(
    text_bytes: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    char_counts = np.maximum(
        segment_sums(text_bytes & 0xC0 != 0x80, bounds, np.int32) - 1, 1
    )
    content = text_bytes.tobytes()
    return {
        name: segment_sums(
            np.frombuffer(content.translate(flags), np.uint8), bounds, np.int32
        )
        / char_counts
        for name, flags in _CHARACTER_FLAGS.items()
    }


def _compute_word_statistics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    word_counts = words.counts
    lengths = words.ends - words.starts

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(word_counts, 1)

    is_letter = np.frombuffer(_CHARACTER_FLAGS["letter_share"], bool)
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigram_hashes = hash_windows(hashes, 3)[
        concat_ranges(words.bounds[:-1], trigram_counts)
    ]
    repeated_share, top_share = _compute_repetition_ratios(hashes, word_counts)
    mean_length = mean_per_text(lengths)
    return {
        "words": word_counts,
        "mean_word_bytes": mean_length,
        "word_bytes_deviation": np.sqrt(
            np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean_per_text((lengths == 2) | (lengths == 3)),
        "long_word_share": mean_per_text(lengths > 20),
        "non_letter_word_share": mean_per_text(~is_letter[words.data[words.starts]]),
        "stutter_share": mean_per_text(
            ~mark_run_starts(hashes, lengths_to_segment_ids(word_counts))
        ),
        "top_word_share": top_share,
        "repeated_word_share": repeated_share,
        "repeated_trigram_share": _compute_repetition_ratios(
            trigram_hashes, trigram_counts
        )[0],
    }


def _compute_line_statistics(
    words: Words, hashes: np.ndarray, newline_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring blank lines."""
    line_bounds = np.unique(
        np.append(np.searchsorted(words.starts, newline_offsets), 0)
    )
    text_bounds = np.searchsorted(line_bounds, words.bounds)
    line_counts = np.diff(text_bounds)
    line_lengths = np.diff(line_bounds)
    word_positions = concat_ranges(np.zeros_like(line_lengths), line_lengths).view(
        np.uint64
    )
    line_hashes = segment_sums(
        mix64(hashes + word_positions * GOLDEN_GAMMA), line_bounds, np.uint64
    )
    has_terminal_punctuation = np.isin(
        words.data[words.ends[line_bounds[1:] - 1] - 1], _SENTENCE_ENDS
    )
    return {
        "words_per_line": words.counts / np.maximum(line_counts, 1),
        "finished_line_share": segment_sums(has_terminal_punctuation, text_bounds)
        / np.maximum(line_counts, 1),
        "repeated_line_share": _compute_repetition_ratios(line_hashes, line_counts)[0],
    }


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of hashes that duplicate an earlier one and the most frequent hash's fraction."""
    keys = np.sort(
        lengths_to_segment_ids(counts) << _HASH_BITS
        | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )
    run_starts = np.flatnonzero(mark_run_starts(keys))
    text_indices = keys[run_starts] >> _HASH_BITS
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(run_starts, append=len(keys)))
    return (counts - np.bincount(text_indices, minlength=len(counts))) / np.maximum(
        counts, 1
    ), max_counts / np.maximum(counts, 1)
