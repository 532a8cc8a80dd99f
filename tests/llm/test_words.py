"""Tests that vectorized word splitting and hashing match a word-by-word reference."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tillstar.llm.arrays import KeyLookupTable, slice_by_weight
from tillstar.llm.words import Words, build_shingle_sets

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é \n\t\u00a0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@example([["a"] * count for count in range(7)])
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=6))
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts):
    hashes, offsets = build_shingle_sets(
        Words.of(pa.array(map(" ".join, texts), pa.string())), 5
    )
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, min(len(text), 1)))}
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 99 + "b",
        "a" * 100,
    ]
    assert len(set(Words.of(pa.array(texts)).hashes())) == 4


def test_element_over_weight_limit_gets_its_own_slice():
    assert list(slice_by_weight(np.array([1, 2, 9, 1]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_key_lookup_table_returns_all_matching_pairs():
    probe_indices, key_indices = KeyLookupTable(np.array([7, 3, 7], np.uint64)).matches(
        np.array([3, 7 + 2**40, 7], np.uint64)
    )
    assert list(zip(probe_indices, key_indices)) == [(0, 1), (2, 0), (2, 2)]
