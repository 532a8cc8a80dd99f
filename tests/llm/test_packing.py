"""Tests for best-fit decreasing packing, checked against a linear search, and round trips through packed sequences."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTE_BPE, encode_with_reference
from tests.support import get_data_dir, collect_sorted_rows
from tests.traffic import traffic
from tillstar.llm import queries
from tillstar.llm.packing import (
    WindowCapacityTree,
    pack_documents,
    build_padded_sequences,
)
from tillstar.llm.tokens import get_tokenizer_path


def compute_expected_chunks(rows, window):
    encoded = [
        (doc_id, np.array(encode_with_reference(text, BYTE_BPE, 0), "<u4"))
        for doc_id, text in rows
    ]
    chunks = [
        (doc_id, i, ids[i : i + window], len(ids))
        for doc_id, ids in encoded
        for i in range(0, len(ids), window)
    ]
    return sort_rows(
        (doc_id, start, len(chunk), zlib.crc32(chunk), doc_tokens)
        for doc_id, start, chunk, doc_tokens in chunks
    )


def get_sequence_lengths(chunks_df, window):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit in the window."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] and offset + length <= window
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_capacity_tree_selects_best_fit_window(window):
    rng = Random(window)
    tree = WindowCapacityTree(window)
    remaining_capacity = []
    for length in [rng.randint(1, window) for _ in range(600)]:
        best_fit = min(
            (capacity for capacity in remaining_capacity if capacity >= length),
            default=None,
        )
        window_index, offset = tree.place(length)
        if best_fit is None:
            assert (window_index, offset) == (len(remaining_capacity), 0)
            remaining_capacity.append(window)
        else:
            assert remaining_capacity[window_index] == best_fit == window - offset
        remaining_capacity[window_index] -= length


def test_packs_sample_documents_losslessly_with_little_padding(spark):
    chunks_df = queries.best_fit_packing(spark, get_data_dir("sf0.01"))
    docs = collect_sorted_rows(read_sample_table(spark, "documents"), "doc_id", "text")
    assert collect_sorted_rows(
        chunks_df.drop("sequence_id", "offset")
    ) == compute_expected_chunks(docs, 1024)
    assert np.mean(get_sequence_lengths(chunks_df, 1024)) > 0.99 * 1024


def test_sequences_are_disjoint_across_groups_and_independent_of_partitioning(
    spark, many_partitions
):
    docs = read_sample_table(spark, "documents", "sf0.001")
    baseline_df, repartitioned_df = (
        pack_documents(df, get_tokenizer_path(BYTE_BPE), 0, 256, documents_per_group=9)
        for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(
        repartitioned_df
    ) and get_sequence_lengths(baseline_df, 256)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = create_corpus_df(
        spark, [(1, " a" * 10), (2, " b" * 8), (3, " c" * 7), (4, " d" * 2)]
    )
    sequences = build_padded_sequences(
        pack_documents(docs, get_tokenizer_path(BYTE_BPE), 0, 16), pad_id=258, window=16
    )
    a, b, c, d, _ = encode_with_reference(" a b c d", BYTE_BPE)
    assert [
        (np.frombuffer(ids, "<u4").tolist(), *rest)
        for _, ids, *rest in collect_sorted_rows(sequences)
    ] == [
        ([a] * 10 + [0, d, d, 0, 258, 258], 14, [1, 4], [0, 11]),
        ([b] * 8 + [0] + [258] * 7, 9, [2], [0]),
        ([c] * 7 + [0], 8, [3], [0]),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    chunks_df = pack_documents(docs, get_tokenizer_path(BYTE_BPE), 0)
    actual_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids)", "doc_tokens"
    )
    assert collect_sorted_rows(actual_df) == compute_expected_chunks(
        make_edge_case_rows(), 1024
    ) and get_sequence_lengths(chunks_df, 1024)
    assert pack_documents(docs.limit(0), get_tokenizer_path(BYTE_BPE), 0).count() == 0


def test_single_partition_input_is_tokenized_in_parallel(spark):
    docs = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' a', int(id % 50)) AS text"
    )
    chunks_df = pack_documents(
        docs, get_tokenizer_path(BYTE_BPE), 0, 32, documents_per_group=40
    )
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(
            chunks_df.selectExpr(
                "doc_id", "start", "length", "crc32(ids)", "doc_tokens"
            )
        )
    assert actual == compute_expected_chunks(collect_sorted_rows(docs), 32)
    assert metrics["shuffling_tasks"] >= min(10, spark.sparkContext.defaultParallelism)
