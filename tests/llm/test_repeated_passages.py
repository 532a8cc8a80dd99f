"""Tests comparing substring deduplication with a brute-force reference implementation."""

from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_data_dir, collect_sorted_rows
from tillstar.crosscheck import get_crosscheck_sql
from tillstar.llm import queries, repeated_passages
from tillstar.llm.repeated_passages import remove_repeated_passages


def brute_force_remove_passages(rows, window=50):
    def sliding_windows(doc_id, words):
        return (
            enumerate(zip(*(words[offset:] for offset in range(window))))
            if doc_id is not None
            else ()
        )

    rows, first_doc_ids, result = (
        [(doc_id, split_words(text)) for doc_id, text in sort_rows(rows)],
        {},
        [],
    )
    for doc_id, words in rows:
        starts = [
            start
            for start, passage in sliding_windows(doc_id, words)
            if first_doc_ids.setdefault(passage, doc_id) < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return sort_rows(result)


def test_removes_only_full_windows_seen_in_lower_doc_ids(spark):
    rng = Random(11)
    a = generate_random_words(rng, 50)
    b = generate_random_words(rng, 80)
    texts = [
        a + ["and"] + a,
        ["x", *a, "y"],
        a[:49],
        b[:60],
        b,
        b[30:],
        [a[0].upper(), *a[1:]],
    ]
    rows = [
        (doc_id, "\n\t "[doc_id % 3].join(text)) for doc_id, text in enumerate(texts)
    ]
    result = collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, rows))
    )
    assert result == brute_force_remove_passages(rows) and [
        row[2] for row in result
    ] == [0, 50, 0, 0, 60, 50, 0]


@pytest.mark.parametrize(("window", "vocabulary"), [(50, 5000), (9, 3)])
def test_finds_all_duplicates_with_skewed_minimizers_and_many_buckets(
    spark, many_partitions, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(repeated_passages, "_BUCKET_BYTES", 4000)
    rng = Random(12)
    passage = generate_random_words(rng, 130, vocabulary)
    texts = [
        generate_random_words(rng, rng.randrange(40), vocabulary)
        + apply_random_edits(rng, passage, rng.randrange(4), vocabulary=2)
        for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(1000), 400), map(" ".join, texts)))
    assert collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, rows), window)
    ) == brute_force_remove_passages(rows, window)


def test_super_kmers_pack_many_windows_and_omit_payload_for_duplicate_docs():
    text = " ".join(generate_random_words(Random(13), 5049))
    batch = pa.record_batch(
        {"doc_id": [2, 1], "text": [text, text], "text_hash": [0, 0]}
    )
    doc_ids, _, _, window_counts, _, payloads = repeated_passages._extract_super_kmers(
        50, 6, batch
    )
    assert window_counts.sum() == 10_000 and window_counts.mean() > 20
    assert [payload is None for payload in payloads] == (doc_ids == 2).tolist()


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (11, "again " * 60 + "é")]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df)
    ) == brute_force_remove_passages(rows)
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_substring_dedup_matches_crosscheck_sql_on_sample_documents(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        get_crosscheck_sql(queries.substring_dedup),
        data_dir,
    )
