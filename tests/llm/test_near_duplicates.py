"""Tests for similarity sketches, intersection sizes and near-duplicate groups, checked against brute force."""

from itertools import combinations
from random import Random

import numpy as np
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
from tillstar.llm import near_duplicates, queries
from tillstar.llm.arrays import lengths_to_bounds, mix64
from tillstar.llm.linking import compute_intersection_sizes, find_local_components
from tillstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillstar.llm.similarity_sketch import compute_similarity_sketches


def brute_force_duplicate_groups(rows):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if group_ids[a] != group_ids[b] and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_rows():
    """Return copies near the similarity threshold, a chain of overlapping texts, and short texts sharing a passage."""
    rng = Random(5)
    base = generate_random_words(rng, 120)
    chain_words = generate_random_words(rng, 700)
    passage = generate_random_words(rng, 60)
    texts = [
        apply_random_edits(rng, base, rng.randint(1, 6), vocabulary=3)
        for _ in range(200)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 600, 12)]
    texts += [
        passage + generate_random_words(rng, rng.randint(7, 16)) for _ in range(100)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts + texts[:20])))


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    elements = mix64(np.arange(300 * union, dtype=np.uint64)).reshape(300, union)
    superset_sketches, subset_sketches = (
        compute_similarity_sketches(
            elements[:, :size].ravel(), lengths_to_bounds(np.full(300, size)), 160
        )
        for size in (union, union * 3 // 4)
    )
    estimates = (superset_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(
        0.75, abs=0.007
    ) and estimates.std() < 1.1 * np.sqrt(0.75 * 0.25 / 160)


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(501, dtype=np.uint64))
    batch_sketches = compute_similarity_sketches(elements, np.array([0, 1, 1, 501]), 64)
    assert (
        batch_sketches[0]
        == compute_similarity_sketches(elements[:1], np.array([0, 1]), 64)
    ).all()
    assert (
        batch_sketches[2]
        == compute_similarity_sketches(elements[1:], np.array([0, 500]), 64)
    ).all()


def test_intersection_sizes_count_frequent_and_rare_elements():
    rng = Random(6)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(4000), 40)} for _ in range(150)
    ]
    left, right = (
        pa.array(map(list, side), pa.list_(pa.int64()))
        for side in (sets[:80], sets[80:])
    )
    assert compute_intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[80:]] for a in sets[:80]
    ]


def test_long_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(5000) - 7
    assert set(find_local_components(chain[:-1], chain[1:])[1]) == {-7}


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingles_per_block=3000, links_per_task=10)],
)
def test_groups_match_brute_force_with_skewed_buckets(spark, similarity):
    rows = make_near_duplicate_rows()
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_corpus_df(spark, rows), similarity)
    ) == brute_force_duplicate_groups(rows)


def test_frequent_passage_and_large_group_skip_block_comparison(spark, monkeypatch):
    rng = Random(7)
    original_fn = near_duplicates._meetings
    row_counts = []

    def record_row_count(*args):
        row_counts.append((result := original_fn(*args)).count())
        return result

    monkeypatch.setattr(near_duplicates, "_meetings", record_row_count)
    base = generate_random_words(rng, 200)
    passage = generate_random_words(rng, 80)
    texts = [apply_random_edits(rng, base, 2) for _ in range(2000)] + [
        passage + generate_random_words(rng, 20) for _ in range(2000)
    ]
    groups = find_near_duplicate_groups(
        create_corpus_df(spark, enumerate(map(" ".join, texts)))
    )
    assert groups.filter("kept").count() == 2001 and row_counts == [0]


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    words = generate_random_words(Random(8), 104)
    other_words = generate_random_words(Random(9), 104)
    boundary_texts = [
        " ".join(text) for text in (words, words[:79], other_words, other_words[:78])
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*boundary_texts, "ONE\n", "one two", "one  TWO", "É", "é", ""], 20),
        (22, ""),
        (23, ""),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    result = collect_sorted_rows(find_near_duplicate_groups(docs))
    assert result == brute_force_duplicate_groups(rows)
    assert [row[2] for row in result if row[1]][-10:-1] == [
        20,
        20,
        22,
        23,
        4,
        25,
        25,
        27,
        28,
    ]
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (None, "a b"),
        (None, None),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (3, None),
        (4, "z"),
        (4, "y"),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (4, "y"),
    ]


def test_sample_near_duplicates_match_crosscheck_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        get_crosscheck_sql(queries.near_duplicates),
        data_dir,
    )
