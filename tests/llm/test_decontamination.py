"""Tests for benchmark containment search, checked against brute force. All benchmark items are synthetic."""

import re
import string
from random import Random

from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.decontamination import drop_contaminated, with_benchmark_matches
from tillstar.operators.frames import create_literal_df


def create_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def matches(docs, benchmark, **kwargs):
    return collect_sorted_rows(
        with_benchmark_matches(docs, benchmark, **kwargs).selectExpr(
            "doc_id", "inline(benchmark_matches)"
        )
    )


def brute_force_matches(docs, items):
    def extract_shingles(text):
        words = (
            re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
            .encode()
            .lower()
            .split()
        )
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = [(item_id, extract_shingles(text)) for item_id, text in items]
    docs = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    containment_scores = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
    ]
    return sort_rows(row for row in containment_scores if row[2] >= 0.5)


def test_exact_edited_truncated_and_split_items_match_brute_force(spark):
    rng = Random(10)
    items = [
        generate_random_words(rng, size)
        for size in (5, 6, 7, 9, 12, 13, 20, 21, 36, 37, 60, 300)
        for _ in range(3)
    ]
    texts = []
    for item in items:
        midpoint = len(item) // 2
        split_item = item[:midpoint] + generate_random_words(rng, 900) + item[midpoint:]
        for variant in (
            item,
            apply_random_edits(rng, item, len(item) // 9),
            item[: midpoint + 2],
            item[midpoint - 1 :],
            split_item,
        ):
            texts.append(
                generate_random_words(rng, rng.choice([0, 3, 4000]))
                + variant
                + generate_random_words(rng, rng.choice([0, 50]))
            )
    docs, items = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))
    expected = brute_force_matches(docs, items)
    assert 0.5 in {row[2] for row in expected} and len(expected) < len(docs)
    assert (
        matches(create_corpus_df(spark, docs), create_benchmark_df(spark, items))
        == expected
    )
    assert (
        matches(
            create_corpus_df(spark, docs),
            create_benchmark_df(spark, items),
            index_bytes=7000,
        )
        == expected
    )


def test_sample_contamination_matches_brute_force_without_shuffle(spark):
    docs = collect_sorted_rows(read_sample_table(spark, "documents"), "doc_id", "text")
    expected = brute_force_matches(
        docs, collect_sorted_rows(read_sample_table(spark, "benchmark"))
    )
    result = queries.benchmark_contamination(spark, get_data_dir("sf0.01"))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    actual = [
        (row.doc_id, int(i))
        for row in result.collect()
        if row.contaminated
        for i in row.item_ids.split(",")
    ]
    assert (
        expected
        and sorted(actual) == [row[:2] for row in expected]
        and result.count() == len(docs)
    )


def test_handles_edge_case_rows(spark):
    question = "What is the capital of Freedonia?"
    rows = [
        (None, f'Quiz: "{question.upper()}"'),
        (20, "so " * 700_000 + "red green, blue"),
        (21, "red green x blue"),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_rows() + rows)
    )
    items = [
        (1, question),
        (1, question),
        (None, "red green blue"),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "again " * 9),
    ]
    benchmark = with_conflicting_columns(create_benchmark_df(spark, items))
    assert matches(docs, benchmark) == [(None, 1, 1.0), (10, 5, 1.0), (20, None, 1.0)]
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and clean_df.filter("benchmark_matches = 'extra'").count() == docs.count() - 3
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
