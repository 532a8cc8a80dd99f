"""Tests for patience alignment and license detection. The text surrounding the license notices is synthetic."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tillstar.llm.licenses import LicenseScanner, with_licenses
from tillstar.llm.patience import longest_increasing_subsequence, patience_alignment

LETTERS_STRATEGY = st.text("abcdefg", max_size=14)


def scan(*texts, templates=STANDARD_TEMPLATES):
    return LicenseScanner(templates, 0.8).scan(pa.array(texts))[0]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(LETTERS_STRATEGY, LETTERS_STRATEGY)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


def test_repeated_word_becomes_anchor_when_unique_within_gap():
    assert patience_alignment("A.x.B.x.C", "A-x-B-x-C") == [
        (index, index) for index in range(0, 9, 2)
    ]


def test_each_template_matches_its_own_license_with_full_coverage():
    rng = Random(4)
    texts = [
        " ".join(
            [
                *generate_random_words(rng, 30),
                "the",
                text,
                *generate_random_words(rng, 30),
            ]
        )
        for _, text, _ in STANDARD_TEMPLATES
    ]
    actual = [[match[:2] for match in matches] for matches in scan(*texts)]
    assert actual == [[(template.license, 1.0)] for template in STANDARD_TEMPLATES]


def test_coverage_is_fraction_of_template_words_matched():
    words = [f"term{i}" for i in range(20)]
    templates = [LicenseTemplate("Own", " ".join(words))]
    edited_words = [
        "café",
        *words[:4],
        "new",
        "words",
        *words[4:9],
        "changed",
        *words[10:15],
        *words[17:],
    ]
    texts = [
        " ".join(edited_words),
        " ".join(words[:15]),
        " ".join(words[::-1]),
        " far apart indeed ".join(words),
    ]
    assert scan(*texts, templates=templates) == [
        [("Own", 17 / 20, 5, len(texts[0]))],
        [],
        [],
        [],
    ]


def test_detects_adjacent_notices_and_ignores_near_misses():
    notices = (
        "Released under the MIT License. " * 3
        + "ALL RIGHTS RESERVED. Licensed under CC BY-NC-SA 4.0"
    )
    matches, *other_matches = scan(
        notices,
        "under the Acme Public License, version 3",
        "all the rights",
        "mit der License",
    )
    assert [match[0] for match in matches] == [
        "MIT",
        "MIT",
        "MIT",
        "All-Rights-Reserved",
        "CC-BY-NC-SA-4.0",
    ]
    assert other_matches == [[], [], []]
    with pytest.raises(ValueError, match="no words"):
        scan("", templates=[LicenseTemplate("Blank", "...")])


def test_sample_license_scan_covers_substring_matches(spark):
    license_by_notice = {
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    rows = (
        queries.license_scan(spark, get_data_dir("sf0.01"))
        .join(read_sample_table(spark, "documents"), "doc_id")
        .collect()
    )
    expected = {
        (row.doc_id, name)
        for row in rows
        for notice, name in license_by_notice.items()
        if notice in row.text
    }
    actual = {(row.doc_id, match.license) for row in rows for match in row.matches}
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_corpus_df(
            spark,
            [*make_edge_case_rows(), (11, "é " * 900_000 + "All rights reserved.")],
        )
    )
    scanned_df = with_licenses(docs)
    assert (
        scanned_df.filter("size(licenses) = 0").count() == len(make_edge_case_rows())
        and scanned_df.columns == docs.columns
    )
    assert collect_sorted_rows(scanned_df.selectExpr("inline(licenses)")) == [
        ("All-Rights-Reserved", 1.0, 1_800_000, 1_800_019)
    ]
    assert with_licenses(docs.limit(0)).count() == 0
