"""Tests for PII patterns and the conditional random field (CRF). All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.crf import ChainCrf, SequenceBatch, forward_backward
from tillstar.llm.pii import PersonalDataTagger, mask_personal_data, with_pii_spans
from tillstar.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tillstar.llm.pii_patterns import pattern_spans
from tillstar.operators.frames import create_literal_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_sum = sum(
                digit + index % 2 * (digit - 9 * (digit > 4))
                for index, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é0", "@b.c", "1.", "255.", "256", "+49", "4242 ", "0000"]
        ),
        max_size=16,
    )
)
def test_linear_scan_matches_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_long_runs_are_scanned_in_linear_time():
    assert pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1") == []
    assert pattern_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 8, 9, 13])
    sequences = SequenceBatch(
        [("a",), ("b",), ("a", "new")], rng.integers(3, size=13), bounds
    )
    crf = ChainCrf(
        {"a": 0, "b": 1, "outside": 2},
        rng.normal(size=(5, 3, 3)),
        2 * rng.normal(size=(3, 3)),
    )
    scores = crf.scores(sequences)[np.argsort(sequences.order)]
    best_labels = []
    log_partition = 0
    marginals = np.zeros((13, 3))
    for start, end in zip(bounds, bounds[1:]):
        positions, paths = np.arange(start, end), [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ]
        path_weights = np.exp(
            [
                scores[positions, path].sum()
                + crf.transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        best_labels = [*best_labels, *paths[path_weights.argmax()]]
        log_partition = log_partition + np.log(path_weights.sum())
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
    assert crf.decode(sequences).tolist() == best_labels
    actual = forward_backward(crf.scores(sequences), crf.transitions, sequences)
    assert actual[0] == pytest.approx(log_partition) and actual[1] == pytest.approx(
        marginals[sequences.order]
    )


def test_precision_and_recall_on_holdout_examples(spark, tagger):
    holdout_rows = (
        generate_synthetic_examples(spark, 3200)
        .exceptAll(generate_synthetic_examples(spark))
        .collect()
    )
    expected = {
        (row_index, *span)
        for row_index, row in enumerate(holdout_rows)
        for span in row.spans
    }
    spans_per_row = tagger.tag(pa.array([row.text for row in holdout_rows]))
    predicted = {
        (row_index, *span)
        for row_index, spans in enumerate(spans_per_row)
        for span in spans
    }
    assert len(expected) == 600 and len(expected & predicted) > 0.9 * max(
        len(expected), len(predicted)
    )


def test_masks_pii_in_handwritten_sentences(spark, tagger):
    expected_by_input = {
        "Écrivez à ana@example.org or ask Dr. Ilse Varnok today.": "Écrivez à [EMAIL] or ask Dr. [NAME] today.",
        "She was born on 14 March 1982 and moved to 221 Quillon Street in May.": (
            "She was born on [BIRTH_DATE] and moved to [ADDRESS] in May."
        ),
        "Try (555) 010-4477, then +1 555 010 9999 or 10.0.0.1.": "Try [CONTACT], then [PHONE] or [IP].",
        "SSN: 000-12-3456\nPaid with 4242 4242 4242 4242": "SSN: [IDENTITY]\nPaid with [CARD]",
    }
    clean_texts = [
        "The Northern Railway Company opened 12 lines on 3 May 1901.",
        "See Apache License, Version 2.0, page 12.",
    ]
    masked_df = mask_personal_data(
        create_corpus_df(spark, enumerate([*expected_by_input, *clean_texts])), tagger
    )
    assert [text for _, text in collect_sorted_rows(masked_df)] == [
        *expected_by_input.values(),
        *clean_texts,
    ]


def test_learns_new_entity_type_from_custom_training_data(spark):
    rows = [
        (f"é badge ZX-{number} seen 1{number}", [("badge", 8, 14)])
        for number in range(100, 120)
    ]
    edge_case_rows = [
        (None, None),
        ("", []),
        ("plain", None),
        ("plain", [None, (None, 0, 5), ("badge", 2, None)]),
    ]
    training_df = create_literal_df(
        spark, rows + edge_case_rows, f"text string, spans {SPANS_SCHEMA}"
    )
    assert PersonalDataTagger.fit(training_df).tag(
        pa.array(["the pass QQ-777 was lost"])
    ) == [[("badge", 9, 15)]]
    assert PersonalDataTagger.fit(training_df.limit(0)).tag(pa.array(["QQ-777"])) == [
        []
    ]


def test_sample_pattern_spans_match_reference_and_plain_prose_is_not_tagged(spark):
    result = queries.personal_data(spark, get_data_dir("sf0.01")).join(
        read_sample_table(spark, "documents"), "doc_id"
    )
    for row in result.collect():
        spans = find_reference_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            [span[0] for span in spans].count(k) for k in PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in PATTERNS
        ] == span_strings
        assert not row.spans or re.search("[0-9@]", row.text)


def test_handles_edge_case_rows(spark, tagger):
    long_text = "é\n" * 700_000
    docs = with_conflicting_columns(
        create_corpus_df(
            spark, [*make_edge_case_rows(), (11, f"{long_text}1.2.3.4@example.org")]
        )
    )
    masked_df = mask_personal_data(docs, tagger)
    assert masked_df.columns == docs.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text") == sort_rows(
        [*make_edge_case_rows(), (11, f"{long_text}[EMAIL]")]
    )
    spans = with_pii_spans(docs, tagger).selectExpr("inline(personal_data.spans)")
    assert collect_sorted_rows(spans) == [
        ("email", 1_400_000, 1_400_019),
        ("ip", 1_400_000, 1_400_007),
    ]
    assert mask_personal_data(docs.limit(0), tagger).count() == 0
