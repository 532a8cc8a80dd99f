"""Detect and mask PII using validated regex matches and a conditional random field (CRF) over word shapes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import mark_run_starts
from tillstar.llm.crf import ChainCrf
from tillstar.llm.pii_examples import SPANS_SCHEMA
from tillstar.llm.pii_patterns import Span, pattern_spans
from tillstar.llm.tasks import Columns, apply_text_udf
from tillstar.llm.word_shapes import ShapedWords


@dataclass(frozen=True)
class PersonalDataTagger:
    """Sequence tagger that labels each word with a 1-based index into ``kinds``, or 0 for non-PII.

    Consecutive words of the same kind within a line form a span. A linear-chain CRF does not model span length, so
    it can mislabel long lists of capitalised words. Runs of more than ``longest_span`` words (twice the longest
    training span) are therefore discarded as false positives.
    """

    kinds: Sequence[str]
    field: ChainCrf
    longest_span: int

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = 20_000
    ) -> "PersonalDataTagger":
        """Train on sentences or lines with columns ``text`` and ``spans`` (kind, start, end), in code point offsets.

        At most ``max_examples`` rows are used, sampled by hash. Null texts and incomplete spans are ignored.
        """
        labelled_df = labelled_df.selectExpr(
            "text",
            "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans",
        )
        examples = (
            labelled_df.filter("text IS NOT NULL")
            .orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
            .toArrow()
        )
        features = ShapedWords.of(examples["text"].combine_chunks())
        annotations = [
            (text_idx, span)
            for text_idx, spans in enumerate(examples["spans"].to_pylist())
            for span in spans or ()
        ]
        kinds = sorted({span["kind"] for _, span in annotations})
        words = features.words
        labels = np.zeros(len(features.core_starts), np.int64)
        for text_idx, span in annotations:
            word_slice = slice(*words.bounds[text_idx : text_idx + 2])
            starts, ends = words.code_points(
                text_idx, np.array([words.starts[word_slice], words.ends[word_slice]])
            )
            labels[word_slice][(starts < span["end"]) & (ends > span["start"])] = (
                kinds.index(span["kind"]) + 1
            )
        first_word_idx, last_word_idx = _find_label_runs(labels, features.line_bounds)
        max_span_length = int((last_word_idx - first_word_idx + 1).max(initial=0))
        return cls(
            kinds,
            ChainCrf.fit(features.sequences, labels, len(kinds) + 1),
            2 * max_span_length,
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text, without regex matching."""
        features = ShapedWords.of(texts)
        labels = self.field.decode(features.sequences)
        runs = _find_label_runs(labels, features.line_bounds)
        first_word_idx, last_word_idx = runs[:, runs[1] - runs[0] < self.longest_span]
        offsets = np.column_stack(
            [features.core_starts[first_word_idx], features.core_ends[last_word_idx]]
        )

        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        run_bounds = np.searchsorted(first_word_idx, features.words.bounds)
        for text_idx in np.flatnonzero(np.diff(run_bounds)):
            run_slice = slice(*run_bounds[text_idx : text_idx + 2])
            char_offsets = features.words.code_points(
                text_idx, offsets[run_slice]
            ).tolist()
            spans_by_text[text_idx] = [
                Span(self.kinds[label - 1], *bounds)
                for label, bounds in zip(
                    labels[first_word_idx[run_slice]], char_offsets
                )
            ]
        return spans_by_text

    def find(self, texts: pa.Array) -> Columns:
        """Return two columns: each text's regex spans, and its merged regex and CRF spans."""
        regex_spans = [pattern_spans(text) for text in texts.to_pylist()]
        return regex_spans, [
            _merge_spans(*spans) for spans in zip(regex_spans, self.tag(texts))
        ]

    def mask(self, texts: pa.Array) -> Columns:
        """Return each text with PII masked, or null if it has none, to avoid sending unchanged text back to the JVM."""
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, self.find(texts)[1])
            ]
        ]


def with_pii_spans(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Add or replace the ``personal_data`` struct, with the ``pattern_spans`` and all ``spans`` of the full ``text``.

    Spans use end-exclusive code point offsets and are sorted by start. Regex spans are always kept; a CRF span is
    added unless they fully cover it. Rows are processed independently, without a shuffle. Null text yields empty lists.
    """
    spans_col = apply_text_udf(
        docs.sparkSession,
        tagger.find,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )
    return docs.withColumn("personal_data", spans_col)


def mask_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. No rows are dropped. Texts without PII, null texts and all other
    columns are unchanged.
    """
    return docs.withColumn(
        "text",
        F.coalesce(
            apply_text_udf(docs.sparkSession, tagger.mask, "text string")["text"],
            "text",
        ),
    )


def _find_label_runs(labels: np.ndarray, line_bounds: np.ndarray) -> np.ndarray:
    """Return the first and last word indices of each run of the same non-zero label within a line."""
    is_run_start = mark_run_starts(labels)
    is_run_start[line_bounds[:-1]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(labels))
    tagged_runs = np.flatnonzero(labels[bounds[:-1]])
    return np.array([bounds[tagged_runs], bounds[tagged_runs + 1] - 1])


def _merge_spans(regex_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
    if not regex_spans or not crf_spans:
        return regex_spans or crf_spans
    covered = np.zeros(max(span.end for span in regex_spans + crf_spans), bool)
    for span in regex_spans:
        covered[span.start : span.end] = True
    extra_spans = [
        span for span in crf_spans if not covered[span.start : span.end].all()
    ]
    return sorted(regex_spans + extra_spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
