"""License detection: find text spans that match a license template and report their template coverage."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import KeyLookupTable
from tillstar.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tillstar.llm.patience import Pair, patience_alignment
from tillstar.llm.tasks import Columns, apply_text_udf
from tillstar.llm.words import LOWER_CASE_NO_PUNCTUATION, Words

_MATCHES_SCHEMA = (
    "licenses array<struct<license string, coverage double, start long, end long>>"
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace the ``licenses`` column with all license matches in ``text``, ordered by position.

    Each entry has the ``license``, the ``coverage`` (the fraction of template words matched in order by patience
    alignment, ignoring ASCII case and punctuation) and the ``start`` and ``end`` offsets in code points.
    Words may be deleted, substituted or inserted, as long as the span is at most 50% longer than the template.
    Overlapping matches are resolved by highest score (matched minus unmatched words), then by template order.

    Rows are scanned independently, without a shuffle. Null or empty text yields an empty array.
    """
    scanner = LicenseScanner(templates, min_coverage)
    return docs.withColumn(
        "licenses",
        apply_text_udf(docs.sparkSession, scanner.scan, _MATCHES_SCHEMA)["licenses"],
    )


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[int]
    tally: Counter
    required: set[int]
    needed: int


class _Match(NamedTuple):
    demerit: int
    wording: int
    stretch: int
    first: int
    last: int
    coverage: float


class LicenseScanner:
    """Finds licenses by aligning templates only around their anchor words.

    If a match may omit at most k template words, it must contain at least one of any k + 1 of them. The anchor is
    the template's longest required word; a template without required words uses its k + 1 longest words.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._wordings: list[_CompiledTemplate] = []
        self._cues: list[tuple[int, int]] = []
        for template_idx, template in enumerate(templates):
            tokens = Words.of(
                pa.array([template.text, template.required]), LOWER_CASE_NO_PUNCTUATION
            )
            words, required = (
                part.tolist() for part in np.split(tokens.hashes(), tokens.bounds[1:2])
            )
            if not words or not set(required) <= set(words):
                raise ValueError(
                    f"a template of {template.license} has no words, or lacks one that it requires"
                )
            min_words = max(1, math.ceil(round(min_coverage * len(words), 9)))
            by_length = np.argsort(
                (tokens.starts - tokens.ends)[: len(words)], kind="stable"
            ).tolist()
            required_word = next(
                (words[pos] for pos in by_length if words[pos] in required), None
            )
            anchors = [
                pos for pos in by_length if words[pos] == required_word
            ] or by_length[: len(words) - min_words + 1]
            self._cues += [(template_idx, pos) for pos in anchors]
            self._wordings.append(
                _CompiledTemplate(
                    template.license, words, Counter(words), set(required), min_words
                )
            )
        self._cue_table = KeyLookupTable(
            np.array(
                [self._wordings[idx].words[pos] for idx, pos in self._cues], np.uint64
            )
        )

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, LOWER_CASE_NO_PUNCTUATION)
        matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.starts), bool)
        for match in sorted(set(self._matches(words))):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                matches_by_text[words.texts_of(match.first)].append(match)
        return [
            [
                self._entries(words, idx, matches) if matches else []
                for idx, matches in enumerate(matches_by_text)
            ]
        ]

    def _entries(
        self, words: Words, text_idx: int, matches: list[_Match]
    ) -> list[tuple]:
        matches.sort(key=lambda match: match.first)
        spans = words.code_points(
            text_idx,
            np.array([(words.starts[m.first], words.ends[m.last]) for m in matches]),
        )
        return [
            (self._wordings[m.wording].license, m.coverage, *span)
            for m, span in zip(matches, spans.tolist())
        ]

    def _matches(self, words: Words) -> Iterator[_Match]:
        hashes = words.hashes()
        positions, anchors = self._cue_table.matches(hashes)
        candidates = {
            (self._cues[anchor][0], text_idx, pos - self._cues[anchor][1])
            for pos, anchor, text_idx in zip(
                positions.tolist(), anchors.tolist(), words.texts_of(positions).tolist()
            )
        }
        for template_idx, text_idx, expected_start in candidates:
            template = self._wordings[template_idx]
            size = len(template.words)
            # The unpadded window excludes adjacent notices; the padded one allows for insertions.
            for padding in (0, max(3, size // 2)):
                start = max(expected_start - padding, int(words.bounds[text_idx]))
                window = hashes[
                    start : min(
                        expected_start + size + padding, words.bounds[text_idx + 1]
                    )
                ].tolist()
                if pairs := _align_template(window, template):
                    first = start + pairs[0][0]
                    last = start + pairs[-1][0]
                    yield _Match(
                        size - 2 * len(pairs),
                        template_idx,
                        last - first,
                        first,
                        last,
                        len(pairs) / size,
                    )
                if len(pairs) == size:
                    break


def _align_template(window: list[int], template: _CompiledTemplate) -> list[Pair]:
    """Return the aligned position pairs, or an empty list if coverage is too low or a required word is missing."""
    if (
        sum(template.tally[word] for word in template.tally.keys() & window)
        < template.needed
    ):
        return []
    pairs = patience_alignment(window, template.words)
    is_match = len(pairs) >= template.needed and template.required <= {
        window[pos] for pos, _ in pairs
    }
    return pairs if is_match else []
