"""Extract word shape features, such as ``Xxxx`` or ``ddd-dd-dddd``, from each line for sequence labelling."""

import re
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import KeyLookupTable
from tillstar.llm.crf import SequenceBatch
from tillstar.llm.words import LOWER_CASE, Words, hash_spans, to_terminated_bytes

# Words that precede or appear within PII, grouped by cue type. All other words only get shape features.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra señor señora",
    "greeting": "dear sincerely regards signed attn",
    "name": "name named surname nom nombre",
    "street": "street st road rd avenue ave lane drive boulevard blvd",
    "phone": "phone telephone tel mobile cell fax call telefon téléphone teléfono",
    "identity": "ssn passport taxpayer security",
    "account": "iban account acct card konto compte cuenta",
    "birth": "born birth birthday dob geboren nacido",
    "month": "january february march april may june july august september october november december "
    "jan feb mar apr jun jul aug sep oct nov dec",
    "link": "is was on at me no number",
}
_CUE_GROUPS = [group for group, words in CUE_WORDS.items() for _ in words.split()]
_CUE_TABLE = KeyLookupTable(Words.of(pa.array(CUE_WORDS.values())).hashes())

# Map uppercase letters to X, other letters to x, digits to d and UTF-8 continuation bytes to c.
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"X" * 26 + b"x" * 26 + b"d" * 10 + b"c" * 64 + b"x" * 64,
)
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")
_MAX_SHAPE_LENGTH = 40
# Short shapes outside this pattern share one feature, so that unseen shapes still carry negative evidence.
_SIMPLE_SHAPE_PATTERN = re.compile(r"X?x?d?|Xx-Xx|XdXd|\(d\)|d([-./]d){1,3}")


@dataclass(frozen=True)
class ShapedWords:
    """Words, their spans with surrounding punctuation stripped, and one feature sequence per line."""

    words: Words
    core_starts: np.ndarray
    core_ends: np.ndarray
    line_bounds: np.ndarray
    sequences: SequenceBatch

    @classmethod
    def of(cls, texts: pa.Array) -> "ShapedWords":
        words = Words.of(texts, LOWER_CASE)
        raw = to_terminated_bytes(texts)[0]
        shape_bytes = raw.tobytes().translate(_SHAPE_TRANSLATION)
        shape_hashes = pa.array(
            hash_spans(np.frombuffer(shape_bytes, np.uint8), words.starts, words.ends)
        ).dictionary_encode()
        feature_set_ids = shape_hashes.indices.to_numpy().astype(np.int64)
        sample_indices = np.empty(len(shape_hashes.dictionary), np.int64)
        sample_indices[feature_set_ids] = np.arange(len(feature_set_ids))
        shapes = [
            shape_bytes[start:end].decode()
            for start, end in zip(
                words.starts[sample_indices], words.ends[sample_indices]
            )
        ]
        parsed_shapes = [
            (
                _extract_shape_features_cached(shape)
                if len(shape) <= _MAX_SHAPE_LENGTH
                else _extract_shape_features(shape)
            )
            for shape in shapes
        ]
        trim_lengths = np.array(
            [parsed[:2] for parsed in parsed_shapes], np.int64
        ).reshape(-1, 2)
        feature_sets = [parsed[2] for parsed in parsed_shapes]
        core_starts = words.starts + trim_lengths[:, 0][feature_set_ids]
        core_ends = words.ends - trim_lengths[:, 1][feature_set_ids]

        cue_positions, cue_ids = _CUE_TABLE.matches(
            hash_spans(words.data, core_starts, core_ends)
        )
        shape_cue_pairs, pair_indices = np.unique(
            feature_set_ids[cue_positions] * len(_CUE_GROUPS) + cue_ids,
            return_inverse=True,
        )
        feature_set_ids[cue_positions] = len(feature_sets) + pair_indices
        for shape_id, cue_id in zip(*np.divmod(shape_cue_pairs, len(_CUE_GROUPS))):
            feature_sets.append((*feature_sets[shape_id], f"cue={_CUE_GROUPS[cue_id]}"))

        line_bounds = np.unique(
            np.append(
                np.searchsorted(words.starts, np.flatnonzero(raw == ord("\n"))), 0
            )
        )
        return cls(
            words,
            core_starts,
            core_ends,
            line_bounds,
            SequenceBatch(feature_sets, feature_set_ids, line_bounds),
        )


def _extract_shape_features(shape: str) -> tuple[int, int, tuple[str, ...]]:
    """Return a word shape's leading and trailing punctuation lengths in bytes, and its features."""
    trimmed = shape.rstrip(string.punctuation) or shape
    if shape.startswith("(d") and shape[len(trimmed) :].startswith(")"):
        trimmed += ")"
    core = (
        trimmed.lstrip(
            _LEADING_PUNCTUATION if ")" in trimmed else _LEADING_PUNCTUATION + "("
        )
        or trimmed
    )
    char_shape = core.replace("c", "")
    short_shape = re.sub(r"(.)\1+", r"\1", char_shape)
    trailing_mark = shape[len(trimmed) :][:1]
    features = [
        "word",
        f"outline={short_shape if _SIMPLE_SHAPE_PATTERN.fullmatch(short_shape) else 'mixed'}",
        f"first={char_shape[:1] if char_shape[:1] in 'Xxd(' else 'other'}",
        f"mark={trailing_mark if trailing_mark in '.,:' else 'other'}",
    ]
    if "." in char_shape[1:].partition("@")[2]:
        features.append("mailbox")
    if (
        "d" in char_shape
        and "x" not in char_shape
        and len(char_shape) <= _MAX_SHAPE_LENGTH
    ):
        features += [f"shape={char_shape}", f"digits={min(char_shape.count('d'), 20)}"]
    return len(trimmed) - len(core), len(shape) - len(trimmed), tuple(features)


_extract_shape_features_cached = lru_cache(maxsize=1 << 15)(_extract_shape_features)
