"""Tokenize documents, caching token ids so that each distinct word is encoded only once per worker."""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from tillstar.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)
from tillstar.llm.tasks import slice_by_bytes

_FRAGMENTS_PER_CALL = 4000
# Cache capacity. A full cache uses about 130 MB.
_REMEMBERED_FRAGMENTS = 2_000_000
_KEY_BYTES = 24

# Normalizer and pre-tokenizer configs for which the split points used below are token boundaries in any context.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_CONFIGS = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_WHITESPACE_MASK = _build_byte_mask(b" \n")
# Visible ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_MASK = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_ALPHANUMERIC_MASK = _build_byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_type(tokenizer_json: str, end_id: int) -> str:
    """Return the smallest little-endian unsigned dtype that fits every token id and ``end_id``."""
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else "<u4"


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, flattened token ids and document offsets for each chunk of a few megabytes."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            yield batch["doc_id"][chunk], *_get_cached_encoder(tokenizer_json).encode(
                batch["text"][chunk], end_id
            )


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_json: str) -> "Encoder":
    """Return the per-process encoder for a tokenizer, so that its token cache is reused across tasks."""
    return Encoder(tokenizer_json)


class Encoder:
    """A faster, caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split before the whitespace that precedes a word, and between a word and its trailing punctuation.
    Each distinct fragment is encoded once, and repeats are served from a bounded cache. A text is encoded unsplit
    if it contains an added token, or if the tokenizer's tokens might span these split points.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._wordwise = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _WORD_SPLIT_CONFIGS and not any(
            token["normalized"] for token in config["added_tokens"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _TokenCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 32-bit token ids, with ``end_id`` after each text, and per-text offsets. Nulls count as empty."""
        texts = texts.fill_null("")
        data, text_bounds = from_binary_array(texts)
        split_points = self._cuts(texts, data, text_bounds)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        starts = encoded.offsets.to_numpy().take(indices)
        lengths = encoded.value_lengths().to_numpy().take(indices)
        bounds = lengths_to_bounds(lengths)[np.searchsorted(split_points, text_bounds)]
        ids = np.insert(
            encoded.values.to_numpy()[concat_ranges(starts, lengths)],
            bounds[1:],
            end_id,
        )
        return ids, bounds + np.arange(len(bounds))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._wordwise and len(data):
            raw = data.tobytes()
            is_whitespace, is_visible, is_alphanumeric, is_punctuation = (
                np.frombuffer(raw.translate(mask), bool)
                for mask in (
                    _WHITESPACE_MASK,
                    _VISIBLE_MASK,
                    _ALPHANUMERIC_MASK,
                    _PUNCTUATION_MASK,
                )
            )
            split_mask[:-2] = is_whitespace[:-1] & is_visible[1:]
            # Do not split at a text's trailing whitespace: the word after it belongs to the next text.
            split_mask[text_bounds - 1] = False
            split_mask[1:-1] |= is_alphanumeric[:-1] & is_punctuation[1:]
            for token in self._added_tokens:
                if token.encode() in raw:
                    for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                        split_mask[
                            text_bounds[text_index] : text_bounds[text_index + 1]
                        ] = False
        split_mask[text_bounds] = True
        return np.flatnonzero(split_mask)

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct fragment, encoding only the cache misses."""
        if self._memory.is_full:
            self._memory = _TokenCache()
        keys = _TokenCache.keys_of(fragments)
        is_hit, cached_ids = self._memory.recall(keys)
        miss_indices = np.flatnonzero(~is_hit)
        id_chunks = [cached_ids]
        for start in range(0, len(miss_indices), _FRAGMENTS_PER_CALL):
            batch_indices = miss_indices[start : start + _FRAGMENTS_PER_CALL]
            texts = [
                fragment.decode(errors="replace")
                for fragment in fragments.take(batch_indices).to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], cached_ids.type)
            )
            self._memory.store(keys[batch_indices], id_chunks[-1])
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([np.flatnonzero(is_hit), miss_indices]))
        )


class _TokenCache:
    """A cache of token ids for short fragments, backed by fixed-size arrays that use a third of a dict's memory.

    A key holds the fragment's bytes and length. It hashes to a single slot, which points to the last row stored there.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(4 * _REMEMBERED_FRAGMENTS, np.int32)
        self._keys = np.zeros((_REMEMBERED_FRAGMENTS, _KEY_BYTES // 8), np.uint64)
        self._bounds = np.zeros(_REMEMBERED_FRAGMENTS + 1, np.int32)
        self._ids = np.zeros(6 * _REMEMBERED_FRAGMENTS, np.uint32)
        # Unused slots point to row 0, which is reserved for the empty fragment.
        self._rows, self.is_full = 1, False

    @staticmethod
    def keys_of(fragments: pa.Array) -> np.ndarray:
        data, bounds = from_binary_array(fragments)
        lengths = np.minimum(np.diff(bounds), _KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            bounds[:-1]
        ]
        keys *= np.arange(_KEY_BYTES) < lengths[:, None]
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            reduce(lambda acc, part: mix64(acc + part), keys.T, 0) % len(self._slots)
        ).view(np.int64)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Look up keys and return a mask of cache hits and the token ids of those hits."""
        rows = self._slots[self._slots_of(keys)]
        is_hit = (self._keys.take(rows, axis=0) == keys).all(axis=1)
        starts = self._bounds[rows[is_hit]]
        lengths = self._bounds[rows[is_hit] + 1] - starts
        return is_hit, pa.ListArray.from_arrays(
            lengths_to_bounds(lengths), self._ids[concat_ranges(starts, lengths)]
        )

    def store(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        """Cache the fragments that fit in a key without truncation, unless that would exceed the capacity."""
        fits_in_key = keys.view(np.uint8)[:, -1] < _KEY_BYTES
        keys = keys[fits_in_key]
        ids = ids.filter(fits_in_key)
        start, end = self._rows, self._rows + len(keys)
        bounds = self._bounds[start] + lengths_to_bounds(ids.value_lengths().to_numpy())
        if end > len(self._keys) or bounds[-1] > len(self._ids):
            self.is_full = True
            return
        self._keys[start:end], self._bounds[start : end + 1], self._rows = (
            keys,
            bounds,
            end,
        )
        self._ids[bounds[0] : bounds[-1]] = ids.flatten().to_numpy()
        self._slots[self._slots_of(keys)] = np.arange(start, end)
