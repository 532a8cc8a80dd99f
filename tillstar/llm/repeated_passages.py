"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013), applied at the word level.

A window's minimiser is the smallest hash among its word n-grams. Identical windows have the same minimiser, and
adjacent windows usually share one, so a run of about twenty windows (a super-k-mer) is shuffled as one compressed
string to its minimiser's bucket, where duplicate windows are found by sorting.

Buckets are range-partitioned on (minimiser, doc_id), so a hot minimiser is spread over as many tasks as it needs.
Only a bucket's first and last minimiser can span multiple buckets. The first occurrences of their windows are
compared in a second shuffle, partitioned by a 128-bit digest of the window. That shuffle is not skewed, because a
bucket emits each window for only one document.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_bounds,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)
from tillstar.llm.tasks import Columns, documents, map_groups, map_slices, stored_steps
from tillstar.llm.words import Words, hash_windows
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

# A run of consecutive windows: doc ID, text hash (distinguishes rows sharing an ID), first window index, window count.
_RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
_RUN_SCHEMA = "doc_id long, text_hash long, start int, windows int"
_CANDIDATE_DTYPE = np.dtype([("digest", "<u8", 2), ("run", _RUN_DTYPE)])
_BUCKET_BYTES = 2 << 20


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 50, minimiser_words: int = 6
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalisation; windows are matched against the original
    input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces)
    for each row. Null text is treated as empty. Repeats within a single ID are kept, and rows with a null ID are
    excluded from matching.
    """
    spark = docs_df.sparkSession
    docs_df = documents(docs_df).withColumn("text_hash", F.xxhash64("text"))
    with stored_steps(spark) as persist_result:
        extract_runs = partial(
            _extract_super_kmers, window, min(minimiser_words, window)
        )
        runs_df = map_slices(
            docs_df.dropna(subset="doc_id"),
            extract_runs,
            f"{_RUN_SCHEMA}, minimiser long, packed binary",
        )
        sort_keys = ["minimiser", "doc_id", "text_hash"]
        bucketed_df = runs_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        find_repeats = partial(
            _find_repeated_windows,
            window,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        bucket_results_df = materialize(
            map_slices(
                bucketed_df,
                find_repeats,
                "venue long, records binary",
                "packed",
                _BUCKET_BYTES,
            )
        )

        local_repeats_df = map_slices(
            bucket_results_df.filter("venue IS NULL"),
            _unpack_runs,
            _RUN_SCHEMA,
            "records",
        )
        cross_bucket_repeats_df = map_groups(
            bucket_results_df.filter("venue IS NOT NULL"),
            ["venue"],
            _resolve_candidates,
            _RUN_SCHEMA,
        )
        repeats = local_repeats_df.union(cross_bucket_repeats_df).groupBy(
            "doc_id", "text_hash"
        )
        repeats = persist_result(
            repeats.agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
        )
    joined_df = skew_join(docs_df, repeats, ["doc_id", "text_hash"], "left")
    return map_slices(
        joined_df,
        partial(_remove_repeated_runs, window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_super_kmers(
    window: int, minimiser_words: int, batch: pa.RecordBatch
) -> Columns:
    """Extract runs of windows sharing a minimiser. Runs also in the batch under a smaller ID get a null payload."""
    words = Words.of(batch["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    positions, row_indices = concat_ranges(
        words.bounds[:-1], window_counts
    ), lengths_to_segment_ids(window_counts)
    minimisers = _sliding_minima(
        hash_windows(words.hashes(), minimiser_words), window - minimiser_words + 1
    )[positions]
    run_starts = np.flatnonzero(mark_run_starts(row_indices, minimisers))
    run_lengths, positions, row_indices = (
        np.diff(run_starts, append=len(positions)),
        positions[run_starts],
        row_indices[run_starts],
    )

    text_bytes, offsets = words.single_spaced()
    content = text_bytes.tobytes()
    run_texts = [
        content[start:end]
        for start, end in zip(
            offsets[positions].tolist(),
            offsets[positions + run_lengths + window - 1].tolist(),
        )
    ]
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    duplicate_mask = _occurs_in_earlier_doc(
        pa.array(run_texts, pa.large_binary()).dictionary_encode().indices.to_numpy(),
        doc_ids,
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        None if is_duplicate else compress(run_text)
        for run_text, is_duplicate in zip(run_texts, duplicate_mask.tolist())
    ]
    starts = positions - words.bounds[row_indices]
    return (
        doc_ids,
        batch["text_hash"].take(row_indices),
        starts,
        run_lengths,
        minimisers[run_starts].view(np.int64),
        payloads,
    )


def _occurs_in_earlier_doc(class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose equivalence class also occurs under a smaller document ID."""
    min_doc_ids = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return doc_ids > min_doc_ids[class_ids]


def _assign_window_classes(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Assign class IDs by prefix doubling, so that two windows share an ID if and only if they are identical."""
    class_ids = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        class_ids = np.unique(
            class_ids[:-step] << 32 | class_ids[step:], return_inverse=True
        )[1]
        prefix_length = prefix_length + step
    return class_ids


def _find_repeated_windows(
    window: int, num_partitions: int, bucket: pa.RecordBatch
) -> Columns:
    """Return confirmed duplicate runs (null ``venue``) and cross-bucket candidates (``venue`` is the shuffle key)."""
    runs = np.rec.fromarrays(
        [bucket[name].to_numpy() for name in _RUN_DTYPE.names], dtype=_RUN_DTYPE
    )
    minimisers = bucket["minimiser"].to_numpy()
    has_payload = bucket["packed"].is_valid().to_numpy(zero_copy_only=False)
    group_ids = np.cumsum(mark_run_starts(minimisers))
    is_shared = (
        np.bincount(group_ids, mark_run_starts(group_ids, runs["doc_id"]))[group_ids]
        > 1
    )
    is_boundary = (minimisers == minimisers[0]) | (minimisers == minimisers[-1])
    selected_indices = np.flatnonzero(has_payload & (is_shared | is_boundary))

    decompress = zstandard.ZstdDecompressor().decompress
    words = Words.of(
        pa.array(
            map(decompress, bucket["packed"].take(selected_indices).to_pylist()),
            pa.binary(),
        )
    )
    text_bytes, offsets = words.single_spaced()
    window_counts = runs["windows"][selected_indices].astype(np.int64)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    run_indices = np.repeat(selected_indices, window_counts)
    window_records = runs[run_indices]
    window_records["start"], window_records["windows"] = (
        concat_ranges(runs["start"][selected_indices], window_counts),
        1,
    )
    class_ids = _assign_window_classes(
        to_binary_array(text_bytes, offsets).dictionary_encode().indices.to_numpy(),
        window,
    )[positions]
    is_duplicate = _occurs_in_earlier_doc(class_ids, window_records["doc_id"])

    is_candidate = ~is_duplicate & is_boundary[run_indices]
    spans = zip(
        offsets[positions[is_candidate]].tolist(),
        offsets[positions[is_candidate] + window].tolist(),
    )
    digests = b"".join(
        blake2b(text_bytes[start:end], digest_size=16).digest() for start, end in spans
    )
    candidates = np.empty(is_candidate.sum(), _CANDIDATE_DTYPE)
    candidates["digest"], candidates["run"] = (
        np.frombuffer(digests, "<u8").reshape(-1, 2),
        window_records[is_candidate],
    )
    candidates = candidates[
        np.argsort(candidates["digest"][:, 0] % np.uint64(num_partitions))
    ]
    partition_ids, partition_starts = np.unique(
        candidates["digest"][:, 0] % np.uint64(num_partitions), return_index=True
    )

    duplicate_runs = (
        runs[~has_payload].tobytes()
        + _merge_adjacent_windows(window_records[is_duplicate]).tobytes()
    )
    return [None, *partition_ids.tolist()], [
        duplicate_runs,
        *(part.tobytes() for part in np.split(candidates, partition_starts)[1:]),
    ]


def _merge_adjacent_windows(window_records: np.ndarray) -> np.ndarray:
    """Merge consecutive single-window records into runs."""
    run_keys = window_records["start"] - np.arange(len(window_records))
    run_starts = np.flatnonzero(
        mark_run_starts(window_records["doc_id"], window_records["text_hash"], run_keys)
    )
    runs = window_records[run_starts]
    runs["windows"] = np.diff(run_starts, append=len(window_records))
    return runs


def _unpack_runs(batch: pa.RecordBatch) -> Columns:
    runs = from_binary_array(batch["records"], _RUN_DTYPE)[0]
    return [runs[name].copy() for name in _RUN_DTYPE.names]


def _resolve_candidates(venue: pa.Table) -> Columns:
    candidates = np.concatenate(
        [
            from_binary_array(chunk, _CANDIDATE_DTYPE)[0]
            for chunk in venue["records"].chunks
        ]
    )
    candidates = candidates[np.lexsort(candidates["digest"].T)]
    duplicates = candidates["run"][
        _occurs_in_earlier_doc(
            np.cumsum(mark_run_starts(*candidates["digest"].T)),
            candidates["run"]["doc_id"],
        )
    ]
    return [duplicates[name].copy() for name in _RUN_DTYPE.names]


def _remove_repeated_runs(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    repeats = batch["repeats"]
    runs = repeats.flatten()
    starts = (
        words.bounds[
            lengths_to_segment_ids(repeats.value_lengths().fill_null(0).to_numpy())
        ]
        + runs.field("start").to_numpy()
    )
    ends = starts + runs.field("windows").to_numpy() + window - 1
    size = len(words.starts) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )

    text_bytes, offsets = words.single_spaced()
    lengths = np.diff(offsets)
    texts = to_binary_array(
        text_bytes[np.repeat(keep_mask, lengths)],
        lengths_to_bounds(lengths * keep_mask)[words.bounds],
    ).view(pa.string())
    return (
        batch["doc_id"],
        words.counts,
        segment_sums(~keep_mask, words.bounds),
        pc.ascii_rtrim(texts, " "),
    )
