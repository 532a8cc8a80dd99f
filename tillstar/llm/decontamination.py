"""Benchmark decontamination: find documents that contain all or most of a benchmark item."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.containment import ContainmentIndex
from tillstar.llm.tasks import Columns, apply_text_udf, make_unique_column_name
from tillstar.llm.words import LOWER_CASE_NO_PUNCTUATION, Words
from tillstar.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id long, containment double>>"
# Approximate MinHash table size per item. Its shingles take roughly as many bytes as its text.
_BYTES_PER_ITEM = 1500


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "benchmark_matches",
    shingle_words: int = 5,
    threshold: float = 0.5,
    min_item_words: int = 3,
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Add or replace column ``name`` with the sorted (``item_id``, ``containment``) matches for each ``text``.

    Containment is the exact fraction of an item's distinct word shingles that occur anywhere in the text, ignoring
    ASCII case and punctuation. Items at or above ``threshold`` are reported. An item shorter than one shingle must
    match in full; items with null text or fewer than ``min_item_words`` words are uninformative and never match.
    Items are deduplicated, and ``item_id`` may be null. Each row of ``docs`` is matched on its text alone; null or
    empty text yields an empty array.

    The corpus is not shuffled. The benchmark (``item_id``, ``text``) is split by estimated size into shards of about
    ``index_bytes``, which are broadcast. Each additional shard costs one more pass over the corpus.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    estimated_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    n_shards = max(1, math.ceil(estimated_bytes / index_bytes))

    docs = docs.withColumn(name, F.array().cast(_MATCHES_SCHEMA))
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        indexes = spark.sparkContext.broadcast(
            _build_indexes(shard_items, shingle_words, threshold, min_item_words)
        )
        matches = apply_text_udf(
            spark, partial(_search_indexes, indexes), f"matches {_MATCHES_SCHEMA}"
        )["matches"]
        docs = (materialize(docs) if shard else docs).withColumn(
            name, F.sort_array(F.concat(name, matches))
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop rows that ``with_benchmark_matches`` matches under the given options, leaving the rest unchanged."""
    temp_col = make_unique_column_name(docs, "benchmark_matches")
    return (
        with_benchmark_matches(docs, benchmark, temp_col, **match_options)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _build_indexes(
    items: pa.Table, shingle_words: int, threshold: float, min_item_words: int
) -> list[tuple[list[int | None], ContainmentIndex]]:
    """Build one (item IDs, containment index) pair for each shingle width the items require."""
    texts = items["text"].combine_chunks()
    word_counts = Words.of(texts, LOWER_CASE_NO_PUNCTUATION).counts
    widths = np.where(
        word_counts >= min_item_words, np.minimum(word_counts, shingle_words), 0
    )
    return [
        (
            items["item_id"].filter(widths == width).to_pylist(),
            ContainmentIndex(texts.filter(widths == width), int(width), threshold),
        )
        for width in np.unique(widths[widths > 0])
    ]


def _search_indexes(indexes: Broadcast, texts: pa.Array) -> Columns:
    words = Words.of(texts, LOWER_CASE_NO_PUNCTUATION)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for item_ids, index in indexes.value:
        for text_idx, item_indices, scores in index.search(words):
            matches[text_idx] += [
                (item_ids[idx], score)
                for idx, score in zip(item_indices.tolist(), scores.tolist())
            ]
    return [matches]
