"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024), splitting only oversized ones."""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_bounds,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillstar.llm.tasks import Columns, slice_by_bytes, documents, map_partitions
from tillstar.llm.tokens import encode_batches, id_type

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 1024,
    documents_per_group: int = 10_000,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the ids into sequences of at most ``window`` tokens.

    Only documents longer than the window are split, into full-window chunks and a remainder. The result has one
    row per chunk: ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``, its ``ids`` as
    little-endian unsigned 32-bit integers, and its assigned ``sequence_id`` and ``offset``.

    Chunks are hash-partitioned into groups of about ``documents_per_group`` documents, and each group is packed
    independently in a streaming pass. Sequence ids are unique and deterministic, but not consecutive. Every row is
    treated as a document, even if its id is null or duplicated, and null text is treated as empty.
    """
    spark = docs.sparkSession
    docs, num_docs = _repartition_if_skewed(documents(docs), documents_per_group)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = id_type(tokenizer_json, end_id)
    num_groups = max(1, math.ceil(num_docs / documents_per_group))
    chunk_partition = partial(
        _encode_and_chunk,
        spark.sparkContext.broadcast(tokenizer_json),
        end_id,
        window,
        dtype,
    )
    chunks = (
        map_partitions(docs, chunk_partition, _CHUNK_SCHEMA)
        .withColumn(
            "group",
            F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_groups)).cast("int"),
        )
        .repartitionById(
            min(num_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            "group",
        )
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_partitions(
        chunks,
        partial(_place, window, num_groups, dtype),
        f"{_CHUNK_SCHEMA}, sequence_id long, offset long",
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, window: int = 1024
) -> DataFrame:
    """Assemble packed chunks into one row per ``sequence_id``.

    Each row has ``ids``, ``n_tokens`` before padding, and the ``doc_ids`` and ``offsets`` of its chunks.
    A sequence is padded to ``window`` tokens, unless its length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    return sequences.selectExpr(
        "sequence_id",
        f"concat(aggregate(pieces.ids, binary(''), (so_far, more) -> concat(so_far, more)), {padding_expr}) AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


class WindowCapacityTree:
    """Segment tree that indexes partially filled windows by remaining capacity, with one leaf per capacity.

    Each node stores the largest available capacity in its subtree, so a best-fit lookup takes O(log window) time
    regardless of the number of open windows.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_capacity: list[list[int]] = [[] for _ in range(window + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or a new one if none fits, and return the window id and offset."""
        if self._largest[1] < length:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._largest[2 * node] < length)
            capacity = node - self._leaves
            window_id = self._by_capacity[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_capacity[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._by_capacity[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def _repartition_if_skewed(
    docs: DataFrame, documents_per_task: int
) -> tuple[DataFrame, int]:
    """Return the documents and their count, repartitioning if one partition far exceeds the per-core average.

    This skew occurs when most documents are in a few large row groups or compressed files that a scan cannot split.
    """
    partition_counts = docs.groupBy(F.spark_partition_id()).count()
    num_docs, max_partition_rows = partition_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if max_partition_rows > max(documents_per_task, 1.5 * num_docs / num_cores):
        docs = docs.repartition(
            num_cores * math.ceil(num_docs / documents_per_task / num_cores),
            "doc_id",
            "text",
        )
    return docs, num_docs


def _encode_and_chunk(
    tokenizer_json: Broadcast,
    end_id: int,
    window: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for doc_ids, ids, bounds in encode_batches(batches, tokenizer_json.value, end_id):
        doc_lengths = np.diff(bounds)
        chunk_counts = -(-doc_lengths // window)
        doc_idx = lengths_to_segment_ids(chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
        yield doc_ids.take(doc_idx), starts, lengths, doc_lengths[
            doc_idx
        ], to_binary_array(ids.astype(dtype), lengths_to_bounds(lengths))


def _place(
    window: int, num_groups: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_group, capacity_tree = None, None
    for chunks in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["ids"])
    ):
        sequence_ids, offsets = [], []
        for group, length in zip(
            chunks["group"].to_pylist(), chunks["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                capacity_tree = WindowCapacityTree(window)
            window_id, offset = capacity_tree.place(length)
            sequence_ids.append(window_id * num_groups + group)
            offsets.append(offset)
        ids, bounds = from_binary_array(chunks["ids"], dtype)
        yield *chunks.columns[:4], to_binary_array(
            ids.astype("<u4"), bounds
        ), sequence_ids, offsets
