"""Exact set intersection sizes and connected components of document graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import lengths_to_bounds, concat_ranges, slice_by_weight
from tillstar.llm.tasks import Columns, map_partitions
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

# One multiplication in a matrix product is about this many times cheaper than counting a pair individually.
_MATMUL_SPEEDUP = 512
_COLUMNS_PER_MATMUL = 1024
_PAIRS_PER_STEP = 1 << 20


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the exact intersection size for every pair of a left set and a right set.

    Frequent elements are counted with matrix multiplication and rare ones with an inverted index.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    elements = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    frequencies = [
        np.bincount(side, minlength=len(encoded.dictionary)) for side in elements
    ]
    offsets = [lengths_to_bounds(counts) for counts in frequencies]
    postings = [
        sets.value_parent_indices().to_numpy()[np.argsort(side)]
        for sets, side in zip((left, right), elements)
    ]

    def get_postings(
        side: int, element_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = frequencies[side][element_ids]
        return postings[side][
            concat_ranges(offsets[side][element_ids], counts)
        ], np.repeat(np.arange(len(element_ids)), counts)

    overlaps = np.zeros((len(left), len(right)), np.int32)
    pair_counts = frequencies[0] * frequencies[1]
    is_frequent = pair_counts * _MATMUL_SPEEDUP > overlaps.size
    frequent_ids = np.flatnonzero(is_frequent)
    rare_ids = np.flatnonzero(~is_frequent & (pair_counts > 0))
    for start in range(0, len(frequent_ids), _COLUMNS_PER_MATMUL):
        element_ids = frequent_ids[start : start + _COLUMNS_PER_MATMUL]
        incidence = [
            np.zeros((n_sets, len(element_ids)), np.float32)
            for n_sets in overlaps.shape
        ]
        for side, matrix in enumerate(incidence):
            matrix[get_postings(side, element_ids)] = 1
        overlaps += (incidence[0] @ incidence[1].T).astype(np.int32)
    for chunk in slice_by_weight(pair_counts[rare_ids], _PAIRS_PER_STEP):
        rows, positions = get_postings(0, rare_ids[chunk])
        columns, row_positions = get_postings(1, rare_ids[chunk][positions])
        np.add.at(
            overlaps.reshape(-1),
            rows[row_positions] * len(right) + columns,
            np.int32(1),
        )
    return overlaps


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (``src``, ``dst``) and the minimum node ID in each node's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def find_connected_components(edges: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Label each ``doc_id`` in the edges (``a``, ``b``) with the minimum reachable ID as its ``component``.

    Graphs with at most ``max_edges_per_task`` edges are solved in one task; larger ones use distributed contraction.
    """
    edges = materialize(edges.filter("a != b"))
    if edges.count() <= max_edges_per_task:
        return materialize(
            map_partitions(
                edges.coalesce(1),
                _resolve_partition_components,
                "doc_id long, component long",
            )
        )
    labels = connected_components(edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return materialize(
        skew_join(labels, min_ids, "component").selectExpr(
            "node AS doc_id", "smallest AS component"
        )
    )


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
