"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa, Condie and Ganesan, 2005)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    to_binary_array,
    concat_ranges,
    rank_within_runs,
    mark_run_starts,
    slice_by_weight,
)
from tillstar.llm.tasks import Columns, map_groups
from tillstar.sources.scratch import materialize

_SIGNATURE_BITS = 48
# Vectors with more dimensions count as multiple rows when sizing shards, to keep memory per task constant.
_DIMENSIONS_PER_ROW = 256
_VECTORS_PER_STEP = 256
_VALUES_PER_STEP = 1 << 21
_MATCH_DTYPE = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 96,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every vector is indexed. The index is hash-partitioned by
    id into shards of about ``shard_rows`` vectors, so duplicate vectors cannot cause skew, and queries are sent to
    every shard in blocks of the same size. The first pass scores only the longest prefix matches. Its k-th best
    score across all shards bounds how far the second pass ascends, so shards with no close vector exit early.

    Each true neighbour is found with probability at least ``recall`` for any data distribution; more clustered data
    needs fewer candidates. Scores are exact, and ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. A query matches only vectors with the same dimension and a different id. Duplicate vector ids are
    returned once with their best score; duplicate query ids are deduplicated to their smallest vector.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    weighted_row_count = F.sum(F.ceil(F.size("embedding") / _DIMENSIONS_PER_ROW))
    num_shards, num_blocks = (
        math.ceil((df.agg(weighted_row_count).first()[0] or 1) / shard_rows)
        for df in (vectors, queries)
    )
    index_df = vectors.selectExpr(
        "*",
        "false AS asks",
        f"pmod(hash(vec_id), {num_shards}) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )

    def search_shards(query_df: DataFrame, recall: float | None) -> DataFrame:
        partition_exprs = [
            f"pmod(hash(vec_id), {num_blocks}) AS block",
            f"explode(sequence(0, {num_shards - 1})) AS shard",
        ]
        combined_df = index_df.unionByName(
            query_df.selectExpr("*", "true AS asks", *partition_exprs),
            allowMissingColumns=True,
        )
        return map_groups(
            combined_df.withColumn("dimensions", F.size("embedding")),
            ["shard", "block", "dimensions"],
            partial(_search_shard, k=k, recall=recall, trees=trees),
            "query_id long, vec_id long, score double",
        )

    first_pass_df = materialize(
        _select_top_k(
            search_shards(queries.withColumn("to_beat", F.lit(-math.inf)), None), k
        )
    )
    thresholds_df = first_pass_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS to_beat"
    )
    second_pass_df = search_shards(
        queries.join(thresholds_df, "vec_id", "left").fillna({"to_beat": -math.inf}),
        recall,
    )
    matches_df = (
        second_pass_df.union(first_pass_df.drop("rank"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_k(matches_df, k)


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _search_shard(rows: pa.Table, k: int, recall: float | None, trees: int) -> Columns:
    ids, vectors = _unpack_vectors(rows, pc.invert(rows["asks"]))
    query_ids, queries = _unpack_vectors(rows, rows["asks"])
    if not len(ids) or not len(query_ids):
        return [], [], []

    # Keep the k + 1 smallest ids per distinct vector: ties go to the smaller id, and one may be the query's own.
    vector_codes = (
        to_binary_array(vectors, np.arange(len(ids) + 1) * vectors.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, vector_codes))
    order = order[mark_run_starts(vector_codes[order], ids[order])]
    order = order[rank_within_runs(vector_codes[order]) <= k]

    forest = PrefixForest(ids[order], vectors[order], trees)
    batches = [
        slice(start, start + _VECTORS_PER_STEP)
        for start in range(0, len(queries), _VECTORS_PER_STEP)
    ]
    thresholds = rows["to_beat"].filter(rows["asks"]).to_numpy()
    matches = np.concatenate(
        [
            forest.search(
                query_ids[batch], queries[batch], thresholds[batch], k, recall
            )
            for batch in batches
        ]
    )
    return matches["query"], matches["id"], matches["score"]


def _unpack_vectors(
    rows: pa.Table, mask: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of the rows selected by ``mask``.

    Each vector is scaled by a power of two, which keeps its squares in range without changing cosine similarity.
    """
    dimensions = rows["dimensions"][0].as_py()
    rows = rows.filter(mask)
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return rows["vec_id"].to_numpy(), np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


class PrefixForest:
    """LSH Forest index in which each tree is a sorted array of 48-bit random-hyperplane signatures.

    Signatures are prefixed with their tree index, so all trees share one array and a subtree is a contiguous range.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        self._norms = np.sqrt(_rowwise_dot(vectors, vectors))
        self._planes = np.random.default_rng(0).standard_normal(
            (vectors.shape[1], trees * _SIGNATURE_BITS), np.float32
        )
        batch_starts = range(0, len(vectors), _VECTORS_PER_STEP)
        signatures = np.concatenate(
            [
                self._hash(vectors[start : start + _VECTORS_PER_STEP])
                for start in batch_starts
            ]
        ).T
        order = np.argsort(signatures, axis=1)
        self._strings = np.take_along_axis(signatures, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()
        self.comparisons = 0

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        sign_bits = (vectors.astype(np.float32) @ self._planes > 0).reshape(
            len(vectors), self._trees, _SIGNATURE_BITS
        )
        packed = np.zeros((len(vectors), self._trees, 8), np.uint8)
        packed[:, :, : _SIGNATURE_BITS // 8] = np.packbits(sign_bits, axis=2)
        return packed.view("<u8")[:, :, 0] | np.arange(
            self._trees, dtype=np.uint64
        ) << np.uint64(_SIGNATURE_BITS)

    def _descend(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each signature's insertion point and the length of its longest prefix match in its tree."""
        positions = np.searchsorted(self._strings, signatures)
        prev_xor, next_xor = (
            self._strings.take(positions + offset, mode="clip") ^ signatures
            for offset in (-1, 0)
        )
        return (
            positions,
            _SIGNATURE_BITS
            - np.frexp(np.minimum(prev_xor, next_xor).astype(np.float64))[1],
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        recall: float | None,
    ) -> np.ndarray:
        """Descend each tree to the longest prefix match, then ascend all trees synchronously, collecting candidates.

        A query stops ascending once a vector at its k-th best score, or at its score in ``thresholds``, would have
        shared a prefix of the current length in some tree with probability ``recall`` (Aumüller, Christiani, Pagh
        and Vesterli, 2019). If ``recall`` is None, it stops once it has as many candidates as there are trees.
        """
        signatures = self._hash(queries)
        norms = np.sqrt(_rowwise_dot(queries, queries))
        low, depths = self._descend(signatures)
        high = low.copy()
        active = np.ones(len(queries), bool)
        seen = np.zeros(len(queries) * len(self._ids), bool)
        top_k = np.empty(0, _MATCH_DTYPE)
        thresholds = thresholds.copy()

        for level in range(int(depths.max()), -1, -1):
            active_idx = np.nonzero(active[:, None] & (depths >= level))
            suffix_mask = np.uint64((1 << _SIGNATURE_BITS - level) - 1)
            new_low = np.searchsorted(
                self._strings, signatures[active_idx] & ~suffix_mask
            )
            new_high = np.searchsorted(
                self._strings, signatures[active_idx] | suffix_mask, "right"
            )
            range_query_idx = np.tile(active_idx[0], 2)
            starts = np.concatenate([new_low, high[active_idx]])
            counts = np.concatenate(
                [low[active_idx] - new_low, new_high - high[active_idx]]
            )
            low[active_idx], high[active_idx] = new_low, new_high

            for batch in slice_by_weight(counts, _VALUES_PER_STEP // queries.shape[1]):
                rows = self._rows[concat_ranges(starts[batch], counts[batch])]
                pairs = (
                    np.repeat(range_query_idx[batch], counts[batch]) * len(self._ids)
                    + rows
                )
                pairs = np.sort(pairs[~seen[pairs]])
                seen[pairs] = True
                query_idx, row_idx = np.divmod(
                    pairs[mark_run_starts(pairs)], len(self._ids)
                )
                scores = _rowwise_dot(queries[query_idx], self._vectors[row_idx]) / (
                    norms[query_idx] * self._norms[row_idx]
                )
                self.comparisons += len(scores)
                matches = np.rec.fromarrays(
                    [query_idx, self._ids[row_idx], scores], dtype=_MATCH_DTYPE
                )
                is_eligible = (scores >= thresholds[query_idx]) & (
                    self._ids[row_idx] != query_ids[query_idx]
                )
                top_k = _select_best_matches(
                    np.concatenate([top_k, matches[is_eligible]]), k
                )
                kth_best = top_k[rank_within_runs(top_k["query"]) == k - 1]
                thresholds[kth_best["query"]] = kth_best["score"]

            if recall is None:
                active &= (high - low).sum(axis=1) < self._trees
            else:
                collision_prob = 1 - np.arccos(np.clip(thresholds, -1, 1)) / np.pi
                active &= (1 - collision_prob**level) ** self._trees > 1 - recall
            if not active.any():
                break
        top_k["query"] = query_ids[top_k["query"]]
        return top_k


def _select_best_matches(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` matches per query, deduplicated by id and sorted by descending score."""
    matches = matches[np.lexsort((-matches["score"], matches["id"], matches["query"]))]
    matches = matches[mark_run_starts(matches["query"], matches["id"])]
    matches = matches[np.lexsort((-matches["score"], matches["query"]))]
    return matches[rank_within_runs(matches["query"]) < k]
