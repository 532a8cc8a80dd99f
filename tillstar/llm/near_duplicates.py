"""Near-duplicate detection: fast similarity sketches, LSH banding, and exact verification on full shingle sets.

No step enumerates all pairs in a bucket, so a duplicate cluster or a frequently quoted passage can safely span a
large fraction of the corpus:

1. Documents with identical shingle sets are linked to one representative, and only representatives are compared.
2. Representatives with the same band key share a bucket, and each is verified against the bucket's pivot.
3. Buckets that still span multiple components are pruned by prefix filtering on the rarest shingles, which loses
   no edges. The remaining candidates are verified against each other in blocks of bounded size.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.linking import (
    find_connected_components,
    compute_intersection_sizes,
    find_local_components,
)
from tillstar.llm.similarity_sketch import (
    compute_band_keys,
    compute_similarity_sketches,
)
from tillstar.llm.tasks import (
    Columns,
    column_named,
    documents,
    map_groups,
    map_slices,
    stored_steps,
)
from tillstar.llm.words import LOWER_CASE, Words, build_shingle_sets
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

_DOCUMENTS_PER_BLOCK = 1500
_SMALL_DOCUMENT_COUNT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    With 40 bands of 4, the LSH false negative probability is below 3 in 10 million for a pair at 75% similarity and
    below 1 in a billion at 80%. The last two settings only limit per-task memory and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    shingles_per_block: int = 500_000
    links_per_task: int = 1_000_000

    def links(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the Jaccard threshold. Accepts arrays or columns of longs."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle yields one shingle. Null
    text or text without words has no shingles and never matches. Rows with the same ID share one component and the
    edges of all their texts. Rows with a null ID never match, have a null component and are marked as kept.
    """
    docs = documents(docs)
    with stored_steps(docs.sparkSession) as persist_result:
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        sketches = materialize(
            map_slices(docs, partial(_sketch_batch, similarity), schema)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("a"),
            F.max("doc_id").alias("last"),
            F.first("buckets").alias("buckets"),
        )
        exact_duplicates = skew_join(
            valid_sketches,
            representatives.filter("a < last").select("digest", "a"),
            "digest",
        )

        members = _find_candidate_buckets(
            materialize(representatives.selectExpr("a AS doc_id", "buckets"))
        )
        candidates = skew_join(
            docs, members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        shingle_sets = map_slices(
            candidates,
            partial(_shingle_batch, similarity),
            "doc_id long, shingles array<long>",
        )
        shingle_sets = materialize(shingle_sets.filter("size(shingles) > 0"))
        pivot_components = find_connected_components(
            _find_pivot_edges(members, shingle_sets, similarity),
            similarity.links_per_task,
        )
        remaining_edges = _find_remaining_edges(
            _find_unresolved_candidates(members, pivot_components, shingle_sets),
            similarity,
        )

        edges = (
            exact_duplicates.selectExpr("a", "doc_id AS b")
            .union(pivot_components)
            .union(remaining_edges)
        )
        labeled_docs = skew_join(
            sketches,
            find_connected_components(edges, similarity.links_per_task),
            "doc_id",
            "left",
        )
        return persist_result(
            labeled_docs.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, doc_id) AS component_id",
                "component IS NULL OR component = doc_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group: the one with the smallest ID, then the smallest text."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    tied_ids = materialize(duplicate_ids.filter("kept").select("doc_id"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(*map(column_named, docs.columns)).alias("row"),
    )
    unique_rows = skew_join(
        rows, materialize(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    deduped_rows = (
        skew_join(rows, tied_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.expr("min_by(row, struct(row.text)) AS row"))
    )
    return unique_rows.union(deduped_rows).select("row.*")


def _build_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return build_shingle_sets(
        Words.of(batch["text"], LOWER_CASE), similarity.shingle_words
    )


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, bounds = _build_shingle_sets(similarity, batch)
    keys = compute_band_keys(
        compute_similarity_sketches(
            shingles, bounds, similarity.bands * similarity.band_size
        ),
        similarity.bands,
    )
    digests = [
        blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in zip(bounds, bounds[1:])
    ]
    return (
        batch["doc_id"],
        np.diff(bounds),
        digests,
        pa.FixedSizeListArray.from_arrays(keys.ravel(), similarity.bands),
    )


def _shingle_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, bounds = _build_shingle_sets(similarity, batch)
    return batch["doc_id"], pa.LargeListArray.from_arrays(
        bounds, shingles.view(np.int64)
    )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with the total size of each member's buckets as ``company``."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    collisions = skew_join(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    return materialize(
        collisions.select(
            "bucket",
            "doc_id",
            F.sum("count").over(Window.partitionBy("doc_id")).alias("company"),
        )
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each member against its bucket's pivot: the one with the highest ``company``, likely the least edited."""
    pivots = members.groupBy("bucket").agg(
        F.expr("max(struct(company, doc_id)).doc_id AS a")
    )
    pairs = (
        skew_join(members, pivots, "bucket")
        .selectExpr("a", "doc_id AS b")
        .filter("a != b")
        .distinct()
    )
    pairs = skew_join(
        skew_join(pairs, shingle_sets.toDF("b", "of_b"), "b"),
        shingle_sets.toDF("a", "of_a"),
        "a",
    )
    sizes = [
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    ]
    return pairs.filter(similarity.links(*sizes)).select("a", "b")


def _find_unresolved_candidates(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return documents in buckets with unverified cross-component pairs, along with their components and shingles."""
    members = members.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("count(*) > 2 AND min(component) < max(component) AS mixed")
    )
    candidates = (
        skew_join(members, bucket_flags.filter("mixed"), "bucket")
        .select("doc_id", "component")
        .distinct()
    )
    component_sizes = candidates.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return materialize(
        skew_join(
            shingle_sets, skew_join(candidates, component_sizes, "component"), "doc_id"
        )
    )


def _meetings(candidates: DataFrame, percent: int) -> DataFrame:
    """Assign documents to comparison groups so that every similar cross-component pair shares a group.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted from rare to common,
    two similar sets share a shingle in their prefixes, and its position caps the other set's size at ``reach``.
    Documents that share a prefix shingle join the group keyed by ``host``, the largest component among them.
    """
    postings = candidates.selectExpr(
        "* EXCEPT (shingles)",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_postings = skew_join(
        postings, postings.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id", "size").orderBy(F.desc("count"), F.desc("shingle"))
    )
    prefixes = materialize(
        shared_postings.withColumn("remaining", suffix_length.cast("long"))
        .selectExpr(
            "* EXCEPT (count, remaining)",
            f"remaining * {100 + percent} DIV {percent} - size AS reach",
        )
        .filter(f"reach * 100 >= size * {percent}")
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    filtered_prefixes = skew_join(prefixes, size_bounds, "shingle").filter(
        "reach >= least_size AND size <= most_reach"
    )
    group_keys = filtered_prefixes.groupBy("shingle").agg(
        F.expr("max(struct(group_size, component)).component AS host"),
        F.expr("min(component) < max(component) AS mixed"),
    )
    assignments = skew_join(filtered_prefixes, group_keys.filter("mixed"), "shingle")
    return materialize(
        assignments.selectExpr(
            "host", "doc_id", "size", "component != host AS is_guest"
        ).distinct()
    )


def _find_remaining_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find cross-component edges by verifying pairs of blocks within each comparison group.

    Documents outside the ``host`` component (``is_guest``) fill the first blocks and are compared with every block.
    Host documents fill the rest and need not be compared with each other. A small guest side is cheap to replicate,
    so the host side is then split into equally small blocks to increase parallelism.
    """
    comparison_groups = _meetings(candidates, similarity.percent)
    doc_weight = F.greatest(
        "size", F.lit(similarity.shingles_per_block // _DOCUMENTS_PER_BLOCK)
    )
    guest_blocks, host_blocks = (
        F.ceil(F.sum(F.when(side, doc_weight)) / similarity.shingles_per_block)
        for side in (F.col("is_guest"), ~F.col("is_guest"))
    )
    min_host_blocks = F.expr(
        f"count_if(NOT is_guest) DIV greatest(count_if(is_guest), {_SMALL_DOCUMENT_COUNT})"
    )
    block_counts = comparison_groups.groupBy("host").agg(
        guest_blocks.alias("guest_blocks"),
        F.greatest(host_blocks, min_host_blocks).alias("host_blocks"),
    )
    block_expr = "if(is_guest, pmod(xxhash64(doc_id), guest_blocks), guest_blocks + pmod(xxhash64(doc_id), host_blocks))"
    block_assignments = skew_join(comparison_groups, block_counts, "host").selectExpr(
        "host",
        "doc_id",
        f"{block_expr} AS block",
        "guest_blocks + if(is_guest, host_blocks, 0) AS partners",
    )
    block_pairs = (
        skew_join(block_assignments, candidates, "doc_id")
        .selectExpr(
            "host",
            "block",
            "component",
            "shingles",
            "explode(sequence(0, partners - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    return map_groups(
        block_pairs,
        ["host", "low", "high"],
        partial(_verify_blocks, similarity),
        "a long, b long",
    )


def _verify_blocks(similarity: SimilarityConfig, block_pair: pa.Table) -> Columns:
    """Compare two blocks by exact Jaccard similarity and return one edge per component that matches another."""
    sides = [
        block_pair.filter(pc.equal(block_pair["block"], block_pair[col_name]))
        for col_name in ("low", "high")
    ]
    if not all(sides):
        return [], []
    left, right = (side["shingles"].combine_chunks() for side in sides)
    sizes = [
        shingle_sets.value_lengths().to_numpy().astype(np.int64)
        for shingle_sets in (left, right)
    ]
    is_similar = similarity.links(
        compute_intersection_sizes(left, right).astype(np.int64),
        sizes[0][:, None],
        sizes[1],
    )
    src, dst = (
        side["component"].to_numpy()[rows]
        for side, rows in zip(sides, np.nonzero(is_similar))
    )
    return find_local_components(src[src != dst], dst[src != dst])
