"""Algorithms on the co-purchase graph, where products are neighbours if they appear in the same order.

The graph is never built explicitly, because an order of k products adds k * (k - 1) edges. The algorithms instead
propagate values over the bipartite product-basket graph, at a cost linear in the item rows. Only counting distinct
neighbours costs more where large baskets overlap: one row per 1,024 members of each basket containing a product.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.baskets import set_digest
from tillstar.operators.joins import (
    many_to_many_join,
    repartition_unless_skewed,
    is_skewed,
    skew_join,
)
from tillstar.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4
# The large-basket threshold and the number of words per bitmap chunk affect performance only, not results.
_LARGE_BASKET_SIZE = 32
_BITMAP_WORD_COLUMNS = [f"word_{index}" for index in range(16)]

logger = logging.getLogger(__name__)


class _ProductGraph(NamedTuple):
    """Bipartite graph of products and baskets with at least two products, using numeric ids to reduce shuffle size.

    ``products`` has product_id, product, degree (basket count) and strength (other members summed over its baskets).
    ``members`` is the edge list, with basket, size, product, degree and strength.
    """

    products: DataFrame
    members: DataFrame


def _build_product_graph(items: DataFrame) -> _ProductGraph:
    order_products = repartition_unless_skewed(
        items.select("order_id", "product_id"), "order_id"
    ).distinct()
    basket_sizes = (
        order_products.groupBy("order_id")
        .agg(F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    basket_items = materialize(order_products.join(basket_sizes, "order_id"))
    baskets = _assign_numeric_ids(
        basket_items.select("order_id").distinct(), "order_id", "basket"
    )
    products = basket_items.groupBy("product_id").agg(
        F.expr("count(*) AS degree"), F.expr("sum(size - 1) AS strength")
    )
    products = _assign_numeric_ids(products, "product_id", "product")
    members = basket_items.join(baskets, "order_id").join(products, "product_id")
    return _ProductGraph(
        products,
        materialize(members.select("basket", "size", "product", "degree", "strength")),
    )


def _assign_numeric_ids(df: DataFrame, sort_key: str, id_col: str) -> DataFrame:
    """Assign increasing ids in ``sort_key`` order, so that tie-breaking by id does not depend on partitioning."""
    return materialize(
        df.orderBy(sort_key).withColumn(id_col, F.monotonically_increasing_id())
    )


def compute_copurchase_pagerank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every product that has ``neighbours``, weighted by shared orders. Scores average 1."""
    graph = _build_product_graph(items)
    # Summing a product's basket totals includes its own contribution once per basket. A synthetic basket with a
    # negative weight cancels that contribution, so each iteration reads the previous scores only once.
    edges = graph.members.selectExpr(
        "basket", "product", "strength", "1L AS weight"
    ).unionByName(
        graph.products.selectExpr(
            "-1 - product AS basket", "product", "strength", "-degree AS weight"
        )
    )
    is_key_skewed = {
        key: is_skewed(graph.members, key) for key in ("product", "basket")
    }

    def join_edges(values: DataFrame, key: str) -> DataFrame:
        # A plain join reuses the aggregation's partitioning; another shuffle is only worthwhile to split a hot key.
        return (
            skew_join(edges, values, key)
            if is_key_skewed[key]
            else edges.join(values, key)
        )

    scores = graph.products.selectExpr("product", "1D AS score")
    for iteration in range(1, iterations + 1):
        basket_totals = (
            join_edges(scores, "product")
            .groupBy("basket")
            .agg(F.expr("sum(score / strength) AS total"))
        )
        contributions = join_edges(basket_totals, "basket").groupBy("product")
        scores = contributions.agg(
            F.expr(f"double(1 - {damping}) + {damping}D * sum(weight * total) AS score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    ranked = graph.products.join(_count_neighbours(graph.members), "product").join(
        scores, "product"
    )
    return ranked.select("product_id", "neighbours", "score")


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Count each product's distinct ``neighbours`` exactly, as the size of the union of its baskets minus one.

    Baskets are encoded as chunked bitmaps over the products. Products are sorted by their largest basket, so a large
    basket spans few chunks. The union of large baskets is computed once per group of products with the same large
    baskets (the ``circle`` column). Each product then adds the members of its small baskets not in that union.
    """
    sort_keys = members.groupBy("product").agg(
        F.expr("struct(max(struct(size, basket)), product) AS line")
    )
    members = materialize(
        skew_join(
            members,
            _assign_numeric_ids(sort_keys, "line", "place").drop("line"),
            "product",
        )
    )
    large_baskets = members.filter(f"size > {_LARGE_BASKET_SIZE}")
    small_baskets = members.filter(f"size <= {_LARGE_BASKET_SIZE}")

    digests = large_baskets.groupBy("product").agg(*set_digest("basket"))
    group_ids = digests.groupBy("digest_0", "digest_1").agg(
        F.expr("min(product) AS circle")
    )
    product_groups = materialize(
        skew_join(digests, group_ids, ["digest_0", "digest_1"]).select(
            "product", "circle"
        )
    )
    group_baskets = large_baskets.join(
        product_groups.filter("product = circle"), "product"
    ).select("circle", "basket")
    group_bitmaps = materialize(
        _union_bitmaps(
            many_to_many_join(group_baskets, _build_bitmaps(large_baskets), ["basket"]),
            "circle",
        )
    )
    product_bitmaps = _union_bitmaps(
        skew_join(small_baskets, _build_bitmaps(small_baskets), "basket"), "product"
    )

    group_counts = group_bitmaps.groupBy("circle").agg(
        F.sum(sum(map(F.bit_count, _BITMAP_WORD_COLUMNS))).alias("reached")
    )
    extra_bit_count = sum(
        F.expr(f"bit_count({word} & ~coalesce(shared.{word}, 0))")
        for word in _BITMAP_WORD_COLUMNS
    )
    extra_counts = skew_join(
        skew_join(product_bitmaps, product_groups, "product", "left"),
        group_bitmaps.select(
            "circle", "chunk", F.struct(*_BITMAP_WORD_COLUMNS).alias("shared")
        ),
        ["circle", "chunk"],
        "left",
    ).select("product", extra_bit_count.alias("reached"))
    partial_counts = (
        skew_join(product_groups, group_counts, "circle")
        .select("product", "reached")
        .union(extra_counts)
    )
    return partial_counts.groupBy("product").agg(
        F.expr("sum(reached) - 1 AS neighbours")
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Build one row per basket and non-empty ``chunk``, with a bit set per member in ``_BITMAP_WORD_COLUMNS``."""
    word_exprs = [
        f"if(place div 64 % {len(_BITMAP_WORD_COLUMNS)} = {index}, shiftleft(1L, int(place % 64)), 0) AS {word}"
        for index, word in enumerate(_BITMAP_WORD_COLUMNS)
    ]
    return _union_bitmaps(
        members.selectExpr(
            "basket",
            f"place div {64 * len(_BITMAP_WORD_COLUMNS)} AS chunk",
            *word_exprs,
        ),
        "basket",
    )


def _union_bitmaps(bitmaps: DataFrame, group_key: str) -> DataFrame:
    return bitmaps.groupBy(group_key, "chunk").agg(
        *(F.bit_or(word).alias(word) for word in _BITMAP_WORD_COLUMNS)
    )


def detect_product_communities(items: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Detect communities of products that are mostly bought together.

    Greedily optimizes Barber's modularity of the product-basket graph. Each basket starts in the community of its
    highest-degree product. Each iteration reassigns products based on their baskets, merges communities into larger
    ones with which they share more edges than expected by chance, and reassigns baskets based on their products.
    Stops once modularity improves by no more than ``tolerance`` and returns the best assignment.
    ``family_id`` is the member found in the most baskets; a product only ever bought alone is a singleton community.
    """
    graph = _build_product_graph(items)
    edge_count = graph.members.count()
    best_assignments = graph.products.selectExpr(
        "product", "degree", "product AS family"
    )
    baskets = graph.members.groupBy("basket", "size").agg(
        F.expr("max(struct(degree, product)).product AS family")
    )
    baskets = materialize(baskets)
    best_modularity = -math.inf
    improvement = math.inf
    while edge_count and improvement > tolerance:
        candidates = materialize(
            _get_candidate_communities(graph.members, baskets, "basket", "size")
        )
        assignments = materialize(
            _merge_communities(
                _assign_best_community(candidates, "product", "degree", edge_count),
                candidates,
                edge_count,
            )
        )
        baskets = materialize(
            _assign_best_community(
                _get_candidate_communities(
                    graph.members, assignments, "product", "degree"
                ),
                "basket",
                "size",
                edge_count,
            )
        )
        modularity = baskets.agg(F.sum("gain")).first()[0] / edge_count
        logger.debug("the families have a modularity of %.5f", modularity)
        improvement = modularity - best_modularity
        if improvement > 0:
            best_assignments = assignments
            best_modularity = modularity

    community_members = best_assignments.join(
        graph.products.select("product", "product_id"), "product"
    )
    communities = community_members.groupBy("family").agg(
        F.expr("min(struct(-degree, product_id)).product_id AS family_id"),
        F.expr("count(*) AS family_size"),
    )
    return (
        items.select("product_id")
        .distinct()
        .join(skew_join(community_members, communities, "family"), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(family_id, product_id) AS family_id",
            "coalesce(family_size, 1) AS family_size",
        )
    )


def _get_candidate_communities(
    members: DataFrame, assignments: DataFrame, node_col: str, weight_col: str
) -> DataFrame:
    """Return each node's candidate communities, given the ``assignments`` on the other side of the bipartite graph.

    ``ties`` counts the node's edges into the community, and ``volume`` is the community's sum of ``weight_col``.
    """
    neighbour_cols = (
        ["basket", "size"] if node_col == "product" else ["product", "degree"]
    )
    labelled_edges = members.join(assignments.select(node_col, "family"), node_col)
    edge_counts = labelled_edges.groupBy(*neighbour_cols, "family").agg(
        F.expr("count(*) AS ties")
    )
    return skew_join(
        edge_counts,
        assignments.groupBy("family").agg(F.expr(f"sum({weight_col}) AS volume")),
        "family",
    )


def _assign_best_community(
    candidates: DataFrame, node_col: str, weight_col: str, edge_count: int
) -> DataFrame:
    """Assign each node to the community with the highest modularity gain (observed minus expected edges)."""
    best_candidate = F.expr(
        f"max(struct(ties - volume / {edge_count} * {weight_col} AS gain, family, volume)) AS best"
    )
    return (
        candidates.groupBy(node_col, weight_col)
        .agg(best_candidate)
        .select(node_col, weight_col, "best.*")
    )


def _merge_communities(
    assignments: DataFrame, candidates: DataFrame, edge_count: int
) -> DataFrame:
    """Merge each community into its highest-gain neighbour, if that neighbour is larger and modularity increases."""
    volumes = assignments.groupBy("family").agg(
        F.expr("sum(degree) AS products"), F.expr("max(volume) AS baskets")
    )
    assignments = assignments.drop("gain")
    inter_community_edges = (
        skew_join(
            candidates.selectExpr("product", "family AS partner", "ties"),
            assignments,
            "product",
        )
        .filter("family != partner")
        .selectExpr(
            "stack(2, family, partner, partner, family) AS (family, partner)", "ties"
        )
        .groupBy("family", "partner")
        .agg(F.expr("sum(ties) AS ties"))
    )
    partner_volumes = volumes.toDF("partner", "partner_products", "partner_baskets")
    merges = (
        skew_join(
            skew_join(inter_community_edges, volumes, "family"),
            partner_volumes,
            "partner",
        )
        .selectExpr(
            "family",
            "partner",
            f"ties - products / {edge_count} * partner_baskets - partner_products / {edge_count} * baskets AS gain",
            "array(partner_products + partner_baskets, partner) > array(products + baskets, family) AS is_larger",
        )
        .groupBy("family")
        .agg(F.expr("max(struct(gain, partner, is_larger)) AS best"))
        .filter("best.gain > 0 AND best.is_larger")
    )
    return skew_join(assignments, merges, "family", "left").selectExpr(
        "product", "degree", "coalesce(best.partner, family) AS family"
    )
