"""Market basket analysis. A basket is the set of distinct products, or categories, in one order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.entities import with_category
from tillstar.operators.joins import many_to_many_join, skew_join
from tillstar.sources.scratch import materialize

# Compute a basket's overlaps only if that is cheaper than generating its product pairs by at least this factor.
_MIN_PAIR_REDUCTION_FACTOR = 8
# Baskets with at most this many pairs are always self-joined directly.
_SMALL_PAIR_COUNT = 10_000


def set_digest(column: str) -> list[Column]:
    """Return two aggregates that form an order-independent 128-bit hash of a group's already distinct values."""
    return [
        F.expr(f"bit_xor(xxhash64({seed}, {column})) AS digest_{seed}")
        for seed in (0, 1)
    ]


def compute_product_pair_affinity(items: DataFrame) -> DataFrame:
    """Compute confidence and lift for every product pair that co-occurs in at least two baskets.

    Identical baskets are deduplicated and weighted by their count. If self-joining a large basket would mostly yield
    pairs that occur once, pairs are generated from its overlaps with other baskets instead. The strategy is chosen
    per basket by estimated cost, and both strategies give exact counts for every qualifying pair.
    """
    order_products = materialize(items.select("order_id", "product_id").distinct())
    basket_digests = order_products.groupBy("order_id").agg(
        F.expr("count(*) AS size"), *set_digest("product_id")
    )
    baskets = (
        basket_digests.filter("size > 1")
        .groupBy("size", "digest_0", "digest_1")
        .agg(F.expr("min(order_id) AS order_id"), F.expr("count(*) AS copies"))
    )
    product_support = (
        order_products.groupBy("product_id")
        .agg(F.expr("count(*) AS support"))
        .filter("support > 1")
    )
    # A product is rare within a basket if its support count is below the basket size (Chiba and Nishizeki, 1985).
    basket_items = materialize(
        skew_join(
            skew_join(order_products, baskets, "order_id"),
            product_support,
            "product_id",
        ).selectExpr(
            "order_id",
            "copies",
            "product_id",
            "support",
            "support < size AND copies = 1 AS is_rare",
        )
    )
    sparse_baskets = _find_low_overlap_baskets(basket_items)
    if sparse_baskets is None:
        cooccurrences = _generate_pairs(
            basket_items, basket_items, ["order_id"]
        ).filter("lead < product_id")
    else:
        flagged_items = basket_items.join(
            sparse_baskets.selectExpr("order_id", "true AS is_sparse"),
            "order_id",
            "left",
        )
        flagged_items = flagged_items.withColumn(
            "is_rare", F.expr("is_rare AND is_sparse IS NOT NULL")
        )
        direct_pairs = _generate_pairs(
            flagged_items.filter("NOT is_rare"), flagged_items, ["order_id"]
        ).filter("is_rare OR lead < product_id")
        cooccurrences = direct_pairs.unionByName(
            _generate_overlap_pairs(flagged_items), allowMissingColumns=True
        )
    return (
        cooccurrences.groupBy(
            F.expr("least(lead, product_id) AS product_a"),
            F.expr("greatest(lead, product_id) AS product_b"),
            F.expr("if(lead < product_id, lead_support, support) AS baskets_a"),
            F.expr("if(lead < product_id, support, lead_support) AS baskets_b"),
        )
        .agg(F.expr("sum(copies) AS together"))
        .filter("together > 1")
        .withColumn("all_baskets", basket_digests.selectExpr("count(*)").scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "together",
            "baskets_a",
            "baskets_b",
            "together / baskets_a AS confidence",
            "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def _generate_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return many_to_many_join(
        left.selectExpr(*keys, "product_id AS lead", "support AS lead_support"),
        right,
        keys,
    )


def _overlaps(rare_items: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Join each rare basket item to every ``other_order`` that contains the same product."""
    other_orders = basket_items.selectExpr("product_id", "order_id AS other_order")
    return many_to_many_join(rare_items, other_orders, ["product_id"]).filter(
        "order_id != other_order"
    )


def _find_low_overlap_baskets(basket_items: DataFrame) -> DataFrame | None:
    """Find baskets whose overlaps with other baskets yield far fewer pairs than a self-join of their rare products.

    Return None if there are no candidate baskets.
    """
    rare_items = basket_items.filter("is_rare")
    candidates = materialize(
        rare_items.groupBy("order_id")
        .agg(F.expr("pow(count(*), 2) AS pairs"), F.expr("sum(support - 1) AS steps"))
        .filter(
            f"pairs > greatest({_SMALL_PAIR_COUNT}, {_MIN_PAIR_REDUCTION_FACTOR} * steps)"
        )
    )
    if candidates.isEmpty():
        return None
    overlap_sizes = (
        _overlaps(skew_join(rare_items, candidates, "order_id"), basket_items)
        .groupBy("order_id", "pairs", "other_order")
        .count()
    )
    pair_counts = overlap_sizes.groupBy("order_id", "pairs").agg(
        F.expr("sum(pow(count, 2)) AS overlapping")
    )
    return materialize(pair_counts.filter("2 * overlapping < pairs").select("order_id"))


def _generate_overlap_pairs(basket_items: DataFrame) -> DataFrame:
    """Return one row per basket and pair of its rare products that also co-occurs in another basket."""
    shared_items = materialize(_overlaps(basket_items.filter("is_rare"), basket_items))
    pairs = _generate_pairs(
        shared_items, shared_items, ["order_id", "other_order"]
    ).filter("lead < product_id")
    return pairs.select(
        "order_id", "copies", "lead", "lead_support", "product_id", "support"
    ).distinct()


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = 3,
) -> DataFrame:
    """Find frequent category itemsets of any size using FP-growth.

    An itemset must appear in at least a ``min_support`` fraction of baskets and in at least ``min_baskets`` baskets.
    Products without a category are excluded, as are any baskets left empty as a result.
    """
    categorised = with_category(
        items.select("order_id", "product_id"), products
    ).filter("category != ''")
    baskets = materialize(
        categorised.groupBy("order_id")
        .agg(F.expr("collect_set(category) AS items"))
        .select("items")
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    # FP-growth converts minSupport to a count by rounding up; subtract 0.5 to guard against floating-point error.
    support_threshold = min(1.0, (min_count - 0.5) / max(num_baskets, 1))
    frequent_itemsets = (
        FPGrowth(minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
    )
    return frequent_itemsets.selectExpr(
        "sort_array(items) AS categories",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {num_baskets} AS support",
    )
