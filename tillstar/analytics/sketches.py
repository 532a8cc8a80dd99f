"""Approximate aggregations using mergeable sketches, whose memory use is bounded regardless of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import hours_between, year_month
from tillstar.operators.entities import (
    deduplicate_orders,
    with_buyer_state,
    with_category,
    join_orders,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.shop import Shop

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# 2^16 retained hashes: at most 1 MB per category and a standard error of 0.4% of the union size.
_THETA_BITS = 16
# A rank error of at most 1 in 2,000.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch has an error of at most 3.5 / (tracked ids) of all rows, here 5% of the share threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 70
# Report ids slightly below the share threshold so that sketch error cannot cause false negatives.
_HEAVY_HITTER_MARGIN = 0.8


def _get_purchases(shop: Shop) -> DataFrame:
    return with_category(
        join_orders(shop.items, shop.orders, "user_name", "order_date"), shop.products
    )


def buyer_summaries(shop: Shop) -> DataFrame:
    """Build a HyperLogLog sketch (``summary``) of the buyers per category and month, to be stored for later rollups."""
    purchases = (
        _get_purchases(shop)
        .filter("order_date IS NOT NULL")
        .withColumn("year_month", year_month("order_date"))
    )
    # Sketches skip empty strings; hashing first makes '' count like any other name.
    return purchases.groupBy("category", "year_month").agg(
        F.hll_sketch_agg(F.xxhash64("user_name"), _HLL_BITS).alias("summary")
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``buyers`` per category and month, with all subtotals (marked by null)."""
    totals = (
        _append_null_row(sketches)
        .cube("category", "year_month")
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(summary)) AS buyers"),
            F.expr("count(summary) > 0 OR grouping_id() = 3 AS is_wanted"),
        )
    )
    return totals.filter("is_wanted").drop("is_wanted")


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so that empty input still produces a grand total."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def estimate_delivery_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from order to delivery, per buyer state and overall."""
    delivered_orders = orders.filter(
        "order_date IS NOT NULL AND delivered_date IS NOT NULL"
    )
    durations = deduplicate_orders(
        delivered_orders.withColumn(
            "hours", hours_between("order_date", "delivered_date")
        ),
        "user_name",
        "hours",
    )
    return (
        _append_null_row(with_buyer_state(durations, users))
        .rollup("state")
        .agg(
            F.expr("count(hours) AS orders"),
            F.expr("grouping_id() = 1 AS is_overall"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .filter("orders > 0 OR is_overall")
        .selectExpr(
            "state",
            "orders",
            "at[0] AS p50_hours",
            "at[1] AS p90_hours",
            "at[2] AS p99_hours",
        )
    )


def find_heavy_hitters(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all sellers and products with at least ``min_share`` of the item rows, in a single scan.

    The result may include false positives just below the threshold.
    """
    max_items_tracked = math.ceil(_TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        items.selectExpr(
            "count(*) AS total_units",
            f"approx_top_k(seller_id, {top_k}, {max_items_tracked}) AS seller",
            f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS product",
        )
        .unpivot("total_units", ["seller", "product"], "kind", "leaders")
        .selectExpr("kind", "inline(leaders) AS (id, units)", "total_units")
        .filter(f"units >= {min_share * _HEAVY_HITTER_MARGIN} * total_units")
    )


def estimate_category_overlap(shop: Shop) -> DataFrame:
    """Estimate the union and intersection buyer counts for each pair of categories using theta sketches."""
    purchases = _get_purchases(shop).filter("category != ''")
    sketch_expr = F.theta_sketch_agg(F.xxhash64("user_name"), _THETA_BITS).alias(
        "audience"
    )
    category_sketches = materialize(purchases.groupBy("category").agg(sketch_expr))
    # Collecting the category names is safe: the list is far smaller than the result, which has one row per pair.
    category_pairs = (
        category_sketches.selectExpr("sort_array(collect_list(category)) AS names")
        .selectExpr("names", "posexplode(names) AS (place, category_a)")
        .selectExpr(
            "category_a", "explode(slice(names, place + 2, size(names))) AS category_b"
        )
        .repartition(shop.spark.sparkContext.defaultParallelism, "category_a")
    )
    return (
        category_pairs.join(category_sketches.toDF("category_a", "a"), "category_a")
        .join(category_sketches.toDF("category_b", "b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            f"theta_sketch_estimate(theta_union(a, b, {_THETA_BITS})) AS either_buyers",
            "theta_sketch_estimate(theta_intersection(a, b)) AS shared_buyers",
        )
        .withColumn("shared_buyers", F.least("shared_buyers", "either_buyers"))
    )
