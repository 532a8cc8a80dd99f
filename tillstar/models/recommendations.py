"""Recommend products that a buyer has not bought yet.

Sellers specialise and buyers have stable preferences, so the best predictor of a buyer's next purchase is
what sells well at the sellers they have used. Products are ranked by purchase share within candidate groups
(the ``shelf`` column): one per seller and one for the whole shop. A product's score for a buyer is the
maximum, over those groups, of its share times the group's weight for that buyer.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.entities import join_orders
from tillstar.operators.joins import bitmap_semi_join, skew_join
from tillstar.operators.running import RunningAggregate, with_running_aggregates
from tillstar.sources.scratch import materialize

# Total weight split across a buyer's seller groups; the shop-wide group has weight 1.
_SELLER_WEIGHT = 0.5
# Smoothing term added to each group's purchase count, so a tiny seller's only product does not get an inflated share.
_POPULARITY_PRIOR = 50
# Heavy buyers need a long range of ranks from each group; paging spreads that lookup over many tasks.
_RANKS_PER_PAGE = 4096
# Up to this many purchases, all of a buyer's candidates are ranked within one row. Affects performance only.
_FEW_PURCHASES = 32


def get_purchases_before(orders: DataFrame, items: DataFrame, day: date) -> DataFrame:
    """Return one row per buyer and product bought before ``day``, with one of the sellers it was bought from."""
    sold_items = join_orders(
        items, orders.filter(f"date(order_date) < DATE '{day}'"), "user_name"
    )
    return sold_items.groupBy("user_name", "product_id").agg(
        F.expr("min(seller_id) AS seller_id")
    )


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top ``count`` products by ``position``; fewer only if they have bought nearly everything.

    For a buyer with n purchases, the best new products are within the first n + ``count`` ranks of their
    candidate groups. Looking up only those ranks gives the exact result without scoring every buyer-product pair.
    """
    purchases = materialize(purchases)
    rankings = materialize(
        _rank_products_by_group(_explode_candidate_groups(purchases))
    )
    purchase_counts = purchases.groupBy("user_name").agg(F.expr("count(*) AS bought"))
    heavy_buyers = materialize(purchase_counts.filter(f"bought > {_FEW_PURCHASES}"))
    light_recs = _recommend_for_light_buyers(
        skew_join(purchases, heavy_buyers, "user_name", "left_anti"), rankings, count
    )
    heavy_recs = _recommend_for_heavy_buyers(
        bitmap_semi_join(purchases, heavy_buyers, "user_name"),
        heavy_buyers,
        rankings,
        count,
    )
    return light_recs.unionByName(heavy_recs)


def _explode_candidate_groups(purchases: DataFrame) -> DataFrame:
    return purchases.selectExpr(
        "user_name",
        "product_id",
        "explode(array('shop', 'seller ' || seller_id)) AS shelf",
    )


def _recommend_for_light_buyers(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend products to buyers with few purchases.

    Each group's top products are joined as a single array, and the shop-wide array is broadcast.
    """
    top_products = (
        rankings.filter(f"place <= {_FEW_PURCHASES + count}")
        .groupBy("shelf")
        .agg(
            F.expr("sort_array(collect_list(struct(place, share, product_id))) AS top")
        )
    )
    buyers = materialize(
        purchases.filter("user_name IS NOT NULL")
        .groupBy("user_name")
        .agg(
            F.expr("count(*) AS bought"),
            F.expr("collect_list(product_id) AS owned"),
            F.expr("collect_list('seller ' || seller_id) AS visited"),
        )
    )

    def build_candidates_sql(weight: str) -> str:
        candidate_sql = f"struct(-({weight} * item.share) AS descending_score, item.product_id AS product_id)"
        return (
            f"transform(slice(top, 1, int(bought) + {count}), item -> {candidate_sql})"
        )

    seller_weights = buyers.selectExpr(
        "*", "explode(array_distinct(visited)) AS shelf"
    ).selectExpr(
        "user_name",
        "shelf",
        "bought",
        f"{_SELLER_WEIGHT}D * size(filter(visited, s -> s = shelf)) / bought AS weight",
    )
    seller_candidates = (
        skew_join(seller_weights, top_products, "shelf")
        .selectExpr("user_name", f"{build_candidates_sql('weight')} AS offers")
        .repartition(
            int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "user_name",
        )
        .groupBy("user_name")
        .agg(F.expr("flatten(collect_list(offers)) AS offers"))
    )
    # array_except deduplicates by keeping each product's first occurrence, which has its highest score.
    ranked_sql = f"array_except(sort_array(concat({build_candidates_sql('1')}, coalesce(offers, array()))).product_id, owned)"
    return (
        buyers.join(seller_candidates, "user_name", "left")
        .crossJoin(F.broadcast(top_products.filter("shelf = 'shop'")))
        .selectExpr(
            "user_name",
            f"posexplode(slice({ranked_sql}, 1, {count})) AS (earlier, product_id)",
        )
        .selectExpr("user_name", "earlier + 1 AS position", "product_id")
    )


def _recommend_for_heavy_buyers(
    purchases: DataFrame, purchase_counts: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend products to buyers with any number of purchases.

    Each candidate is a separate row, so no task has to hold all of a buyer's data.
    """
    group_purchases = _explode_candidate_groups(purchases)
    group_sizes = rankings.filter("place = 1").select("shelf", "length")
    buyer_groups = skew_join(
        skew_join(
            group_purchases.groupBy("user_name", "shelf").count(),
            purchase_counts,
            "user_name",
        ),
        group_sizes,
        "shelf",
    )
    pages = buyer_groups.selectExpr(
        "user_name",
        "shelf",
        f"if(shelf = 'shop', 1, {_SELLER_WEIGHT}D * count / bought) AS weight",
        f"least(length, bought + {count}) AS depth",
    ).selectExpr("*", f"explode(sequence(1L, depth, {_RANKS_PER_PAGE})) AS top")
    candidate_ranks = pages.repartition("user_name", "shelf", "top").selectExpr(
        "user_name",
        "shelf",
        "weight",
        f"explode(sequence(top, least(depth, top + {_RANKS_PER_PAGE - 1}))) AS place",
    )
    score_window = Window.partitionBy("user_name").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        skew_join(candidate_ranks, rankings, ["shelf", "place"])
        .groupBy("user_name", "product_id")
        .agg(F.expr("max(weight * share) AS score"))
        .join(purchases, ["user_name", "product_id"], "left_anti")
        .select(
            "user_name",
            F.row_number().over(score_window).alias("position"),
            "product_id",
        )
        .filter(f"position <= {count}")
    )


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    sales = group_purchases.groupBy("shelf", "product_id").agg(
        F.expr("count(*) AS buyers"), F.expr("-count(*) AS descending_buyers")
    )
    running_totals = {
        "products_before": RunningAggregate("sum", "1"),
        "products_after": RunningAggregate("sum", "1", after=True),
        "buyers_before": RunningAggregate("sum", "buyers"),
        "buyers_after": RunningAggregate("sum", "buyers", after=True),
    }
    return with_running_aggregates(
        sales, ["shelf"], ["descending_buyers", "product_id"], running_totals
    ).selectExpr(
        "shelf",
        "product_id",
        "products_before + 1 AS place",
        "products_before + 1 + products_after AS length",
        f"buyers / (buyers_before + buyers + buyers_after + {_POPULARITY_PRIOR}) AS share",
    )
