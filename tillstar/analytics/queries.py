"""Entry points that run each analysis on a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    audits,
    baskets,
    buyers,
    logistics,
    product_network,
    sales,
    sketches,
)
from tillstar.reports.facts import ExtractFacts
from tillstar.sources.catalog import Namespace
from tillstar.sources.shop import Shop


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are missing, out of sequence or outside the calendar range."""
    return audits.find_timeline_violations(Shop.from_folder(spark, data_dir).orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts for each order."""
    shop = Shop.from_folder(spark, data_dir)
    return audits.reconcile_payments(shop.items, shop.payments)


def revenue_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual monthly revenue and how much join fan-out inflates it in the fact table."""
    return audits.compute_revenue_fanout(Shop.from_folder(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, missed pickup deadlines, late deliveries and feedback per seller."""
    return logistics.build_seller_scorecard(Shop.from_folder(spark, data_dir))


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts and mean durations for the approval, pickup and delivery steps."""
    return logistics.build_fulfilment_funnel(Shop.from_folder(spark, data_dir).orders)


def route_shipping_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail shipping times per route."""
    return logistics.compute_route_shipping_percentiles(
        ExtractFacts(Shop.from_folder(spark, data_dir))
    )


def seller_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's peak number of orders awaiting pickup."""
    shop = Shop.from_folder(spark, data_dir)
    return logistics.compute_seller_peak_backlog(shop.orders, shop.items)


def delay_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between delivery delay and feedback score, per category and overall."""
    return logistics.compute_delay_score_correlation(
        ExtractFacts(Shop.from_folder(spark, data_dir))
    )


def shipping_cost_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean shipping cost and time per 250 km band of seller-to-buyer distance."""
    return logistics.compute_shipping_cost_by_distance(
        Shop.from_folder(spark, data_dir)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders and revenue by quarter, buyer state and category, with all subtotals."""
    return sales.build_revenue_cube(Shop.from_folder(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand per category, with growth and a moving average."""
    return sales.compute_category_monthly_trend(Shop.from_folder(spark, data_dir))


def state_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's daily order count with its trailing four-week average."""
    return sales.compute_state_demand_spikes(Shop.from_folder(spark, data_dir))


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each buyer state."""
    return sales.get_top_products_per_state(Shop.from_folder(spark, data_dir))


def payment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's share of the amount paid per buyer state."""
    return sales.compute_payment_mix_by_state(Shop.from_folder(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return sales.classify_products_by_revenue(Shop.from_folder(spark, data_dir).items)


def repurchase_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repurchase rates after late and on-time first deliveries."""
    return buyers.compute_repurchase_after_delay(
        Shop.from_folder(spark, data_dir).orders
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each monthly cohort of new buyers."""
    return buyers.compute_cohort_retention(Shop.from_folder(spark, data_dir).orders)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    shop = Shop.from_folder(spark, data_dir)
    return buyers.compute_rfm_scores(shop.orders, shop.payments)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked by shared feedback ids, which can indicate duplicate accounts or rating fraud."""
    shop = Shop.from_folder(spark, data_dir)
    return buyers.find_linked_accounts(shop.feedback, shop.orders)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return baskets.compute_product_pair_affinity(
        Shop.from_folder(spark, data_dir).items
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order."""
    shop = Shop.from_folder(spark, data_dir)
    return baskets.find_frequent_category_sets(shop.items, shop.products)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return product_network.compute_copurchase_pagerank(
        Shop.from_folder(spark, data_dir).items
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are mostly bought together, for use in merchandising."""
    return product_network.detect_product_communities(
        Shop.from_folder(spark, data_dir).items
    )


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the buyers per category and month, then estimate all subtotals from the stored sketches."""
    namespace = Namespace.fresh(spark, "summaries")
    namespace.replace(
        "buyer_summaries", sketches.buyer_summaries(Shop.from_folder(spark, data_dir))
    )
    return sketches.roll_up_buyers(namespace.read("buyer_summaries"))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail hours from order to delivery per buyer state."""
    shop = Shop.from_folder(spark, data_dir)
    return sketches.estimate_delivery_quantiles(shop.orders, shop.users)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products with a large estimated share of units sold."""
    return sketches.find_heavy_hitters(Shop.from_folder(spark, data_dir).items)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return sketches.estimate_category_overlap(Shop.from_folder(spark, data_dir))
