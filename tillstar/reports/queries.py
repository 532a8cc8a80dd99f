"""Run the dashboard reports on a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import panels
from tillstar.reports.facts import ExtractFacts
from tillstar.reports.months import compare_with_month
from tillstar.sources.shop import Shop


def _load_facts(spark: SparkSession, data_dir: str) -> ExtractFacts:
    return ExtractFacts(Shop.from_folder(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return panels.key_figures(_load_facts(spark, data_dir)).select("total_orders")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments, counting each order's payment once per fact row."""
    return panels.key_figures(_load_facts(spark, data_dir)).select("total_revenue")


def average_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity per fact row, which the dashboard labels as average installments."""
    return panels.key_figures(_load_facts(spark, data_dir)).select(
        "average_installments"
    )


def delayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders delivered after their estimated delivery date."""
    return panels.key_figures(_load_facts(spark, data_dir)).select(
        "delayed_orders_count"
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs and their display labels."""
    return panels.kpi_summary(_load_facts(spark, data_dir))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count and percentage per payment method."""
    return panels.payment_distribution(_load_facts(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per order month."""
    return panels.orders_by_month(_load_facts(spark, data_dir))


def peak_month(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return the fact row count for the peak month, or for ``month`` if given."""
    return panels.peak_month(_load_facts(spark, data_dir), month)


def named_month_comparison(
    spark: SparkSession, data_dir: str, month: str = "2017-11"
) -> DataFrame:
    """Compare each month with the baseline ``month``, overall and by buyer state, category and payment method."""
    return compare_with_month(_load_facts(spark, data_dir), month)


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per hour of the day."""
    return panels.orders_by_hour(_load_facts(spark, data_dir))


def orders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per season."""
    return panels.orders_by_season(_load_facts(spark, data_dir))


def delay_by_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery delay per feedback score."""
    return panels.delay_by_feedback(_load_facts(spark, data_dir))


def route_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, delays and shipping time per route (seller state to buyer state)."""
    return panels.route_logistics(_load_facts(spark, data_dir))


def payment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per product category and payment method."""
    return panels.payment_by_category(_load_facts(spark, data_dir))


def payment_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per payment method and product category, with a subtotal for each method."""
    return panels.payment_category_rollup(_load_facts(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 buyer states by fact row count."""
    return panels.top_states(_load_facts(spark, data_dir))


def state_frequency_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 buyer states by fact row count, with their coordinates."""
    shop = Shop.from_folder(spark, data_dir)
    return panels.state_frequency_geo(ExtractFacts(shop), shop.state_coordinates)
