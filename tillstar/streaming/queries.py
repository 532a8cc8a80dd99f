"""Queries that backfill each streaming job from a directory of Parquet extracts and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.scratch import new_work_folder
from tillstar.sources.shop import Shop
from tillstar.streaming import deliveries, order_feed, payments
from tillstar.streaming.backfill import Inbox, backfill
from tillstar.streaming.job import StreamJob


def _run_backfill(
    history_df: DataFrame, job_factory: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    job_dir = new_work_folder(history_df.sparkSession, "stream")
    source = Inbox(history_df, f"{job_dir}/inbox")
    return backfill(job_factory(source.stream(), job_dir), [source])


def stream_order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status from the change feed."""
    return _run_backfill(
        Shop.from_folder(spark, data_dir).order_updates, order_feed.order_tracking
    )


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late status updates per event-time hour."""
    return _run_backfill(
        Shop.from_folder(spark, data_dir).order_updates, order_feed.hourly_status_counts
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose estimated delivery date passed without a delivery or cancellation."""
    return _run_backfill(
        Shop.from_folder(spark, data_dir).order_updates, order_feed.overdue_orders
    )


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension incrementally from the payment stream."""
    return _run_backfill(
        Shop.from_folder(spark, data_dir).payments, payments.payment_totals
    )


def stream_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late delivery metrics by route and month."""
    shop = Shop.from_folder(spark, data_dir)
    return _run_backfill(
        shop.orders,
        lambda orders_df, job_dir: deliveries.route_delays(orders_df, shop, job_dir),
    )


def stream_late_delivery_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for low feedback scores given shortly before or after a late delivery."""
    shop = Shop.from_folder(spark, data_dir)
    job_dir = new_work_folder(spark, "stream")
    orders_source = Inbox(shop.orders, f"{job_dir}/orders")
    feedback_source = Inbox(shop.feedback, f"{job_dir}/feedback")
    return backfill(
        deliveries.late_delivery_complaints(
            orders_source.stream(), feedback_source.stream(), job_dir
        ),
        [orders_source, feedback_source],
    )
