"""Entry points for running each warehouse transformation standalone on a folder of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar
from tillstar.operators import changes, cleaning, star
from tillstar.operators.entities import deduplicate_orders
from tillstar.operators.records import flatten_replies
from tillstar.schemas import ORDER_EXPORT_TYPES, ORDER_TIMESTAMPS, STAGING_SCHEMAS
from tillstar.sources.catalog import Namespace
from tillstar.sources.shop import Shop


def flatten_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the character records in the saved API responses into string columns."""
    return flatten_replies(
        Shop.from_folder(spark, data_dir).api_responses, "characters"
    )


def flatten_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the house records in the saved API responses into string columns."""
    return flatten_replies(Shop.from_folder(spark, data_dir).api_responses, "houses")


def flatten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the spell records in the saved API responses into string columns."""
    return flatten_replies(Shop.from_folder(spark, data_dir).api_responses, "spells")


def flatten_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the book records in the saved API responses into string columns."""
    return flatten_replies(Shop.from_folder(spark, data_dir).api_responses, "books")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order, with sorted lists of their details and the total."""
    return cleaning.clean_payments(Shop.from_folder(spark, data_dir).payments)


def clean_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feedback with ids made unique by an occurrence number."""
    return cleaning.clean_feedback(Shop.from_folder(spark, data_dir).feedback)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with display names for their categories."""
    return cleaning.clean_products(Shop.from_folder(spark, data_dir).products)


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with normalised addresses."""
    return cleaning.clean_sellers(Shop.from_folder(spark, data_dir).sellers)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buyer, with their distinct zip codes, cities and states."""
    return cleaning.clean_users(Shop.from_folder(spark, data_dir).users)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their cleaned feedback ids."""
    return cleaning.clean_orders(
        Shop.from_folder(spark, data_dir).orders, clean_feedback(spark, data_dir)
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items to one row per order, product and seller."""
    return cleaning.clean_order_items(Shop.from_folder(spark, data_dir).items)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer dimension."""
    return star.DIMENSIONS["dim_users"].of(clean_users(spark, data_dir))


def dim_feedbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feedback dimension."""
    return star.DIMENSIONS["dim_feedbacks"].of(clean_feedback(spark, data_dir))


def dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension, keyed by order id."""
    return star.DIMENSIONS["dim_payments"].of(clean_payments(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return star.DIMENSIONS["dim_products"].of(clean_products(spark, data_dir))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension."""
    return star.DIMENSIONS["dim_sellers"].of(clean_sellers(spark, data_dir))


def date_time_keys(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date and time dimension keys for each order's five timestamps."""
    orders = deduplicate_orders(
        Shop.from_folder(spark, data_dir).orders, *ORDER_TIMESTAMPS
    )
    return orders.withColumns(star.date_time_keys(calendar)).drop(*ORDER_TIMESTAMPS)


def delivery_measures(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each order's delay flag, days of delay and days in shipping."""
    orders = deduplicate_orders(
        Shop.from_folder(spark, data_dir).orders, *ORDER_TIMESTAMPS
    )
    return orders.withColumns(star.delivery_measures(calendar)).drop(*ORDER_TIMESTAMPS)


def fact_order_items(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the fact table, with one row per order row, product-seller pair and feedback row."""
    return star.build_fact_from_extracts(Shop.from_folder(spark, data_dir), calendar)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history from the change feed, with one validity period per status change of an order."""
    return changes.build_status_history(Shop.from_folder(spark, data_dir).order_updates)


def feedback_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status as of its feedback answer date, to identify scores given before delivery."""
    shop = Shop.from_folder(spark, data_dir)
    feedback = shop.feedback.select(
        "row_id", "order_id", "feedback_score", "feedback_answer_date"
    )
    return changes.with_status_as_of(
        feedback, "feedback_answer_date", shop.order_updates
    ).drop("feedback_answer_date")
