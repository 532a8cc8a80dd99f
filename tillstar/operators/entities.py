"""Narrow views of the extracts with one row per entity, for analyses that must avoid double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.functions.text import display_name, title_case
from tillstar.operators.joins import skew_join


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns`` once per order. Rows sharing an ``order_id`` are assumed to be identical."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def join_orders(df: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to the deduplicated orders, adding the given order columns."""
    return skew_join(df, deduplicate_orders(orders, *columns), "order_id")


def days_late() -> Column:
    """Return the days from estimated to actual delivery: negative if early, null if either date is missing."""
    return F.datediff("delivered_date", "estimated_time_delivery")


def shipping_days() -> Column:
    """Return the days from pickup to delivery, or null if either date is missing."""
    return F.datediff("delivered_date", "pickup_date")


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Return one row per order, product and seller, with the item row count as ``quantity``."""
    return items.groupBy("order_id", "product_id", "seller_id").agg(
        F.expr("count(*) AS quantity")
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return the total ``payment_value`` for each order that has payments."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payment_value")
    )


def get_first_buyer_states(users: DataFrame) -> DataFrame:
    """Return one row per buyer with the raw ``customer_state`` of their first address."""
    return users.groupBy("user_name").agg(
        F.expr("min_by(customer_state, row_id) AS customer_state")
    )


def with_buyer_state(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the title-cased ``state`` of the buyer's first address, or '' if it is null or the buyer is not found."""
    states = get_first_buyer_states(users).select(
        "user_name", title_case("customer_state").alias("state")
    )
    return skew_join(df, states, "user_name", "left").fillna("", ["state"])


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category`` as a display name, or '' if it is null or the product is not found."""
    categories = products.select(
        "product_id", display_name("product_category").alias("category")
    )
    return skew_join(df, categories, "product_id", "left").fillna("", ["category"])


def with_state_coordinates(
    df: DataFrame, coordinates: DataFrame, state_column: str, output_column: str
) -> DataFrame:
    """Add a (latitude, longitude) struct ``output_column`` for the state in ``state_column``; null if not found.

    Matching is case-insensitive. If ``coordinates`` has several case variants of a name, the first in sort order is used.
    """
    state_lookup = coordinates.groupBy(F.expr("lower(state_name) AS _place")).agg(
        F.expr(f"min_by(struct(latitude, longitude), state_name) AS {output_column}")
    )
    return skew_join(
        df.withColumn("_place", F.lower(state_column)), state_lookup, "_place", "left"
    ).drop("_place")
